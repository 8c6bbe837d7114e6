from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lakecourier.operators import skew
from lakecourier.queries import store
from lakecourier.reports import requests
from lakecourier.runtime import tasks
from lakecourier.sources.catalog import load
from tests.support import assert_matches_sql, to_multiset


def test_running_totals_across_blocks(spark):
    choice = random.Random(1).choice
    rows = [
        (choice(["hot"] * 5 + [None] * 2 + [str(n % 50)]), n, choice([0, 1, 7]))
        for n in range(900)
    ]
    running_totals, expected = defaultdict(int), []
    for key, position, amount in reversed(rows):
        running_totals[key] += amount
        expected.append((key, position, amount, running_totals[key]))
    df = tasks.create_config_df(spark, "key string, position int, amount int", rows)
    amounts = {"total": F.col("amount")}
    totals_df = skew.with_running_totals(df, ["key"], [F.desc("position")], amounts)
    assert to_multiset(totals_df) == Counter(
        (*row, running_totals[row[0]]) for row in expected
    )


def test_hot_key_is_ranked_across_multiple_tasks(spark):
    df = spark.range(4000).withColumn("key", F.lit("hot"))
    ranked_df = skew.with_rank(df, ["key"], ["id"])
    assert to_multiset(ranked_df, "id", "rank", "group_size") == {
        (n, n + 1, 4000): 1 for n in range(4000)
    }
    assert "_block" in ranked_df._jdf.queryExecution().executedPlan().toString()


def test_detects_outages_across_block_boundaries(spark, odd):
    outages_df = requests.detect_outages(load(spark, odd, "store_requests"))
    assert_matches_sql(outages_df, odd, store.OUTAGES_SQL)


def test_lookup_join_splits_hot_key_when_followed_by_aggregation(spark):
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(name, value)
    skewed_df = session.range(20_000).selectExpr("if(id < 19000, 0, id) AS key", "id")
    lookup_df = session.range(20_000).selectExpr("id AS key", "1 AS weight")
    sums_df = (
        skew.lookup_join(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.expr("weight * id")))
    )
    assert len(sums_df.collect()) == 1001
    assert "skew=true" in sums_df._jdf.queryExecution().executedPlan().toString()
