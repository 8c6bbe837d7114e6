"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus
tables. Every stage except the last preserves its input columns, regardless of their names. All
stages process full texts without truncation, count duplicate rows individually, and return empty
output for empty input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecourier.llm import decontamination, language, mixing, pii, simhash, tables
from lakecourier.llm.expressions import quote_identifier
from lakecourier.llm.queries import cycling_weight

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    max_languages: int = language.MAX_LANGUAGES,
) -> DataFrame:
    """Train a language model on the labelled rows and drop texts that match no known language.

    Null texts and texts without letters are also dropped. A null `lang` is filled with the
    predicted language. If no rows are labelled, all texts that contain a letter are kept.
    """
    if not (model := language.train(docs, max_languages=max_languages)).languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = language.with_language(_pack_columns(docs), model)
    filtered_df = predictions_df.filter(F.col("language.score") >= MIN_LANGUAGE_SCORE)
    return _unpack_columns(filtered_df, lang=F.coalesce("row.lang", "language.lang"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts within SimHash Hamming distance 3, keeping the smallest id per group.

    Null and blank texts form one group. Rows with a null id and duplicates of a kept id are kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. Null and empty texts are kept."""
    benchmark_df = tables.load(spark, sf_dir, "benchmark")
    flagged_df = decontamination.with_contamination(_pack_columns(docs), benchmark_df)
    return _unpack_columns(flagged_df.filter("NOT contamination.contaminated"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `<EMAIL>`, preserving all rows and null texts."""
    is_pii_candidate = pii.may_contain_pii(F.col("text"))
    detected_df = pii.detect_pii(_pack_columns(docs.filter(is_pii_candidate)))
    redacted_df = detected_df.withColumn(
        "text", pii.redact(F.col("text"), F.col("personal_data"))
    )
    n_chars = F.when(F.size("personal_data") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return _unpack_columns(redacted_df, n_chars=n_chars).union(
        docs.filter(~is_pii_candidate)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign source weights 1, 2, 3 round-robin and return the mix with its shard assignments.

    Returns one row per selected document span. Texts without words produce no rows.
    """
    mixed_df = mixing.mix_sources(
        docs.select("doc_id", "source", "text"), cycling_weight()
    )
    return mixing.extract_mixed_texts(mixed_df)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in `sf_dir`, materializing each stage's output."""
    docs = tables.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, and nest all columns in a `row` struct so operators can't clobber them."""
    row_struct = F.struct(*(F.col(quote_identifier(name)) for name in docs.columns))
    return docs.select(
        "doc_id", "text", row_struct.withField("text", F.lit("")).alias("row")
    )


def _unpack_columns(packed_df: DataFrame, **overrides: Column) -> DataFrame:
    overrides["text"] = F.col("text")
    names = packed_df.schema["row"].dataType.names
    return packed_df.select(
        *(overrides.get(name, F.col("row")[name]).alias(name) for name in names)
    )
