"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(column, F.lit(""))


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return f"`{name.replace('`', '``')}`"


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    Otherwise Catalyst would inline it into any lambda that references it and re-evaluate it for
    every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def inclusive_range(first: Column | int, last: Column) -> Column:
    """Return the integers from `first` to `last` inclusive, or an empty array if `last < first`."""
    first = F.lit(first)
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array())


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def in_fold(doc_id: str | Column, n_folds: int, fold: int) -> Column:
    """Check whether an id hashes to `fold` of `n_folds` deterministic folds. False for null ids."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % n_folds == fold, F.lit(False))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping structs with `start` and `end` fields, and sort them by start.

    Any other fields come from the span that starts first. Starts and ends are sorted independently,
    and a new merged span begins wherever a start is at or after the previous end.
    """

    def merge_sorted(ordered: Column, ends: Column) -> Column:
        def is_run_start(i: Column) -> Column:
            return (i == 0) | (ordered[i]["start"] >= F.get(ends, i - 1))

        def merge_runs(run_starts: Column) -> Column:
            def merge_run(first: Column, i: Column) -> Column:
                last = F.coalesce(F.get(run_starts, i + 1), F.size(ends)) - 1
                return ordered[first].withField("end", ends[last])

            return F.transform(run_starts, merge_run)

        return let(
            F.filter(inclusive_range(0, F.size(ends) - 1), is_run_start), merge_runs
        )

    keyed = F.transform(spans, lambda span: F.struct(span["start"], span.alias("span")))
    sorted_spans = F.sort_array(keyed)["span"]
    sorted_ends = F.sort_array(spans["end"])
    return let(
        sorted_spans,
        lambda ordered: let(sorted_ends, lambda ends: merge_sorted(ordered, ends)),
    )
