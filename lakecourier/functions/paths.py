"""Column expressions for `/`-separated paths. Each takes a column name or any SQL expression.

Paths are compared literally, never as patterns, since names may contain `%`, `_` or `*`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARCHIVE_SUFFIX = ".tar"


def first_segment(path: str = "path") -> Column:
    return F.expr(f"substring_index({path}, '/', 1)")


def last_segment(path: str = "path") -> Column:
    return F.expr(f"substring_index({path}, '/', -1)")


def strip_first_segment(path: str = "path") -> Column:
    """Remove the first segment (`a/b/c` -> `b/c`). Returns null for a single segment."""
    return F.expr(
        f"if(contains({path}, '/'), substr({path}, instr({path}, '/') + 1), NULL)"
    )


def parent(path: str = "path") -> Column:
    """Return the parent path (`a/b/c` -> `a/b`), or an empty string for a single segment."""
    return F.expr(
        f"left({path}, length({path}) - length(substring_index({path}, '/', -1)) - 1)"
    )


def depth(path: str = "path") -> Column:
    """Return the number of path segments."""
    return F.expr(f"length({path}) - length(replace({path}, '/')) + 1")


def explode_ancestors(
    df: DataFrame, output_col: str, from_root: bool = False
) -> DataFrame:
    """Explode `path` into itself and its ancestors in `output_col` (`a/b` -> `a`, `a/b`).

    If `from_root` is set, the root is included as an empty path.
    """
    max_level = F.when(F.col("path") == "", 0).otherwise(depth())
    df = df if from_root else df.filter("path <> ''")
    exploded_df = df.withColumn(
        "_level", F.explode(F.sequence(F.lit(0 if from_root else 1), max_level))
    )
    return exploded_df.withColumn(
        output_col, F.expr("substring_index(path, '/', _level)")
    ).drop("_level")


def is_top_level(path: str = "path") -> Column:
    """Return whether the entry is a direct child of its root."""
    return F.expr(f"{path} <> '' AND NOT contains({path}, '/')")


def is_archive(path: str = "path") -> Column:
    """Check for a case-sensitive `.tar` suffix. `a.TAR` and `a.tar.gz` do not match."""
    return F.expr(f"endswith({path}, '{ARCHIVE_SUFFIX}')")


def location(root: str = "root", path: str = "path") -> Column:
    """Join `root` and `path` into a full location. An empty path resolves to the root."""
    return F.expr(f"if({path} = '', {root}, concat({root}, '/', {path}))")


def object_key(full_location: Column) -> Column:
    """Build a flat object key by stripping a leading `file:/` and replacing each `/` with `~`."""
    return F.replace(
        F.regexp_replace(full_location, "^file:/", ""), F.lit("/"), F.lit("~")
    )
