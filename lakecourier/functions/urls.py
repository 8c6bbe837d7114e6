"""Percent-encoding and URL parsing helpers. Each takes a column name or any SQL expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches a path-style object URL and captures `bucket/key`, with the key still URL-encoded.
_OBJECT_URL_PATTERN = r"^https?://[^/?]+/([^/?]+/[^?]+)"


def encode(text: str, keep_slashes: bool = False) -> Column:
    """Percent-encode as UTF-8, except letters, digits and `-._~`, as request signing requires."""
    encoded = f"replace(replace(replace(url_encode({text}), '+', '%20'), '*', '%2A'), '%7E', '~')"
    return F.expr(f"replace({encoded}, '%2F', '/')" if keep_slashes else encoded)


def decode(text: str) -> Column:
    """Percent-decode as UTF-8. Unlike form decoding, this preserves `+` and malformed escapes."""
    escaped = (
        f"regexp_replace(replace({text}, '+', '%2B'), '%(?![0-9A-Fa-f]{{2}})', '%25')"
    )
    return F.expr(f"if(contains({text}, '%'), url_decode({escaped}), {text})")


def decode_or_null(text: str) -> Column:
    """Like `decode`, but return null for malformed escapes or invalid UTF-8."""
    escaped = f"replace({text}, '+', '%2B')"
    # Invalid bytes decode to U+FFFD, so mask any U+FFFD already in the input before checking.
    trial_decode = (
        f"try_url_decode(regexp_replace({escaped}, '(?i)%EF%BF%BD|\ufffd', '_'))"
    )
    return F.expr(
        f"if(contains({trial_decode}, '\ufffd'), NULL, try_url_decode({escaped}))"
    )


def with_query_parameters(
    df: DataFrame, url: str, strict: bool = False, **parameters: str
) -> DataFrame:
    """Add a column per query parameter with its first value, decoded, or null if it is missing.

    If `strict` is set, values that cannot be decoded are also null.
    """
    decode_fn = decode_or_null if strict else decode
    base_url = f"substring_index({url}, '#', 1)"
    query = f"if(contains({base_url}, '?'), concat('&', substr({base_url}, instr({base_url}, '?') + 1)), '')"
    value_exprs = {}
    for column, param_name in parameters.items():
        start = f"nullif(instr(_query, '&{param_name}='), 0) + {len(param_name) + 2}"
        value_exprs[column] = F.expr(
            f"substring_index(substr(_query, {start}), '&', 1)"
        )
    encoded_df = (
        df.withColumn("_query", F.expr(query)).withColumns(value_exprs).drop("_query")
    )
    return encoded_df.withColumns({column: decode_fn(column) for column in parameters})


def with_bucket_and_key(df: DataFrame, url: str) -> DataFrame:
    """Add `bucket_name` and the decoded `object_key`. Both are null unless `url` is path-style."""
    path_df = df.withColumn(
        "_path", F.expr(f"regexp_extract({url}, '{_OBJECT_URL_PATTERN}')")
    )
    location_cols = {
        "bucket_name": F.expr("if(_path = '', NULL, substring_index(_path, '/', 1))"),
        "object_key": F.expr(
            "if(_path = '', NULL, substr(_path, instr(_path, '/') + 1))"
        ),
    }
    return (
        path_df.withColumns(location_cols)
        .drop("_path")
        .withColumn("object_key", decode("object_key"))
    )
