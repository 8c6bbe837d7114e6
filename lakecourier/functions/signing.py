"""S3 Signature Version 4 for presigned, path-style URLs, as Spark SQL expressions.

Signing consists of an expensive key derivation, which depends only on the credentials and date,
and a cheap per-request step. `with_signing_keys` derives the keys on the buckets table. Once that
is joined to the objects, `signature` and `presigned_url` need three hashes per row and no Python
UDFs. Secrets are only passed as column values, so they never appear in query plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecourier.functions import urls

DEFAULT_REGION = "us-east-1"
ALGORITHM = "AWS4-HMAC-SHA256"
SIGNER_COLUMNS = ("endpoint", "host", "scope", "credential", "inner_key", "outer_key")


def with_signing_keys(buckets_df: DataFrame, date_stamp: Column) -> DataFrame:
    """Replace `access_key` and `secret_key` with the `SIGNER_COLUMNS` for a `yyyyMMdd` date.

    Uses the `region` column if present, otherwise `DEFAULT_REGION`.
    """
    region = "region" if "region" in buckets_df.columns else f"'{DEFAULT_REGION}'"
    secret = "binary(concat('AWS4', secret_key))"
    initial_key = f"if(length({secret}) > 64, sha2({secret}, 256), hex({secret}))"
    next_key = _hmac_sql(
        _padded_key_sql("key", "36"), _padded_key_sql("key", "5C"), "part"
    )
    scoped_df = buckets_df.withColumns(
        {
            "endpoint": F.expr("trim(TRAILING '/' FROM endpoint)"),
            "scope": F.concat_ws(
                "/", date_stamp, F.expr(region), F.lit("s3/aws4_request")
            ),
        }
    )
    signing_keys_df = scoped_df.withColumn(
        "day_key",
        F.expr(
            f"aggregate(split(scope, '/'), {initial_key}, (key, part) -> {next_key})"
        ),
    )
    return signing_keys_df.withColumns(
        {
            "host": F.expr("substring_index(endpoint, '://', -1)"),
            "credential": urls.encode("concat(access_key, '/', scope)"),
            "inner_key": F.expr(_padded_key_sql("day_key", "36")),
            "outer_key": F.expr(_padded_key_sql("day_key", "5C")),
        }
    ).drop("access_key", "secret_key", "day_key", "region")


def resource_path() -> Column:
    """Build the URL-encoded path from `bucket_name` and `object_key`, without normalizing it."""
    return F.concat(
        F.expr("concat('/', bucket_name, '/')"),
        urls.encode("object_key", keep_slashes=True),
    )


def signature(
    method: str,
    resource: str,
    signed_at: str,
    expires_in: str,
    extra_params: str = "''",
) -> Column:
    """Compute the signature of a request. All arguments are SQL expressions.

    `signed_at` is formatted as `yyyyMMddTHHmmssZ` and `expires_in` is in seconds. `extra_params`
    holds additional query parameters, which must be encoded, sorted and each prefixed with `&`.
    """
    canonical_request = rf"""concat(
        {method}, '\n', {resource}, '\n', {_canonical_query_sql(signed_at, expires_in, extra_params)},
        '\nhost:', host, '\n\nhost\nUNSIGNED-PAYLOAD')"""
    string_to_sign = rf"concat('{ALGORITHM}\n', {signed_at}, '\n', scope, '\n', sha2({canonical_request}, 256))"
    return F.expr(_hmac_sql("inner_key", "outer_key", string_to_sign))


def presigned_url(
    method: str,
    resource: str,
    signed_at: str,
    expires_in: str,
    extra_params: str = "''",
) -> Column:
    """Build the presigned URL for a request. Takes the same arguments as `signature`."""
    query = _canonical_query_sql(signed_at, expires_in, extra_params)
    return F.concat(
        F.expr(f"concat(endpoint, {resource}, '?', {query}, '&X-Amz-Signature=')"),
        signature(method, resource, signed_at, expires_in, extra_params),
    )


def _canonical_query_sql(signed_at: str, expires_in: str, extra_params: str) -> str:
    return f"""concat(
        'X-Amz-Algorithm={ALGORITHM}&X-Amz-Credential=', credential, '&X-Amz-Date=', {signed_at},
        '&X-Amz-Expires=', {expires_in}, '&X-Amz-SignedHeaders=host', {extra_params})"""


def _hmac_sql(inner_key: str, outer_key: str, message: str) -> str:
    """Build SQL for a hex HMAC-SHA256 per RFC 2104, since Spark has no built-in HMAC function."""
    return f"sha2(concat({outer_key}, unhex(sha2(concat({inner_key}, binary({message})), 256))), 256)"


def _padded_key_sql(hex_key: str, pad: str) -> str:
    """Build SQL that zero-pads a key to 64 bytes and XORs it with the pad byte, in 4-byte words."""
    word = f"bigint(conv(substr(rpad({hex_key}, 128, '0'), i * 8 + 1, 8), 16, 10))"
    xored_word = f"lpad(hex({word} ^ {int(pad * 4, 16)}), 8, '0')"
    return f"unhex(array_join(transform(sequence(0, 15), i -> {xored_word}), ''))"
