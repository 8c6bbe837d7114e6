"""Parse producer notifications, which have a JSON body `{"url": ...}` and two query parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.functions import urls

# Parse the body as a single-element array, because Spark would otherwise accept trailing text
# after the object. Reading the field as a variant prevents coercing a number to a string.
_PARSED_BODY_SQL = """from_json(
    concat('[', body, ']'), 'array<struct<url: variant>>',
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
_URL_SQL = r"""if(
    size(_parsed) = 1 AND schema_of_variant(get(_parsed, 0).url) = 'STRING'
        AND endswith(trim(TRAILING ' \t\r\n' FROM body), '}'),
    string(get(_parsed, 0).url), NULL)"""


def with_object_location(notifications_df: DataFrame) -> DataFrame:
    """Add `url`, parsed from `body`, and the `bucket_name` and `object_key` that it points to.

    `url` is null unless the body is a JSON object with a string `url` field. `bucket_name` and
    `object_key` are null unless `url` is a path-style object URL.
    """
    parsed_df = notifications_df.withColumn(
        "_parsed", F.expr(_PARSED_BODY_SQL)
    ).withColumn("url", F.expr(_URL_SQL))
    return urls.with_bucket_and_key(parsed_df.drop("_parsed"), "url")


def with_sender_auth(notifications_df: DataFrame) -> DataFrame:
    """Add `producer_id` and `signature`, parsed from `request_url`. Missing values are null."""
    query_params = {"producer_id": "producer-id", "signature": "signature"}
    return urls.with_query_parameters(notifications_df, "request_url", **query_params)
