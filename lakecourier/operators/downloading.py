"""Download objects through presigned GET URLs, using range requests to parallelize large ones.

Each task holds one range in memory at a time. Results and error messages never contain a URL.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecourier.operators import assembling, uploading
from lakecourier.runtime import scratch, tasks
from lakecourier.sources import s3, storage
from lakecourier.sources.http import Request, Response, Transport, with_retries

RANGE_BYTES = 32 << 20


def download(
    links: DataFrame, transport: Transport, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Download each `get_url` to its own `location`. Failures are isolated per object.

    Adds `n_bytes`, `error` and `outcome`: 'fetched', 'not_found', 'rejected' if the store refuses
    the request for another reason, 'corrupt' on a checksum mismatch, or 'broken'. All ranges must
    come from the same version of the object. A file becomes visible only once it is complete.
    """
    initial_results = tasks.extend_rows(
        tasks.repartition_for_io(links, "location"),
        partial(_start_download, transport, range_bytes),
        ["get_url", "location"],
        "outcome string, n_bytes bigint, etag string, error string",
        drops=["get_url"],
        resource=transport,
    )
    initial_results, counts = scratch.save_with_counts(
        initial_results, large="outcome IS NULL"
    )
    if not counts["large"]:
        return initial_results.drop("etag")
    large_objects = initial_results.filter("outcome IS NULL").withColumn(
        "range_bytes", F.lit(range_bytes)
    )
    pieces = large_objects.join(
        links.select("location", "get_url"), "location"
    ).selectExpr("location", "0L AS offset", "n_bytes AS end", "get_url", "etag")
    assembled = assembling.assemble_files(
        large_objects, pieces, partial(_read_object, transport, range_bytes)
    )
    assembled = scratch.save(
        assembled.withColumn("outcome", F.expr("nvl2(error, 'broken', 'fetched')"))
    )
    return (
        initial_results.filter("outcome IS NOT NULL")
        .unionByName(assembled)
        .drop("etag")
    )


def compare_with_sources(
    stored: DataFrame,
    keys: Sequence[str],
    transport: Transport,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read back each `get_url` and compare it byte by byte with its `source` of size `n_bytes`.

    Returns the `keys` with `differs` and `error`, which is set on a mismatch or a failed read.
    """
    offset_expr = (
        f"explode(sequence(0, greatest(n_bytes - 1, 0), {range_bytes})) AS offset"
    )
    ranges = stored.select(*keys, "get_url", "source", "n_bytes", F.expr(offset_expr))
    compared = tasks.extend_rows(
        tasks.repartition_for_io(ranges, "source", "offset"),
        partial(_compare_range, transport, range_bytes),
        ["get_url", "source", "n_bytes", "offset"],
        "differs boolean, error string",
        drops=["get_url"],
        resource=transport,
    )
    agg_exprs = F.expr("bool_or(differs) AS differs"), F.expr("min(error) AS error")
    return scratch.save(compared.groupBy(*keys).agg(*agg_exprs))


def _get(
    transport: Transport, url: str, offset: int, length: int, etag: str | None = None
) -> tuple[Response, int]:
    """Fetch up to `length` bytes from `offset`. Return the response and the total object size."""
    headers = {"Range": f"bytes={offset}-{offset + length - 1}"}
    request = Request("GET", url, headers | ({"If-Match": etag} if etag else {}))
    try:
        response = with_retries(lambda: transport.send(request))
    except OSError as error:
        raise ConnectionError(str(error).replace(url, "<url>")) from None
    # A range request on an empty object returns 416 (Range Not Satisfiable).
    if response.status == 416:
        return Response(response.status), 0
    if not response.ok:
        raise s3.StoreError(response.status)
    if response.status != 206:
        return response._replace(body=response.body[offset : offset + length]), len(
            response.body
        )
    total_bytes = response.headers.get("content-range", "").rpartition("/")[2]
    if not total_bytes.isdecimal() or len(response.body) != min(
        length, int(total_bytes) - offset
    ):
        raise OSError("the store sent another range than was asked for")
    return response, int(total_bytes)


def _start_download(
    transport: Transport, range_bytes: int, url: str, location: str
) -> tuple:
    """Download an object that fits in one range. For a larger one, return a null outcome."""
    try:
        response, total_bytes = _get(transport, url, 0, range_bytes)
        if total_bytes > range_bytes:
            return None, total_bytes, response.headers.get("etag"), None
        s3.verify_checksum(
            response, hashlib.md5(response.body, usedforsecurity=False).hexdigest()
        )
        with storage.write_atomically(location) as out:
            out.write(response.body)
        return "fetched", total_bytes, None, None
    except OSError as error:
        is_not_found = getattr(error, "status", None) == 404
        return (
            "not_found" if is_not_found else uploading.classify_error(error),
            None,
            None,
            str(error),
        )


def _read_object(
    transport: Transport,
    range_bytes: int,
    low: int,
    high: int,
    url: str,
    etag: str | None,
) -> Iterator[bytes]:
    with transport:
        for offset in range(low, high, range_bytes):
            length = min(range_bytes, high - offset)
            data = _get(transport, url, offset, length, etag)[0].body
            if len(data) != length:
                raise OSError("the object has changed while it was read")
            yield data


def _compare_range(
    transport: Transport,
    range_bytes: int,
    url: str,
    source: str,
    n_bytes: int,
    offset: int,
) -> tuple:
    try:
        response, total_bytes = _get(transport, url, offset, range_bytes)
        with storage.open_file(source) as stream:
            expected = b"".join(
                storage.read_range(stream, offset, min(range_bytes, n_bytes - offset))
            )
    except OSError as error:
        return False, f"{source}: {error}"
    differs = total_bytes != n_bytes or response.body != expected
    return differs, (
        f"{source}: the stored bytes differ from those sent" if differs else None
    )
