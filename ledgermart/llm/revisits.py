"""Resolve "not modified" WARC revisit records to their original responses.

When a server answers a conditional request with 304, a crawler stores a revisit record without a
payload. Its content comes from the latest earlier full response for the same URL, provided that
the validators match. Headers are updated as in an HTTP cache (RFC 9111, 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    equal_null,
    floor,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    unix_seconds,
    when,
)

from ledgermart.llm.columns import let
from ledgermart.llm.runtime import materialize_result
from ledgermart.llm.urls import canonical_url
from ledgermart.llm.warc import get_header
from ledgermart.operators.joins import lookup

# Headers that a 304 must not update, because they describe a single connection or the stored payload.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)


def resolve_revisits(records: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Resolve each not-modified revisit in ``records``, the output of :func:`~.warc.parse_records`, to one row.

    Returns ``revisit_id``, the canonical ``url``, its ``date``, the ``response_id`` and ``response_date``
    of the latest strictly earlier response with status 200 that is not truncated, and an ``outcome``:

    - ``validated``: the ETags, the Last-Modified dates or the payload digests match.
    - ``unvalidated``: the two records have no validator in common.
    - ``etag_mismatch``, ``last_modified_mismatch``, ``digest_mismatch``: the revisit refers to another version.
    - ``no_earlier_response``, or ``unplaceable`` if the revisit lacks a URL or a date.

    Only the first two outcomes include merged ``headers`` and the ``payload``. Responses without a URL or
    date are never matched, and ties go to the highest ``record_id``. Duplicate responses have no effect;
    duplicate revisits each produce a row. Other columns are ignored; empty input returns no rows.

    Each URL's history is partitioned into time slices of ``slice_seconds`` to reduce skew from frequently
    crawled URLs. The slice size does not affect the result. Payloads are only attached in the final join.
    """
    is_full = (
        (col("type") == "response")
        & (col("status") == 200)
        & ~equal_null("truncated", lit(True))
    )
    is_not_modified = col("profile").endswith("/server-not-modified") | (
        col("status") == 304
    )
    captures_df = materialize_result(
        records.filter(is_full | (col("type") == "revisit") & is_not_modified).select(
            monotonically_increasing_id().alias("row"),
            (col("type") == "response").alias("is_full"),
            canonical_url(col("target_uri")).alias("url"),
            "date",
            "record_id",
            coalesce("headers", array()).alias("headers"),
            "payload_digest",
            "payload",
        )
    )

    capture_cols = ["record_id", "date", "headers", "payload_digest"]
    revisits_df = captures_df.filter("NOT is_full").select(
        "url", "date", struct(*capture_cols).alias("new")
    )
    matched_df = materialize_result(
        lookup(
            revisits_df,
            _find_previous_responses(captures_df, slice_seconds),
            ["url", "date"],
        )
    )
    responses_df = captures_df.filter("is_full").select(
        "row", struct(*capture_cols).alias("old"), "payload"
    )
    outcomes_df = lookup(matched_df, responses_df, "row").withColumn(
        "outcome", _validation_outcome(col("old"), col("new"))
    )
    is_resolved = col("outcome").isin("validated", "unvalidated")
    return outcomes_df.select(
        col("new.record_id").alias("revisit_id"),
        "url",
        "date",
        col("old.record_id").alias("response_id"),
        col("old.date").alias("response_date"),
        "outcome",
        when(is_resolved, _merge_headers(col("old.headers"), col("new.headers"))).alias(
            "headers"
        ),
        when(is_resolved, col("payload")).alias("payload"),
    )


def _find_previous_responses(captures_df: DataFrame, slice_seconds: int) -> DataFrame:
    """Find the ``row`` of the latest earlier full response for each revisit ``url`` and ``date``.

    Captures are first aggregated to one row per URL and timestamp. The as-of lookup searches the same
    time slice, then falls back to the latest response carried forward from earlier slices.
    """
    response = when(
        col("is_full"), struct("date", "record_id", "payload_digest", "row")
    )
    timeline_df = (
        captures_df.dropna(subset=["url", "date"])
        .groupBy("url", "date")
        .agg(
            F.max(response).alias("response"),
            bool_or(~col("is_full")).alias("is_revisited"),
        )
        .withColumn("slice", floor(unix_seconds("date") / slice_seconds))
    )

    def get_previous_row_id(window) -> Column:
        return F.max("response").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )["row"]

    slices_df = timeline_df.groupBy("url", "slice").agg(
        F.max("response").alias("response")
    )
    fallback_df = slices_df.select(
        "url",
        "slice",
        get_previous_row_id(Window.partitionBy("url").orderBy("slice")).alias(
            "carried"
        ),
    )
    return (
        timeline_df.withColumn(
            "row",
            get_previous_row_id(Window.partitionBy("url", "slice").orderBy("date")),
        )
        .filter("is_revisited")
        .join(fallback_df, ["url", "slice"])
        .select("url", "date", coalesce("row", "carried").alias("row"))
    )


def _validation_outcome(old: Column, new: Column) -> Column:
    """Compare cache validators. A comparison is null if either value is missing. ETag overrides Last-Modified."""
    old_etag, new_etag = (
        regexp_replace(get_header(record["headers"], "ETag"), "^W/", "")
        for record in (old, new)
    )
    same_etag = old_etag == new_etag
    same_last_modified = get_header(old["headers"], "Last-Modified") == get_header(
        new["headers"], "Last-Modified"
    )
    old_digest, new_digest = (lower(record["payload_digest"]) for record in (old, new))
    same_algorithm = substring_index(old_digest, ":", 1) == substring_index(
        new_digest, ":", 1
    )
    same_digest = when(same_algorithm, old_digest == new_digest)
    return (
        when(isnull("url") | isnull("date"), "unplaceable")
        .when(old.isNull(), "no_earlier_response")
        .when(~same_digest, "digest_mismatch")
        .when(~same_etag, "etag_mismatch")
        .when(same_etag.isNull() & ~same_last_modified, "last_modified_mismatch")
        .when(same_etag | same_last_modified | same_digest, "validated")
        .otherwise("unvalidated")
    )


def _merge_headers(stored: Column, updates: Column) -> Column:
    """Return the stored headers that the 304 does not replace, followed by its permitted updates."""

    def get_name(header: Column) -> Column:
        return lower(header["name"])

    def drop_headers(headers: Column, names: Column) -> Column:
        return let(
            names,
            lambda excluded: F.filter(
                headers, lambda header: ~array_contains(excluded, get_name(header))
            ),
        )

    connection = concat_ws(
        ",", F.filter(updates, lambda header: get_name(header) == "connection")["value"]
    )
    protected_names = concat(
        lit([*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS]),
        split(lower(connection), r"\s*,\s*"),
    )
    return let(
        drop_headers(updates, protected_names),
        lambda new: concat(drop_headers(stored, transform(new, get_name)), new),
    )
