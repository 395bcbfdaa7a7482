"""Read web archives (WARC, ISO 28500) into one row per record using only built-in Spark SQL functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    get,
    greatest,
    instr,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    try_to_timestamp,
    when,
)

from ledgermart.llm.columns import expand_struct, let

_BLANK_LINE = "\r\n\r\n"
_VERSION = "WARC/1."


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read ``.warc`` or ``.warc.gz`` files one record at a time and apply :func:`parse_records`.

    Records are delimited by a blank line followed by a version line, so uncompressed files are splittable.
    A payload that is itself an uncompressed archive is also split there, and is marked ``truncated``.
    """
    raw_df = spark.read.text(path, lineSep=_BLANK_LINE + _VERSION)
    return parse_records(raw_df.select(col("value").cast("binary").alias("record")))


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column, returning one row per input row.

    The WARC header provides ``record_id``, ``type``, ``target_uri``, ``date``, ``profile`` and
    ``payload_digest``. An HTTP response block is parsed into ``status``, ``headers`` (ordered ``name`` and
    ``value`` pairs) and ``payload``; otherwise the whole block is the payload. A record is ``truncated`` if it
    has a WARC-Truncated header or is shorter than its Content-Length. Missing or malformed fields are null.
    """
    parsed_df = raw_df.select(
        expand_struct(_parse_message(col("record"), make_valid_utf8)).alias(
            "fields", "rest"
        )
    )
    content_length = nullif(
        greatest(get_header("fields", "Content-Length").try_cast("int"), lit(-1)),
        lit(-1),
    )
    block = substring("rest", 1, coalesce(content_length, length("rest")))
    is_incomplete = coalesce(length("rest") < content_length, lit(False))
    return parsed_df.select(
        get_header("fields", "WARC-Record-ID").alias("record_id"),
        lower(get_header("fields", "WARC-Type")).alias("type"),
        get_header("fields", "WARC-Target-URI").alias("target_uri"),
        try_to_timestamp(get_header("fields", "WARC-Date")).alias("date"),
        get_header("fields", "WARC-Profile").alias("profile"),
        get_header("fields", "WARC-Payload-Digest").alias("payload_digest"),
        (get_header("fields", "WARC-Truncated").isNotNull() | is_incomplete).alias(
            "truncated"
        ),
        expand_struct(let(block, _parse_http_response)),
    )


def get_header(fields: Column | str, name: str) -> Column:
    """Return the first value of the named header, matching the name case-insensitively."""
    return get(F.filter(fields, lambda field: lower(field["name"]) == name.lower()), 0)[
        "value"
    ]


def _parse_http_response(block: Column) -> Column:
    status = regexp_extract(
        _decode_latin_1(substring(block, 1, 16)), r"^HTTP/[\d.]+ +(\d{3})", 1
    ).try_cast("int")
    return let(
        when(status.isNotNull(), _parse_message(block, _decode_latin_1)),
        lambda http: struct(
            status.alias("status"),
            http["fields"].alias("headers"),
            coalesce(http["rest"], block).alias("payload"),
        ),
    )


def _parse_message(data: Column, decode) -> Column:
    """Parse a message into its headers (``fields``) and body bytes (``rest``), skipping the start line."""

    def parse_header(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = substr(line, instr(line, ":") + 1)
        return struct(trim(name).alias("name"), btrim(value, lit(" \t")).alias("value"))

    def split_message(header_block: Column) -> Column:
        lines = split(regexp_replace(decode(header_block), r"\r\n[ \t]+", " "), "\r\n")
        fields = transform(
            F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
            parse_header,
        )
        body = substr(data, octet_length(header_block) + len(_BLANK_LINE) + 1)
        return struct(fields.alias("fields"), body.alias("rest"))

    return let(substring_index(data.cast("string"), _BLANK_LINE, 1), split_message)


def _decode_latin_1(data: Column) -> Column:
    return F.decode(data.cast("binary"), "ISO-8859-1")
