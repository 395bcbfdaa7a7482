"""URL normalization based on RFC 3986, section 6.2."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    btrim,
    concat,
    concat_ws,
    decode,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    upper,
    when,
)

from ledgermart.llm.columns import let

# Query parameters that identify the traffic source and do not affect page content.
TRACKING_PARAMETERS = ("utm_[a-z]+", "gclid", "fbclid", "msclkid")

_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://)([^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
)


def canonical_url(url: Column) -> Column:
    """Lowercase the scheme and host, normalize percent-encoding and resolve dot segments.

    Default ports, fragments and tracking parameters are removed, and the remaining parameters are
    sorted by name. Returns null unless the input is an absolute URL with a host.
    """

    def build_url(cleaned_url: Column) -> Column:
        scheme, user, host, path, query = (
            regexp_extract(cleaned_url, _URL_PATTERN, group) for group in range(1, 6)
        )
        scheme = lower(scheme)
        default_port = (
            when(scheme == "http://", ":(80)?$")
            .when(scheme == "https://", ":(443)?$")
            .otherwise(":$")
        )
        host = regexp_replace(
            regexp_replace(lower(host), default_port, lit("")), r"\.(?=:\d+$|$)", ""
        )
        return when(
            scheme != "",
            concat(
                scheme,
                user,
                host,
                _resolve_dot_segments(path),
                _sort_query_parameters(query),
            ),
        )

    return let(_normalize_escapes(btrim(url, lit("<> "))), build_url)


def _normalize_escapes(url: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        character = decode(unhex(substring(part, 2, 2)), "ISO-8859-1")
        escape = when(character.rlike(r"[\w.~-]"), character).otherwise(
            upper(substring(part, 1, 3))
        )
        return when(
            part.rlike(r"^%\p{XDigit}{2}"), concat(escape, substr(part, lit(4)))
        ).otherwise(part)

    return concat_ws("", transform(split(url, "(?=%)"), normalize_escape))


def _resolve_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(substr(regexp_replace(path, r"/\.\.?$", "$0/"), lit(2)), "/")
    return concat(
        lit("/"),
        array_join(
            aggregate(segments, array().cast("array<string>"), apply_segment), "/"
        ),
    )


def _sort_query_parameters(query: Column) -> Column:
    """Drop empty and tracking parameters, and sort the rest by name.

    Repeated parameters keep their order, which may matter to the server.
    """

    def compare_names(left: Column, right: Column) -> Column:
        a, b = (substring_index(parameter, "=", 1) for parameter in (left, right))
        return when(a < b, -1).when(a > b, 1).otherwise(0)

    exclude_pattern = f"(?i)^$|^({'|'.join(TRACKING_PARAMETERS)})(=|$)"
    parameters = array_sort(
        F.filter(split(query, "&"), lambda param: ~param.rlike(exclude_pattern)),
        compare_names,
    )
    return let(
        array_join(parameters, "&"),
        lambda qs: when(qs != "", concat(lit("?"), qs)).otherwise(""),
    )
