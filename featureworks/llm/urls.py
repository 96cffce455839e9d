"""Column expressions for parsing URLs and extracting canonical and redirect targets from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    trim,
    when,
)

from featureworks.llm.expressions import (
    ascii_lower,
    let,
    extract_matches,
    null_to_empty,
)

_TRACKING_PARAMETER = r"^(utm_\w+|fbclid|gclid|msclkid)(=|$)"
# Match entire comments and scripts so that tags inside them are skipped.
_LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|(?:link|meta)\s[^<>]*>)"
)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and a ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def _extract_query(url: Column) -> Column:
    """Extract the query string with its leading ``?``, removing tracking parameters."""
    parameters = split(
        regexp_extract(null_to_empty(url), r"://[^?#]*\??([^#]*)", 1), "&"
    )
    query = array_join(
        F.filter(
            parameters, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
        ),
        "&",
    )
    return regexp_replace(query, "(?s)^(?=.)", "?")


def normalise_url(url: Column) -> Column:
    """Strip the scheme, default port, tracking parameters and fragment. Return null if the URL has no host."""
    host = nullif(regexp_replace(extract_host(url), ":(80|443)$", ""), lit(""))
    return concat(
        host,
        coalesce(nullif(extract_path(url), lit("")), lit("/")),
        _extract_query(url),
    )


def canonicalise_url(url: Column) -> Column:
    """Return the conventional redirect target, without a ``www.`` or ``m.`` prefix, index file or trailing slash."""
    host = regexp_replace(extract_host(url), r"^(www|m)\.(?=.*\.)", "")
    path = regexp_replace(extract_path(url), r"/(index\.(html?|php))?$", "")
    return concat(lit("https://"), host, path, _extract_query(url))


def extract_declared_targets(html: Column, url: Column) -> Column:
    """Extract the absolute URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike(r"(?i)^<link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.rlike(r"(?i)^<meta") & (
            lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        refresh_url = regexp_extract(
            _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1
        )
        return trim(
            when(is_canonical, _extract_attribute(tag, "href")).when(
                is_refresh, refresh_url
            )
        )

    raw_targets = F.filter(
        transform(
            extract_matches(null_to_empty(html), _LINK_TAG_PATTERN), extract_target
        ),
        lambda target: target != "",
    )
    return transform(
        raw_targets,
        lambda target: resolve_url(replace(target, lit("&amp;"), lit("&")), url),
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""", 1)
    return regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2")


def resolve_url(reference: Column, base: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL, collapsing ``.`` and ``..`` in relative links."""
    scheme, origin = regexp_extract(base, "^[^:]*:", 0), regexp_extract(
        base, "^.*?://[^/?#]*", 0
    )
    path = regexp_extract(reference, "^[^?#]*", 0)
    query_and_fragment = substring(reference, length(path) + 1, length(reference))
    directory = concat(regexp_extract(extract_path(base), "(?s)^(.*)/", 1), lit("/"))
    absolute_path = (
        when(path == "", extract_path(base))
        .when(path.startswith("/"), path)
        .otherwise(concat(directory, path))
    )
    return (
        when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(scheme, reference))
        .otherwise(
            concat(origin, _remove_dot_segments(absolute_path), query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_extract(acc, "(?s)^(.*)/", 1)
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat_ws("/", acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return let(
        segments,
        lambda parts: aggregate(F.slice(parts, 2, size(parts)), lit(""), apply_segment),
    )
