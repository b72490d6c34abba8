"""Column expressions over URLs: authority, host, path, homepage flags, subsections.

All functions return native Spark expressions so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Homepage paths of the strict form (exact path match).
STRICT_HOMEPAGE_PATHS = ["", "/", "/index.html", "/index.htm"]
# Homepage names of the lenient form (path with outer slashes removed).
LENIENT_HOMEPAGE_NAMES = ["", "index.html", "index.php", "index.htm"]

_ABSOLUTE_HTTP = r"^https?://"
_AUTHORITY = r"^[^:/?#]+://([^/?#]*)"
_SCHEMELESS_AUTHORITY = r"^(?:[A-Za-z0-9+.\-]+:)?//([^/?#]*)"
_PATH = r"^[^:/?#]+://[^/?#]*([^?#]*)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_absolute_http(url) -> Column:
    """True when the text starts with exactly ``http://`` or ``https://`` (case-sensitive)."""
    u = _col(url)
    return u.startswith("http://") | u.startswith("https://")


def url_authority(url) -> Column:
    """Text between ``scheme://`` and the first ``/``, ``?`` or ``#`` (user info and port kept).

    A URL without ``//`` is treated as a bare host, the way domain extraction reads it.
    """
    u = _col(url)
    return F.when(
        u.rlike(_SCHEMELESS_AUTHORITY), F.regexp_extract(u, _SCHEMELESS_AUTHORITY, 1)
    ).otherwise(F.regexp_extract(u, r"^([^/?#]*)", 1))


def has_unbalanced_brackets(url) -> Column:
    """True when the authority holds a '[' without ']' or the reverse; such URLs cannot be parsed."""
    u, a = _col(url), url_authority(url)
    return (u.contains("[") | u.contains("]")) & (a.contains("[") != a.contains("]"))


def url_host(url) -> Column:
    """Host of a URL: authority minus everything up to the last '@', a ``:port`` and one trailing dot."""
    a = url_authority(url)
    no_user = F.regexp_replace(a, r"^.*@", "")
    no_port = F.regexp_replace(no_user, r":[0-9]*$", "")
    return F.regexp_replace(no_port, r"\.$", "")


def ascii_lower(text) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return F.translate(_col(text), ascii_uppercase, ascii_lowercase)


def page_address(url) -> Column:
    """One address for all spellings of a page: ``shop.de/?a=B`` for ``http://me@Shop.de.:80?a=B#c``.

    Scheme, user info, default port, the host's last dot and the fragment go, the host is
    lower-cased and followed by a slash. Path and query stay exact, and so does any text
    that is not an absolute http(s) URL.
    """
    u = _col(url)
    no_user = F.regexp_replace(F.regexp_extract(u, r"^https?://([^/?#]*)", 1), r"(?s)^.*@", "")
    host = F.regexp_replace(F.regexp_replace(no_user, r":(80|443)?\z", ""), r"\.\z", "")
    rest = F.regexp_extract(u, r"^https?://[^/?#]*([^#]*)", 1)
    slash = F.when(rest.startswith("/"), "").otherwise("/")
    return F.when(is_absolute_http(u), F.concat(ascii_lower(host), slash, rest)).otherwise(u)


def reversed_host(url) -> Column:
    """The lower-cased host of a URL with its parts in reverse order, ``de.shop.www``; an IPv4 host stays as it is."""
    host = ascii_lower(url_host(url))
    return F.when(is_ipv4(host), host).otherwise(F.array_join(F.reverse(F.split(host, r"\.")), "."))


def url_path(url) -> Column:
    """The path as a standard URL parser reports it.

    Tabs, CR and LF are deleted; the path runs from the end of the host to the first
    '?' or '#'; a final ``;params`` part (a ';' with no '/' after it) is removed.
    No decoding, case kept. Non-absolute input gives the empty string.
    """
    u = F.regexp_replace(_col(url), r"[\t\r\n]", "")
    p = F.regexp_extract(u, _PATH, 1)
    return F.regexp_replace(p, r";[^/]*$", "")


def is_homepage_strict(url) -> Column:
    """Path is exactly '', '/', '/index.html' or '/index.htm'."""
    return url_path(url).isin(STRICT_HOMEPAGE_PATHS)


def is_homepage_lenient(url) -> Column:
    """Path with all outer '/' removed is '', 'index.html', 'index.php' or 'index.htm'."""
    return F.btrim(url_path(url), F.lit("/")).isin(LENIENT_HOMEPAGE_NAMES)


def subsection_lenient(url) -> Column:
    """First path segment after the leading slashes; the empty string when there is none."""
    return F.regexp_extract(url_path(url), r"^/*([^/]*)", 1)


def subsection_strict(url) -> Column:
    """First non-empty path segment; NULL when the path has none."""
    return F.nullif(subsection_lenient(url), F.lit(""))


def homepage_flag(url, mode: str = "strict") -> Column:
    if mode == "strict":
        return is_homepage_strict(url)
    if mode == "lenient":
        return is_homepage_lenient(url)
    raise ValueError(f"mode must be 'strict' or 'lenient', not {mode!r}")


def subsection(url, mode: str = "strict") -> Column:
    if mode == "strict":
        return subsection_strict(url)
    if mode == "lenient":
        return subsection_lenient(url)
    raise ValueError(f"mode must be 'strict' or 'lenient', not {mode!r}")


def domain_bucket(domain, buckets: int = 100) -> Column:
    """Stable hash bucket: first 4 bytes of MD5(utf-8 text) as an unsigned integer, modulo ``buckets``.

    The value is the same in every process and can be reproduced in any SQL engine.
    """
    d = _col(domain)
    return (F.conv(F.substring(F.md5(d), 1, 8), 16, 10).cast("long") % F.lit(buckets)).cast("int")


_IPV4 = r"^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$"


def is_ipv4(text) -> Column:
    """True for a dotted-quad IPv4 literal with octets 0 to 255."""
    return F.coalesce(_col(text).rlike(_IPV4), F.lit(False))


def ipv4_to_long(text) -> Column:
    """a.b.c.d as a*2^24 + b*2^16 + c*2^8 + d; NULL unless ``text`` is an IPv4 literal."""
    t = _col(text)
    parts = F.split(t, r"\.")
    value = (
        F.get(parts, 0).cast("long") * F.lit(16777216)
        + F.get(parts, 1).cast("long") * F.lit(65536)
        + F.get(parts, 2).cast("long") * F.lit(256)
        + F.get(parts, 3).cast("long")
    )
    return F.when(is_ipv4(t), value)


def rule_category(registered_domain) -> Column:
    """Fixed fallback category of a registered domain, first rule that applies wins.

    Ends with .edu: Education; .gov: Government; .org: Non-Profit; contains shop or
    store: E-Commerce; blog: Blog; news: News; otherwise NULL. Case is ignored.
    """
    d = F.lower(_col(registered_domain))
    return (
        F.when(d.endswith(".edu"), F.lit("Education"))
        .when(d.endswith(".gov"), F.lit("Government"))
        .when(d.endswith(".org"), F.lit("Non-Profit"))
        .when(d.contains("shop") | d.contains("store"), F.lit("E-Commerce"))
        .when(d.contains("blog"), F.lit("Blog"))
        .when(d.contains("news"), F.lit("News"))
    )


def trimmed_line(line) -> Column:
    """A listing line with surrounding white space, including CR, removed."""
    return F.regexp_replace(_col(line), r"^\s+|\s+$", "")


def path_part(path, index: int) -> Column:
    """The ``index``-th '/'-separated part of a path, counting from 0; NULL when absent."""
    return F.get(F.split(_col(path), "/"), index)


def file_name(path) -> Column:
    """Last '/'-separated part of a path."""
    return F.substring_index(_col(path), "/", -1)


def output_name(path) -> Column:
    """``links_`` plus the file name with every '.warc.gz' removed."""
    return F.concat(F.lit("links_"), F.replace(file_name(path), F.lit(".warc.gz"), F.lit("")))
