"""URL path, homepage and subsection expressions against hand-written cases and Python's URL parser."""

from __future__ import annotations

from urllib.parse import urlparse

from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.functions import urls

# (suffix after https://example.com, strict, lenient, strict subsection, lenient subsection)
CASES = [
    ("", True, True, None, ""),
    ("/", True, True, None, ""),
    ("/index.html", True, True, "index.html", "index.html"),
    ("/page.html", False, False, "page.html", "page.html"),
    ("/blog/post", False, False, "blog", "blog"),
    ("/index.php", False, True, "index.php", "index.php"),
    ("/index.htm/", False, True, "index.htm", "index.htm"),
    ("//", False, True, None, ""),
    ("//x//y", False, False, "x", "x"),
    ("/?q=/z", True, True, None, ""),
    ("/index.html;s=1", True, True, "index.html", "index.html"),
    ("/a;v=1/b", False, False, "a;v=1", "a;v=1"),
    ("/a b#top", False, False, "a b", "a b"),
    ("/blog/index.html", False, False, "blog", "blog"),
    ("/INDEX.HTML", False, False, "INDEX.HTML", "INDEX.HTML"),
]


def test_homepage_and_subsection_cases(spark):
    df = spark.createDataFrame([("https://example.com" + c[0],) for c in CASES], "url string")
    got = df.select(
        urls.is_homepage_strict("url"),
        urls.is_homepage_lenient("url"),
        urls.subsection_strict("url"),
        urls.subsection_lenient("url"),
    ).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in CASES]


def test_domain_bucket_is_stable_md5_prefix(spark):
    row = spark.createDataFrame([("a",)], "d string").select(urls.domain_bucket("d")).first()
    assert row[0] == 0x0CC175B9 % 100 == 77


def test_ipv4_to_long(spark):
    rows = spark.createDataFrame([("10.1.2.3",), ("256.1.1.1",), ("x",)], "ip string").select(
        urls.ipv4_to_long("ip")
    ).collect()
    assert [r[0] for r in rows] == [10 * 2**24 + 1 * 2**16 + 2 * 256 + 3, None, None]


PATH_CHARS = st.text(alphabet="abcXYZ019/;.?#=&% -_~", max_size=25)


@settings(max_examples=150, deadline=None)
@given(host=st.sampled_from(["example.com", "a.b.co.uk:8080", "user@h.de"]), rest=PATH_CHARS,
       scheme=st.sampled_from(["http", "https"]))
def test_path_matches_python_parser(spark, host, rest, scheme):
    url = f"{scheme}://{host}{rest}"
    got = spark.createDataFrame([(url,)], "url string").select(urls.url_path("url")).first()[0]
    assert got == urlparse(url).path
