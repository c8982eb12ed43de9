"""URL verdicts against reference SQL and by hand for odd URLs."""

from __future__ import annotations

import pytest
from compare import assert_same

from tableforge.llm.url_rules import PAGE_VERDICTS_SQL, judge_urls, page_verdicts


@pytest.mark.parametrize("size", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, size):
    folder = request.getfixturevalue(size)
    assert_same(page_verdicts(spark, folder), folder, PAGE_VERDICTS_SQL)


def test_odd_urls(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("b.net", "/x/ab", "allow"),
                                   ("com", "", "block"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {
        None: ("", "", None, "allow"), "no scheme.net/": ("", "", None, "allow"),
        "http://A.Example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/english": ("example.net", "/english", "net/", "block"),
        "http://example.net?q=http://other.com/": ("example.net", "", None, "allow"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://b.net/x/abc": ("b.net", "/x/abc", "b.net/x/ab", "allow"), "ftp://x.com#f": ("x.com", "", "com", "block"),
        "http://": ("", "", None, "allow"), "http://" + "a." * 3000 + "net/" + "d/" * 3000: None,
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate([*cases, "ftp://x.com#f"])],
                                  "page_id bigint, url string, host string")
    got = sorted(map(tuple, judge_urls(pages, rules).collect()))
    assert len(got) == len(cases) + 1
    for row, want in zip(got, cases.values()):
        assert want is None and row[3:] == ("net/", "block") or row[1:] == want
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
