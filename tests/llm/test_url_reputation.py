import pytest

from shelflife.llm import url_reputation as ur

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1")]


def judge(spark, urls, outcomes=()):
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id long, url string, host string")
    seen = spark.createDataFrame(list(outcomes), "url string, good boolean")
    return {r.page_id: r for r in ur.judge_urls(pages, seen, RULES).collect()}


def test_host_path_and_longest_rule(spark):
    rows = judge(spark, ["http://WWW.Example.org/en/12?x#y", "https://a.example.org/es/", "x://notexample.org/es/a",
                         "http://example.org", None, "no scheme/path", "http://é.ORG/a://b", "", "https://É.net?q"])
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(4)] == [
        ("www.example.org", "/en/12", "example.org/en/1", "block"), ("a.example.org", "/es/", "example.org/es/", "block"),
        ("notexample.org", "/es/a", "org/", "allow"), ("example.org", "", None, "allow")]
    assert [(rows[i].host, rows[i].path) for i in range(4, 9)] == [
        ("", ""), ("", ""), ("é.org", "/a://b"), ("", ""), ("É.net", "")]


def test_reputation_blocks_bad_hosts_only_with_enough_outcomes(spark):
    # Invented outcomes: one host with many bad pages, one with a single bad page, many good hosts.
    outcomes = [("http://bad.spam.net/%d" % i, False) for i in range(60)] + [("http://new.site.com/", False)]
    outcomes += [(f"http://h{h}.site.com/{i}", i % 10 > 0) for h in range(20) for i in range(30)]
    outcomes += [(None, True), ("http://bad.spam.net/", None)]
    rows = judge(spark, ["http://bad.spam.net/a", "http://new.site.com/b", "http://h1.site.com/", "http://unseen.xyz/"],
                 outcomes)
    assert [rows[i].verdict for i in range(4)] == ["block", "allow", "allow", "allow"]
    assert rows[0].host_pages == 60 and rows[3].host_pages == 0
    assert 0.5 < rows[1].good_share < rows[2].good_share + 0.1
    assert all(r.lower <= r.good_share <= r.upper for r in rows.values())


def test_empty_tables_and_repeated_pages(spark):
    assert judge(spark, []) == {}
    pages = spark.createDataFrame([(1, "http://a.org/"), (1, "http://a.org/")], "page_id long, url string")
    none = spark.createDataFrame([], "url string, good boolean")
    assert ur.judge_urls(pages, none, RULES).count() == 2


@pytest.mark.parametrize("html, good", [("<p>" + "word " * 60 + "</p>", True), ("<script>" + "x " * 90 + "</script><p>hi</p>", False),
                                        ("", False), (None, None)])
def test_page_outcome_counts_visible_words(spark, html, good):
    pages = spark.createDataFrame([("u", html)], "url string, html string")
    assert ur.text_outcomes(pages).first().good is good
