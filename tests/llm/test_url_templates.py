"""URL verdicts by rules and by learned path templates, on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.llm.url_templates import judge_urls


def test_rules(spark):
    expected = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "HTTP://Sub.Example.NET/en/page?q=1#f": ("sub.example.net", "/en/page", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.com/de/x": ("badexample.com", "/de/x", None, "allow"),
        "http://example.com/de/x": ("example.com", "/de/x", "example.com/de/", "block"),
        "http://w.org/fr/": ("w.org", "/fr/", "org/fr/", "allow"),
        "http://net": ("net", "", None, "allow"),
        "http://host?x=/y": ("host", "", None, "allow"),
        "http://first/a://second/b": ("first", "/a://second/b", None, "allow"),
        "no scheme/path": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://long.example/" + "a/" * 50_000: ("long.example", "/" + "a/" * 50_000, None, "allow"),
    }
    rows = [(i, u, "extra", 1) for i, u in enumerate(expected)] + [(0, next(iter(expected)), "extra", 1)]
    pages = spark.createDataFrame(rows, "page_id int, url string, host string, pages int")
    found = judge_urls(pages).collect()
    assert len(found) == len(rows)
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == dict(enumerate(expected.values()))
    assert judge_urls(pages.limit(0)).count() == 0


def test_templates_learn_from_labels(spark):
    rows = [(f"http://shop.example/offers/{i}", "block") for i in range(30)]
    rows += [(f"http://shop.example/guides/{i}", "allow") for i in range(30)]
    rows += [("http://shop.example/offers/new", None), ("http://shop.example/guides/new", None), ("http://other.example/offers/1", None)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id int, url string, label string")
    found = {r["page_id"]: r for r in judge_urls(pages, rules=(), label=F.col("label")).collect()}
    assert [found[i]["verdict"] for i in (60, 61, 62)] == ["block", "allow", "allow"]
    assert found[60]["template"] == found[0]["template"] == "/offers/*"


def test_rules_say_nothing_of_other_rare_sections(spark):
    sections = {"en": 970, "de": 15, "es": 15}
    urls = [(f"http://www.example.com/{s}/{i}",) for s, n in sections.items() for i in range(n)]
    found = judge_urls(spark.createDataFrame(urls, "url string"), keep=("url",)).groupBy("verdict", F.split("path", "/")[1]).count()
    assert {tuple(r) for r in found.collect()} == {("allow", "en", 970), ("block", "de", 15), ("allow", "es", 15)}


def test_rules_teach_templates(spark):
    """Where nearly all of a host is blocked, so are its like sections and the front page of the blocked one."""
    counts = {"a.example.com": {"de": 60, "fr": 3, "shop": 4}, "b.example.com": {"de": 6, "fr": 60}}
    urls = [(f"http://{h}/{s}/{i if s != 'shop' else 'about'}",) for h, c in counts.items() for s, n in c.items() for i in range(n)]
    urls += [("http://a.example.com/de",), ("http://b.example.com/de",)]
    found = judge_urls(spark.createDataFrame(urls, "url string"), keep=("url",))
    verdicts = {(r["host"], r["path"].split("/")[1], r["rule"] is None): r["verdict"] for r in found.collect()}
    assert verdicts == {
        ("a.example.com", "de", False): "block", ("a.example.com", "fr", True): "block", ("a.example.com", "shop", True): "allow",
        ("a.example.com", "de", True): "block", ("b.example.com", "de", False): "block", ("b.example.com", "fr", True): "allow",
        ("b.example.com", "de", True): "allow"}


def test_templates_reach_any_depth(spark):
    rows = [(f"http://blog.example/a/b/2024/{section}/{i}", label)
            for section, label in (("spam", "block"), ("news", "allow")) for i in range(40)]
    rows += [("http://blog.example/a/b/2023/spam/new", None), ("http://blog.example/a/b/2023/news/new", None)]
    rows += [("http://trap.example" + "/x" * (n + 1) + "/y", None) for n in range(300)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id int, url string, label string")
    found = {r["page_id"]: r for r in judge_urls(pages, rules=(), label=F.col("label")).collect()}
    assert [(found[i]["template"], found[i]["verdict"]) for i in (80, 81)] == [
        ("/a/b/*/spam/*", "block"), ("/a/b/*/news/*", "allow")]
    assert {found[i]["template"] for i in range(82, 382)} == {"/x/y/*"}
