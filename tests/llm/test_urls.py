"""URL rules and learned path templates."""

import random

from arenastat.llm import urls


def judged(spark, addresses, rules=urls.RULES):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(addresses)], "page_id long, url string, host string")
    return {r.url: r for r in urls.judge_urls(pages, rules).collect()}


def test_the_longest_fitting_rule_decides(spark):
    want = {
        "https://Example.COM/en/a?x=1": ("example.com", "/en/a", "example.com/en/", "block"),
        "https://www.example.com/en/a#t": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://m.example.com/en/b": ("m.example.com", "/en/b", "example.com/en/", "block"),
        "http://notexample.com/en/b": ("notexample.com", "/en/b", "com/", "allow"),
        "http://example.com/En/b": ("example.com", "/En/b", "com/", "allow"),
        "ftp://x.net/es/1": ("x.net", "/es/1", "net/es/", "block"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://x.com?u=http://y.net/es/": ("x.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    found = judged(spark, list(want))
    assert {u: (r.host, r.path, r.rule, r.verdict) for u, r in found.items()} == want


def test_pages_like_blocked_ones_are_blocked(spark):
    rules = [("shop.org/ad/1", "block"), ("shop.org/news/1", "allow")]
    addresses = [f"http://shop.org/{kind}/{n}" for kind in ("ad", "news") for n in range(1000)]
    found = judged(spark, addresses, rules)
    assert found["http://shop.org/ad/7"].rule is None
    assert found["http://shop.org/ad/7"].verdict == "block"
    assert found["http://shop.org/ad/7"].template == "/ad/*"
    assert found["http://shop.org/news/7"].verdict == "allow"


def test_pages_without_a_rule_are_judged_by_what_their_host_shows(spark):
    rows = [(f"http://plain.org/en/{n}", False) for n in range(5)] + [(f"http://x.net/es/{n}", None) for n in range(200)]
    rows += [(f"http://games.org/{n}", n > 0) for n in range(20)]
    pages = spark.createDataFrame(rows, "url string, shown boolean")
    found = {r.url: r.verdict for r in urls.judge_urls(pages, urls.RULES, "shown").collect()}
    want = {"plain.org": "allow", "games.org": "block", "x.net": "block"}
    assert found == {u: want[u.split("/")[2]] for u, _ in rows}


def test_a_template_is_blocked_by_what_its_pages_say(spark, tmp_out):
    """Texts made up for the test: neither the rules nor any name tells the two branches of the host apart."""
    rng = random.Random(4)

    def text(bad):
        return " ".join(rng.choice(["vile", "scum", "filth"] if bad and rng.random() < 0.3 else ["tree", "river", "stone", "cloud"]) for _ in range(60))

    docs = [(i, text(i % 2)) for i in range(400)]
    pages = [(i, f"http://forum.org/{'ab'[i % 2]}/{i}", f"<html><p class='x'>{text(i % 2)}</p></html>" if i % 10 < 8 else None) for i in range(400)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i, _ in docs], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_out}/pages.parquet")
    rows = urls.judged_pages(spark, tmp_out).collect()
    assert {(r.template, r.rule, r.verdict) for r in rows} == {("/a/*", None, "allow"), ("/b/*", None, "block")} and len(rows) == 400


def test_endless_paths(spark):
    """A crawler trap: every page's path is longer than the last one's."""
    found = judged(spark, [f"http://trap.org/{'a/' * n}" for n in range(1, 400)] + ["http://trap.org/" + "b/c/" * 50_000])
    assert len(found) == 400 and {r.verdict for r in found.values()} == {"allow"}


def test_deep_branches_have_templates_of_their_own(spark):
    rules = [("shop.org/a/b/c/d/ad/1", "block"), ("shop.org/a/b/c/d/news/1", "allow")]
    found = judged(spark, [f"http://shop.org/a/b/c/d/{kind}/{n}" for kind in ("ad", "news") for n in range(1000)], rules)
    assert found["http://shop.org/a/b/c/d/ad/7"].verdict == "block"
    assert found["http://shop.org/a/b/c/d/news/7"].verdict == "allow"


def test_repeated_rows_stay_and_empty_table_is_fine(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x")] * 3 + [(None, None)], "page_id long, url string")
    assert urls.judge_urls(pages, urls.RULES).count() == 4
    assert urls.judge_urls(pages.limit(0), urls.RULES).count() == 0
