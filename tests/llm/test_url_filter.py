import re

from pyspark.sql import functions as F

from hackney.llm.url_filter import RULES, build_filter, host_and_path, judge_urls, unwanted_hosts, url_verdicts


def test_filter_is_exact_for_every_key_of_the_corpus(spark):
    corpus = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = corpus.where("key LIKE '%7'").union(spark.createDataFrame([(None,), ("elsewhere",), ("k7",)], "key string"))
    for part_keys in (1_000_000, 700):
        found = build_filter(corpus.union(corpus.limit(10)), listed, part_keys)
        assert max(map(len, found.parts)) > 2
        assert len(found.parts) == (1 if part_keys > 2_000 else 3)
        assert corpus.where(found.has(F.col("key")) != F.col("key").endswith("7")).count() == 0


def test_filter_of_an_empty_list_or_corpus(spark):
    none = spark.createDataFrame([], "key string")
    some = spark.createDataFrame([("a",)], "key string")
    assert some.where(build_filter(some, none).has(F.col("key"))).count() == 0
    assert some.where(build_filter(none, some).has(F.col("key"))).count() == 0
    assert some.where(build_filter(some, some).has(F.col("key"))).count() == 1


def test_host_and_path(spark):
    cases = {"http://A.Example.ORG/En/1?x#y": ("a.example.org", "/En/1"), "x://h": ("h", ""), "h?u=http://b/c": ("b", "/c"), "http://h?/p": ("h", ""),
             "//h/p": ("", ""), None: ("", ""), "": ("", ""), "http:///p": ("", "/p"), "ÄB://É.C#/p": ("É.c", "")}
    host, path = host_and_path(F.col("url"))
    got = spark.createDataFrame([(u,) for u in cases], "url string").select("url", host, path).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == cases


def _expected(url, rules, listed):
    host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url if url and "://" in url else "://").groups()
    under = lambda name: host == name or host.endswith("." + name)
    fits = [r for r in rules if under(r[: r.index("/")]) and path.startswith(r[r.index("/"):])]
    rule = max(fits, key=len, default=None)
    return rule, rules[rule] if rule else "block" if any(map(under, listed)) else "allow"


def test_longest_rule_wins_and_the_list_decides_the_rest(spark):
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12", "/en/2", "/de/1", "/fr/1", "/x" * 5_000]
    urls = [f"http://{h}{p}" for h in ("example.org", "a.b.example.org", "bexample.org", "com", "bad.com", "x.bad.com", "notbad.com", "", "." * 300) for p in paths]
    urls += [None, "", "example.org/es/", urls[0]]
    table = spark.createDataFrame([(i, u, "kept", "old") for i, u in enumerate(urls)], "id int, url string, other string, rule string")
    listed = spark.createDataFrame([("bad.com",), ("gone.net",)], "key string")
    got = judge_urls(table, RULES, listed).collect()
    assert {r["id"]: (r["rule"], r["verdict"]) for r in got} == {i: _expected(u, RULES, ["bad.com", "gone.net"]) for i, u in enumerate(urls)}
    assert len(got) == len(urls) and all(r["other"] == "kept" for r in got)
    assert judge_urls(table.limit(0), RULES, listed).collect() == []


def test_verdicts_of_a_folder(spark, tmp_path):
    # made up for the test
    rows = [(1, "http://win.net/a", "<p>Casino!</p>"), (2, "http://win.net/b", "<p>casino</p>"), (3, "http://good.net/", "<p>casinos</p>"),
            (4, "http://good.net/x", None), (5, "http://a.win.org/", "spam"), (5, "http://a.win.org/", "spam"), (6, None, "pills")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["key"] for r in unwanted_hosts(pages).collect()} == {"win.net", "a.win.org"}
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = url_verdicts(spark, str(tmp_path))
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(tuple(r) for r in got.where("page_id != 6").collect()) == [
        (1, "win.net", "/a", None, "block"), (2, "win.net", "/b", None, "block"), (3, "good.net", "/", None, "allow"),
        (4, "good.net", "/x", None, "allow"), (5, "a.win.org", "/", "org/", "allow"), (5, "a.win.org", "/", "org/", "allow")]
    assert [tuple(r) for r in got.where("page_id = 6").collect()] == [(6, "", "", None, "allow")]
