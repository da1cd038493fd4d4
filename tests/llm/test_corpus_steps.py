"""Line dedup, quality rules and source mixing on small rows, odd ones included."""

import hashlib

import pytest
from pyspark.sql import functions as F

from hackney.llm.line_dedup import drop_shared_lines
from hackney.llm.quality_rules import learn_rules, learned_verdict, with_text_stats
from hackney.llm.source_mix import capped_targets, take_from_sources

LONG = "this line is long enough to count"


def test_shared_lines_stay_in_the_largest_id(spark):
    rows = [(1, f"{LONG}\nown one\n{LONG}"), (2, f" \t{LONG.upper()}\r\nshort\n"), (3, f"a\n{LONG}\n\nb"), (4, "short"), (5, "short"),
            (6, "short"), (7, None), (8, ""), (None, "x"), (2, f" \t{LONG.upper()}\r\nshort\n")]
    docs = spark.createDataFrame([(*r, "kept", 9) for r in rows], "doc_id long, text string, key string, n_lines int")
    got = drop_shared_lines(docs)
    assert got.columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    assert sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == [
        (0, "x", 1, 0), (1, "own one", 3, 2), (2, "short\n", 3, 1), (2, "short\n", 3, 1), (3, f"a\n{LONG}\n\nb", 4, 0),
        (4, "short", 1, 0), (5, "short", 1, 0), (6, "short", 1, 0), (7, "", 1, 0), (8, "", 1, 0)]
    assert drop_shared_lines(docs.limit(0)).collect() == []


def test_two_rows_of_one_id_are_one_document(spark):
    docs = spark.createDataFrame([(1, LONG), (1, LONG + "\nmore"), (2, LONG)], "doc_id long, text string")
    assert drop_shared_lines(docs).agg(F.sum("n_dropped")).first()[0] == 0
    assert drop_shared_lines(docs, min_docs=2).agg(F.sum("n_dropped")).first()[0] == 2


@pytest.mark.parametrize(("text", "stats"), [
    (None, (0, 0, 0, 0, 0)), (" \n\t", (0, 0, 0, 0, 0)), ("a b c a b c", (6, 6, 0, 0, 6)), ("a a a a", (4, 4, 0, 0, 4)),
    ("a b c d\na b c", (7, 7, 0, 0, 6)), ("é<b>\n\né<b>\n \n \n#", (3, 9, 5, 1, 0)), ("a b c x b c y a b c", (10, 10, 0, 0, 6))])
def test_text_stats(spark, text, stats):
    row = with_text_stats(spark.createDataFrame([(text, "x")], "text string, w string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == stats
    assert row.w == "x"


def test_rules_find_the_planted_thresholds(spark):
    rows = spark.range(900).select(
        "id", (F.col("id") % 3 == 0).alias("held_back"), (F.col("id") % 10 / 10).alias("symbol_share"),
        (F.col("id") % 7 / 7).alias("repeat_share")).withColumn("bad", F.expr("int(symbol_share > 0.75 or repeat_share > 0.8)"))
    rules = learn_rules(rows, ("symbol_share", "repeat_share"))
    assert {c.feature for rule in rules for c in rule} == {"symbol_share", "repeat_share"}
    wrong = rows
    for rule in rules:
        for c in rule:
            wrong = wrong.where(~c.column())
    assert wrong.where("bad = 1").count() == 0
    assert learn_rules(rows.limit(0), ("symbol_share",)) == []


def test_without_labels_everything_is_kept(spark):
    stats = with_text_stats(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert stats.select(learned_verdict(stats, labels)).first()[0] is True


def fill(sizes, budget, epochs):
    """Clamp and share out again, step by step."""
    free, target = {s for s, *_ in sizes}, {}
    while free:
        rest, weight = budget - sum(target.values()), sum(w for s, _, w in sizes if s in free)
        over = {s: epochs * n for s, n, w in sizes if s in free and rest * w / weight > epochs * n}
        if not over:
            return target | {s: rest * w / weight for s, _, w in sizes if s in free}
        target |= over
        free -= over.keys()
    return target


@pytest.mark.parametrize("sizes", [[("a", 10, 1.0), ("b", 500, 2.0), ("c", 20, 3.0), (None, 0, 1.0)], [("a", 5, 1.0)], [("a", 5, 1.0), ("b", 5, 1.0), ("c", 900, 2.0)]])
def test_targets_equal_clamping_step_by_step(spark, sizes):
    got = capped_targets(spark.createDataFrame(sizes, "source string, source_size long, weight double"), 3).collect()
    assert {r.source: pytest.approx(r.target) for r in got} == fill(sizes, sum(n for _, n, _ in sizes), 3)


def test_mix_reaches_its_targets_and_repeats(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("case when id % 3 = 0 then 'big' when id % 50 = 1 then 'tiny' when id % 4 = 1 then null else 'mid' end").alias("source"),
                                    F.expr("repeat('word ', int(id % 9))").alias("text"), F.lit(1).alias("copies"), F.lit(2).alias("target"))
    mix = take_from_sources(docs).withColumn("size", F.expr("size(filter(split(row.text, ' '), x -> x != ''))"))
    first = mix.orderBy("row.doc_id").collect()
    assert first == take_from_sources(docs.repartition(7)).withColumn("size", mix_size()).orderBy("row.doc_id").collect()
    for source in ("big", "tiny", "mid", None):
        own = [r for r in first if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 9
        assert max(r.copies for r in own) <= 3
    assert take_from_sources(docs.limit(0)).collect() == []


def mix_size():
    return F.expr("size(filter(split(row.text, ' '), x -> x != ''))")


def test_no_text_is_taken_more_often_than_allowed(spark):
    rows = [(i, "a b c" if i % 2 else "", "small") for i in range(40)] + [(100 + i, "a b c " * 50, "large") for i in range(40)]
    mix = take_from_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 50))
    # the small source is at its limit, and texts without words are no exception
    assert {r["copies"] for r in mix.where("source = 'small'").collect()} == {3}
