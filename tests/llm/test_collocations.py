import random
import re
from collections import Counter

from hackney.llm.collocations import collocations, phrase_counts, top_collocations


def _expected(rows, least, top):
    """The same by counting every phrase of every clause."""
    counts, out = {}, set()
    for lang, text in rows:
        c = counts.setdefault("und" if lang is None else lang, Counter())
        for clause in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", clause)
            c[()] += len(words)
            c.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        phrases = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        parts = {q[i : i + k] for q, f in phrases.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * f >= 80 * phrases[q[i : i + k]]}
        found = []
        for p, a in phrases.items():
            if p not in parts:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, c[()], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


def test_equals_counting_every_phrase(spark):
    rng = random.Random(3)
    words = ["of", "the", "New", "york", "ß", "naïve", "a", "b", "c\u00a0d", "x-y"]
    rows = [(rng.choice(["en", "de", None, "und", "a\nb"]), " ".join(rng.choice(words) + rng.choice(["", "", "", ",", "\t", "\n", "."]) for _ in range(rng.randint(0, 60))))
            for _ in range(300)]
    rows += [("en", None), ("en", ""), (None, " \n."), ("en", "New York city hall " * 4_000), ("fr", "la la la la la la " * 40)]
    docs = spark.createDataFrame([(lang, text, 0) for lang, text in rows], "lang string, text string, n int").repartition(7)
    for least, top in ((5, 30), (2, 2_000)):
        got = [tuple(r) for r in collocations(phrase_counts(docs, least=least), top=top).collect()]
        assert set(got) == _expected(rows, least, top) and len(got) == len(set(got))


def test_counts_do_not_depend_on_batches(spark):
    docs = spark.createDataFrame([("en", f"one two three {i % 3}") for i in range(200)], "lang string, text string")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    try:
        spark.conf.set(batch, "2")
        got = {r["phrase"]: r["f"] for r in phrase_counts(docs, least=60).collect()}
    finally:
        spark.conf.set(batch, before)
    assert got["one two three"] == got["two"] == 200 and got[""] == 800 and got["three 1"] == 67


def test_empty_table_and_columns(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = top_collocations(spark, str(tmp_path))
    assert got.dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string"), ("a", "bigint"), ("l", "bigint"), ("r", "bigint"), ("n", "bigint"), ("score", "bigint")]
    assert got.collect() == []
