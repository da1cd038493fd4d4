"""The shingle join against a comparison of all pairs, on made-up words."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from hackney.llm.ngram_join import link_near_copies, near_copies_stage
from hackney.session import shared_dir


def shingles(text, width):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def components(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    smallest = {i: i for i in sets}

    def find(i):
        while smallest[i] != i:
            i = smallest[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = find(a), find(b)
                smallest[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus():
    """Copies, a family of edited copies larger than the limit for rare shingles, texts that share a passage, odd texts."""
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(5))
    base, passage = [word() for _ in range(90)], [word() for _ in range(30)]
    texts = []
    for k in range(130):
        copy = list(base)
        for _ in range(k % 7):
            copy[r.randrange(90)] = word()
        texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(40)] + passage + [word() for _ in range(r.randrange(40))]) for _ in range(70)]
    texts += [texts[0].upper(), texts[0].replace(" ", "\n\t"), texts[140], texts[140] + " more", None, "", " \t", "two words", "Two  words", "one"]
    texts += ["aa bb " * 300, "aa bb " * 301, "é É é", "é é é"]
    r.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(("width", "percent", "common"), [(3, 90, 16), (5, 80, 4)])
def test_all_links_are_found(spark, width, percent, common):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, n string, component int")
    found = link_near_copies(docs, width=width, percent=percent, common=common).collect()
    assert {r.id: (r.n_shingles, r.component) for r in found} == components(rows, width, percent)


@pytest.mark.parametrize(("width", "percent", "n_words"), [(3, 90, 11), (5, 80, 8)])
@pytest.mark.parametrize("copies", [1, 30])
def test_short_texts_link_with_one_word_more(spark, width, percent, n_words, copies):
    texts = [" ".join(f"w{k}" for k in range(n_words - short)) for short in range(n_words)]
    texts += [f"{texts[0]} end{k}" for k in range(copies)] + [f"start{k} {texts[0]}" for k in range(copies)]
    rows = list(enumerate(texts))
    found = link_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), width=width, percent=percent, common=4).collect()
    expected = components(rows, width, percent)
    assert expected[n_words][1] == 0
    assert {r.id: (r.n_shingles, r.component) for r in found} == expected


def test_no_rows_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert link_near_copies(spark.createDataFrame([], schema)).collect() == []
    text = "a b c d e f g h i j k l"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (2, text), (5, None), (5, None)], schema)
    found = sorted((r.id or 0, r.component) for r in link_near_copies(docs).collect())
    assert found == [(0, None), (2, 2), (3, 2), (3, 2), (5, 5), (5, 5)]


def test_stage_keeps_one_row_of_repeated_rows_and_rows_without_id(spark):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(12)) for x in "abcd")
    rows = [(3, a), (3, a), (2, a), (3, b), (None, b), (None, c), (None, c), (None, d), (5, None), (5, None), (6, ""), (6, ""), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_copies_stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [(2, a), (3, b), (None, c), (None, d), (5, None), (6, ""), (7, "")]))


def test_long_words_with_blocks_exchanged_have_other_hashes():
    import pyarrow as pa

    from hackney.llm.ngram_join import word_hashes

    blocks = ["x" * 64, "y" * 64, "z" * 64]
    words = ["".join(blocks[i] for i in order) for order in ((0, 1, 1, 0), (1, 0, 0, 1), (0, 1, 2, 0), (0, 2, 1, 0), (0, 0, 1, 1))]
    assert len(set(word_hashes(pa.array(words)).tolist())) == len(words)
    assert word_hashes(pa.array(["a", words[0]]))[1] == word_hashes(pa.array(words))[0]


def test_stage_keeps_columns_of_any_name(spark):
    from hackney.llm.ngram_join import near_copies_stage

    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, text, 7, "a"), (2, text, 8, "b"), (3, "other words", 9, "c")], "doc_id long, text string, row_key int, row string")
    got = near_copies_stage(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, text, 7, "a"), (3, "other words", 9, "c")]


def test_texts_that_only_share_passages_are_no_candidates(spark, monkeypatch):
    from hackney.llm import ngram_join

    r = random.Random(7)
    some = lambda n: ["".join(r.choice("abcdefghij") for _ in range(6)) for _ in range(n)]  # made-up words
    shared, texts = some(60), []
    for _ in range(20):
        passage = some(60)
        texts += [" ".join(shared + passage + some(60)) for _ in range(10)]
    find, counts = ngram_join._family_pairs, []

    def counted(*args):
        links, near = find(*args)
        counts.append(near.count())
        return links, near

    monkeypatch.setattr(ngram_join, "_family_pairs", counted)
    found = link_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=3, percent=90, common=8)
    assert all(row.id == row.component for row in found.collect())
    assert counts[0] < 20  # 900 pairs have a passage of their own


def test_stage_writes_less_than_twice_its_texts(spark):
    r = random.Random(9)
    texts = [" ".join("".join(r.choice("abcdefghij") for _ in range(6)) for _ in range(400)) for _ in range(800)]  # made-up words
    written = lambda: sum(f.stat().st_size for f in Path(urlparse(shared_dir(spark)).path, "hackney").rglob("*.parquet"))
    before = written()
    assert near_copies_stage(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "").count() == len(texts)
    assert written() - before < 2 * sum(map(len, texts))
