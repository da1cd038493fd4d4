"""The text jobs as they are run over a folder of tables, and the whole corpus pipeline, on made-up documents."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from hackney.llm import line_dedup, lm_scores, ngram_join, quality_classifier, quality_rules, source_mix

SPACE = "[ \t-\r]+"
SHARED = "All rights reserved by the owners of this page"


def _documents():
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("aeiourstlnm") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [prose(rng.randint(60, 140)) + "\n" + prose(20) for _ in range(60)]
    texts += [t + "\n " + SHARED.upper() for t in texts[:5]]  # near copies, with a line that five documents share
    texts += [texts[7], texts[7], " ".join(["# buy # now #"] * 40), "", None, "two words", "x" * 100_000]
    return [(i, t, "en", [None, "web", "books"][i % 3], 0 if t is None else len(t)) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    where = str(tmp_path_factory.mktemp("corpus"))
    rows = _documents()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{where}/documents.parquet")
    labels = [(i, int("#" not in (t or "#")), 0) for i, t, *_ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    return where


@pytest.fixture(scope="module")
def texts():
    return {i: t for i, t, *_ in _documents()}


def _words(text):
    return [w for w in re.split(SPACE, text or "") if w]


def test_line_dedup(spark, folder, texts):
    holders = {}
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    for i, t in texts.items():
        for line in set(map(key, (t or "").split("\n"))):
            holders.setdefault(line, set()).add(i)
    expected = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and i != max(holders[key(x)]))]
        expected[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in line_dedup.line_dedup(spark, folder).collect()}
    assert got == expected and sum(n for _, n, _ in got.values()) >= 4


def test_near_copies(spark, folder, texts):
    sets = {}
    for i, t in texts.items():
        w = [x.lower() for x in _words(t)]
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    component = {i: i for i in texts}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                old, new = component[j], component[i]
                component = {k: min(old, new) if c in (old, new) else c for k, c in component.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_copies(spark, folder).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in texts} and len(set(component.values())) < len(texts) - 2


def test_quality_rules(spark, folder, texts):
    for r in quality_rules.quality_rules(spark, folder).collect():
        t = texts[r["doc_id"]]
        words, lines = _words(t), [x for x in (t or "").split("\n") if _words(x)]
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = {run for run, n in Counter(runs).items() if n > 1}
        repeated = len({k + j for k, run in enumerate(runs) if run in often for j in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and r["kept"])


def test_quality_scores(spark, folder, texts):
    got = quality_classifier.quality_scores(spark, folder).collect()
    assert {r["doc_id"] for r in got} == set(texts) and len(got) == len(texts)
    for r in got:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3)


def test_language_model_scores(spark, folder, texts):
    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _words(t)] + [""] for i, t in texts.items()}
    rest = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, ws in tokens.items() if not rest(i) for w in ws)
    total = sum(counts.values())
    for r in lm_scores.lm_scores(spark, folder).collect():
        own = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (rest(r["doc_id"]), len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert -20 * len(own) < r["score"] < 0


def test_source_mix(spark, folder, texts):
    got = source_mix.source_mix(spark, folder).collect()
    assert {r["doc_id"]: r["size"] for r in got} == {i: len(_words(t)) for i, t in texts.items()}
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    assert sum({r["source_size"]: r["target"] for r in got}.values()) == pytest.approx(sum(r["size"] for r in got))


def test_corpus_pipeline(spark, folder, texts):
    got = corpus_pipeline.run(spark, folder)
    rows = got.collect()
    assert {"doc_id", "piece_ids", "n_pieces"} <= set(got.columns)
    # of exact copies, all but one have lost their lines before copies are looked for
    left = {r["doc_id"] for r in rows if r["n_pieces"]}
    assert left and left <= set(texts)
    # the copies of documents that stay are gone
    assert len(left & {7, 65, 66}) <= 1 and all(len(left & {i, 60 + i}) <= 1 for i in range(5))
    assert max(Counter(r["doc_id"] for r in rows).values()) <= 3
    assert all(len(r["piece_ids"]) == r["n_pieces"] for r in rows)
