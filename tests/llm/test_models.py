"""Tokenizers against public libraries, scores on held-out texts, and the vector search."""

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from hackney.llm.ann_curves import hilbert_keys, search
from hackney.llm.lm_scores import GatedModel, score_documents
from hackney.llm.quality_classifier import learn, score_texts
from hackney.llm.sentence_pieces import encode_batches, encode_texts, load_model
from hackney.llm.token_counts import PieceCounter, count_tokens, piece_vocabulary

TEXTS = ["", None, " ", "Plain words, and more words.", "two  spaces\n\nand\ttabs ", "naïve café über 日本語 😀 ok", "aaaaaaaaaa aaa", "a" * 5000, "same", "same",
         "unusual supercalifragilistic " * 40]


def test_piece_ids_equal_the_library_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, piece_ids string")
    for r in encode_texts(docs, load_model()).collect():
        assert r.piece_ids == library.encode(TEXTS[r.id] or "")
        assert r.decoded == (TEXTS[r.id] or "")



def test_very_long_words_have_the_library_ids():
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    r = random.Random(8)
    letters = "".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(100_000))
    texts = [letters, "a" * 5_000, "".join(chr(r.randrange(0x4E00, 0x5200)) for _ in range(5_000)), "theword" * 700 + "語" * 9, letters[:40]]
    ids, counts = load_model().encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == library.encode(texts)


def test_encoding_a_large_batch_takes_bounded_memory():
    texts = ["plain words and more of them " * 350] * 800  # 8 MB
    model = load_model()
    tracemalloc.start()
    try:
        found = sum(part.num_rows for part in encode_batches(iter([pa.record_batch({"id": range(800), "text": texts})]), model))
        assert found == 800 and tracemalloc.get_traced_memory()[1] < 250e6
    finally:
        tracemalloc.stop()


def test_models_whose_scores_are_no_merge_order_are_refused(monkeypatch):
    import sentencepiece

    class Likelihoods(sentencepiece.SentencePieceProcessor):
        def get_score(self, i):
            return -1.5 * i

    monkeypatch.setattr(sentencepiece, "SentencePieceProcessor", Likelihoods)
    with pytest.raises(ValueError, match="byte-pair"):
        load_model()


def test_token_counts_equal_greedy_longest_match(spark):
    first, later = ["un", "una", "aff", "a", "able", "b", "ab"], ["a", "aff", "able", "ffa", "b", "bl", "e"]
    vocabulary = {"[UNK]": 0}
    for piece in [*first, *("##" + p for p in later)]:
        vocabulary.setdefault(piece, len(vocabulary))
    tokenizer = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10_000))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    r = random.Random(1)
    texts = ["unaffable", "", None, "x", *(" ".join("".join(r.choice("unafble") for _ in range(r.randrange(1, 9))) for _ in range(30)) for _ in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.id: x.n_tokens for x in count_tokens(docs, PieceCounter(first, later)).collect()}
    assert got == {i: len(tokenizer.encode(t or "").ids) for i, t in enumerate(texts)}


def test_words_without_a_first_piece_count_all_their_tokens():
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    pieces = {library.id_to_piece(i) for i in range(library.get_piece_size()) if not library.is_byte(i)}

    def greedy(word):
        word, n = "▁" + word, 0
        while word:
            end = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
            n, word = n + (1 if end else len(word[0].encode())), word[max(1, end):]
        return n

    # made-up numbers and odd words
    plain = ["2024", "1,234.56", "555-0100", "7", "😀", "𓀀𓀁"]
    words = [*plain, "ñandú", "ßa", "x𓀀tion", "𓀀the", "ordinary", "words", "日本語"]
    counter = PieceCounter(*piece_vocabulary(file))
    assert counter.count(words).tolist() == [greedy(w) for w in words]
    assert counter.count(plain).tolist() == [len(library.encode(w)) for w in plain]
    assert PieceCounter(["a"], ["b"], by_bytes=True).count(["ab", "b", "aé"]).tolist() == [2, 4, 3]


def test_classifier_on_texts_it_never_saw(spark):
    r = random.Random(2)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    good = lambda: " ".join(word() for _ in range(60))
    # made-up poor texts: shouting, and one word over and over
    texts = [(i, good() if i % 3 else r.choice([" ".join(w + "!!" for w in good().split()), (word() + " ") * 60]), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    weights, bias = learn(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "quality"))
    scored = {x.id: x.score for x in score_texts(docs, weights, bias).collect()}
    right = [(scored[i] >= 0.5) == (q == 1) for i, _, q in texts if i >= 300]
    assert sum(right) >= 0.95 * len(right)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= x.score <= 1 for x in score_texts(odd, weights, bias).collect())
    weights, bias = learn(docs.limit(0).select("doc_id", "text"), docs.limit(0).select("doc_id", "quality"))
    assert score_texts(odd, weights, bias).first().score == pytest.approx(0.5, abs=0.01)


def test_language_model_beats_counts_on_held_out_texts(spark):
    r = random.Random(3)
    # two made-up languages whose texts never mix
    words = [[f"{c}{k}" for k in range(40)] for c in "xy"]
    rows = [(i, " ".join(r.choice(words[i % 2]) for _ in range(80))) for i in range(600)] + [(600, None), (601, ""), (602, "Never-seen X1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {x.id: x for x in score_documents(docs, F.col("doc_id") < 500, rounds=15).collect()}
    counts = Counter(w for i, t in rows[:500] for w in [*t.split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in rows:
        tokens = [*(text or "").lower().split(), None]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens))
    assert sum(got[i].score for i in range(500, 600)) > sum(got[i].base_score for i in range(500, 600)) + 100 * 5
    assert score_documents(docs.limit(0), F.lit(True)).collect() == []


def test_language_model_learns_whole_texts_to_their_ends(spark):
    # made-up texts: pairs of words in order, long enough that a few windows of each show too little
    r = random.Random(5)
    text = lambda: " ".join(r.choice(["a b", "c d"]) for _ in range(500))
    docs = spark.createDataFrame([(i, text()) for i in range(240)], "doc_id long, text string").repartition(2)
    got = score_documents(docs, F.col("doc_id") < 200).where("id >= 200").collect()
    assert sum(x.score for x in got) > 0.65 * sum(x.base_score for x in got)


def test_training_follows_the_gradient_of_whole_texts():
    r = np.random.default_rng(6)
    counts = np.array([1, 70, 30, 5, 200])
    symbols = r.integers(1, 90, counts.sum()).astype(np.int32)
    symbols[np.cumsum(counts) - 1] = 0
    model = GatedModel(np.ones(90))
    before = model.score(symbols, counts, 0).sum()
    for _ in range(40):
        model.train(symbols, counts, 0, lanes=3)
    assert model.score(symbols, counts, 0).sum() > 0.75 * before


def test_softmax_gradient_and_extreme_weights():
    r = np.random.default_rng(7)
    model = GatedModel(np.ones(150))
    p = model.parts(model.flat)
    h, target = r.uniform(-1, 1, (16, 300)).astype(np.float32), r.integers(0, 150, 300)
    grad = model.parts(np.zeros_like(model.flat))
    found, back = model.log_probs(p, h, target, grad)
    for name, at in (("c", (1, 3)), ("w", (2, 5, 16)), ("w", (0, 7, 2))):
        old, ends = p[name][at], []
        for by in (0.05, -0.05):
            p[name][at] = old + by
            ends.append(model.log_probs(p, h, target)[0].astype(float).sum())
        p[name][at] = old
        assert grad[name][at] == pytest.approx((ends[1] - ends[0]) / 0.1, abs=0.02)
    p["w"][:] = r.normal(0, 1000, p["w"].shape)
    found, back = model.log_probs(p, h, target, grad)
    assert np.isfinite(found).all() and np.isfinite(back).all() and (found <= 1e-3).all()


def test_hilbert_keys_visit_neighbours():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_search_against_all_pairs_with_ties_and_odd_vectors(spark):
    r = np.random.default_rng(1)
    vectors = {i: v.tolist() for i, v in enumerate(r.normal(size=(300, 12)))}
    vectors |= {i: [1.0] * 12 for i in range(300, 340)}
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] + [1.0] * 11), (904, [1.0]), (905, [float("inf")] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame([(i, v, 1) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, rank int")
    got = {}
    for x in search(table, F.col("vec_id") % 50 == 0, reach=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append((x.id, x.score))
    matrix = np.array(list(vectors.values()))
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    assert got.keys() == {i for i in vectors if i % 50 == 0}
    for q, found in got.items():
        score = np.round(matrix @ matrix[q], 12)
        best = [i for i in np.lexsort((np.arange(len(score)), -score)) if i != q][:5]
        assert [i for i, _ in found] == best
        assert [s for _, s in found] == pytest.approx(score[best])
    assert search(table.limit(0), F.lit(True)).collect() == []
    assert search(table.where("vec_id < 2"), F.lit(True)).count() == 2
