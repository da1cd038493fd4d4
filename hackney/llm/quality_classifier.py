"""Score text quality with subword embeddings learned from labelled documents.

A text is the average of the vectors of its words, character n-grams and word pairs, each
found by a hash in one table of vectors.  A softmax over that average gives the class, and
stochastic gradient descent on labelled documents learns both.  A word pair that repeats a
word shares one vector whatever the word is, so stuttering texts look alike.

After training, the average and the softmax collapse: each table entry adds one number to
the score.  A task works those numbers out once per distinct word and adds them up over whole
texts, so long texts cost little more than splitting them into words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import chunks, split_words, table
from hackney.llm.ngram_join import word_hashes

BUCKETS = 1 << 16
TRAINING_ROWS = 3000
THRESHOLD = 0.3
_NGRAMS = (1, 2, 3, 4)
_RANDOM = np.random.default_rng(7)
_BYTE = _RANDOM.integers(-(2**63), 2**63 - 1, (max(_NGRAMS), 258), dtype=np.int64)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64) % BUCKETS


def _word_features(words: pa.Array, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(word, bucket)`` of the words themselves and of the byte n-grams inside their borders."""
    size = pc.binary_length(words).to_numpy().astype(np.int64)
    ends = np.cumsum(size + 2)
    padded = np.full(int(ends[-1]) if len(ends) else 0, 256)
    start = ends - size - 2
    owner = np.repeat(np.arange(len(size)), size + 2)
    place = np.arange(len(padded)) - start[owner]
    padded[ends - 1] = 257
    padded[(place > 0) & (place <= size[owner])] = np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), np.uint8)
    word, bucket = [np.arange(len(size))], [_bucket(hashes)]
    for n in _NGRAMS:
        total = sum(_BYTE[k][padded[k : len(padded) - n + 1 + k]] for k in range(n)) + n
        inside = owner[: len(padded) - n + 1] == owner[n - 1 :]
        word.append(owner[: len(padded) - n + 1][inside])
        bucket.append(_bucket(total[inside]))
    return np.concatenate(word), np.concatenate(bucket)


def _features(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, the distinct word at each place, features of distinct words, and buckets of word pairs
    (of the pair that begins at each place; -1 at a text's last word)."""
    counts, flat = split_words(text)
    hashes = word_hashes(flat)
    code, distinct = pd.factorize(hashes)
    first = np.empty(len(distinct), np.int64)
    first[code[::-1]] = np.arange(len(code))[::-1]
    word, bucket = _word_features(flat.take(pa.array(first)), distinct)
    pairs = np.full(len(hashes), -1)
    if len(hashes) > 1:
        pairs[:-1] = np.where(hashes[1:] == hashes[:-1], 0, _bucket(hashes[:-1] * 3 + hashes[1:] * 5))
    pairs[(np.cumsum(counts) - 1)[counts > 0]] = -1
    return counts, code, word, bucket, pairs


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per labelled text the buckets it touches and the share of each."""
    for part in chunks(batches, "text"):
        for k in range(part.num_rows):
            _, code, word, bucket, pairs = _features(part.column("text").slice(k, 1))
            times = np.bincount(code, minlength=int(word.max()) + 1 if len(word) else 0)
            total = np.bincount(bucket, times[word], BUCKETS) + np.bincount(pairs[pairs >= 0], minlength=BUCKETS)
            held = np.flatnonzero(total)
            share = total[held] / max(1.0, total.sum())
            yield pa.RecordBatch.from_arrays([part.column("label").slice(k, 1), pa.array([held], pa.list_(pa.int32())),
                                              pa.array([share], pa.list_(pa.float32()))], names=["label", "buckets", "shares"])


def train(rows: list[tuple[int, np.ndarray, np.ndarray]], size: int = 8, epochs: int = 8, rate: float = 0.5,
          seed: int = 3) -> tuple[np.ndarray, float]:
    """``(weight of each bucket, bias)`` for the log-odds of label 1, from ``(label, buckets, shares)``."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size))
    out, bias = np.zeros((size, 2)), np.zeros(2)
    for epoch in range(epochs if rows else 0):
        step = rate * (1 - epoch / epochs)
        for k in random.permutation(len(rows)):
            label, buckets, shares = rows[k]
            hidden = shares @ vectors[buckets]
            score = hidden @ out + bias
            error = np.exp(score - score.max())
            error /= error.sum()
            error[label] -= 1
            back = out @ error
            out -= step * np.outer(hidden, error)
            bias -= step * 0.1 * error
            # the shares are small numbers, so vectors take longer steps than the softmax
            vectors[buckets] -= 50 * step * shares[:, None] * back
    return vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0])


def score_texts(docs: DataFrame, weights: np.ndarray, bias: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` per row of ``docs``: the probability of label 1.

    A null or empty text has no features and gets the probability that the bias gives.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            counts, code, word, bucket, pairs = _features(part.column("text"))
            weight = shared.value
            n = int(code.max()) + 1 if len(code) else 0
            own, features = np.bincount(word, weight[bucket], n), np.bincount(word, minlength=n)
            row = np.repeat(np.arange(len(counts)), counts)
            joined = pairs >= 0
            total = np.bincount(row, own[code] + np.where(joined, weight[pairs], 0), len(counts))
            held = np.bincount(row, features[code] + joined, len(counts))
            odds = np.clip(total / np.maximum(held, 1) + bias, -500, 500)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(1 / (1 + np.exp(-odds)))], names=["id", "score"])

    kind = dict(docs.dtypes)[id_col]
    return docs.selectExpr(f"`{id_col}` id", f"`{text_col}` text").mapInArrow(run, f"id {kind}, score double")


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Train on at most ``max_rows`` labelled texts, chosen by a hash of their id and read whole.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``; null
    qualities are left out.  Without labels every text scores 0.5.
    """
    chosen = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.join(F.broadcast(chosen.select("doc_id", F.col("quality").cast("int").alias("label"))), "doc_id").select("text", "label")
    found = texts.mapInArrow(_training_rows, "label int, buckets array<int>, shares array<float>").toArrow()
    rows = [(label, held.values.to_numpy(), share.values.to_numpy()) for label, held, share in
            zip(found["label"].to_pylist(), found["buckets"], found["shares"])]
    rows.sort(key=lambda r: (r[0], len(r[1]), float(r[2][:1].sum()), r[1][:8].tolist()))
    return train(rows)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: a quality score from a model that a fifth of all documents never teach."""
    docs = table(tables, "documents", spark).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    weights, bias = learn(docs, table(tables, "labels", spark).where(~held_out))
    return score_texts(docs, weights, bias).select(
        F.col("id").alias("doc_id"), F.coalesce(F.expr("crc32(cast(cast(id as string) as binary)) % 5 = 0"), F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
