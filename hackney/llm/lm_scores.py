"""Score whole documents with a gated recurrent language model, beside a unigram baseline.

Exact counts of every word come first, from all training documents.  The network predicts a
few thousand symbols: the most frequent words, and groups of all other words by their last
letter, in which a word then has its share by count.  So every text has a probability,
however rare its words.  The softmax is factored into classes of 64 symbols and starts out at
the counted frequencies.

Training is truncated backpropagation in numpy, over every token of every training document.
The documents of a partition stand one after another in equal lanes that are learned side by
side, window by window, and a document's state goes on from window to window of its lane.  Each partition
trains a copy of the network, and Spark averages the copies after every round.  Scoring runs the documents of a batch side by side,
window by window, and carries each one's state from window to window to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import chunks, materialize, split_words, table
from hackney.llm.ngram_join import word_hashes

HEAD_WORDS = 2000
KNOWN_WORDS = 200_000
ROUNDS = 3
_WINDOW = 24
_STEPS = 300
_GROUPS = 32
_CLASS = 64
_HIDDEN = 16
_END = np.int64(-1)


class GatedModel:
    """A gated recurrent unit with a class-factored softmax, on one flat vector of weights."""

    def __init__(self, symbol_counts: np.ndarray, seed: int = 1):
        self.classes = -(-len(symbol_counts) // _CLASS)
        size = self.classes * _CLASS
        # the last column of c and w belongs to a constant input
        self.shapes = {"x": (size, 3 * _HIDDEN), "u": (_HIDDEN, 3 * _HIDDEN), "c": (self.classes, _HIDDEN + 1),
                       "w": (self.classes, _CLASS, _HIDDEN + 1)}
        random = np.random.default_rng(seed)
        self.flat = np.zeros(sum(map(np.prod, self.shapes.values())), np.float32)
        p = self.parts(self.flat)
        p["x"][:] = random.normal(0, 0.3, self.shapes["x"])
        p["u"][:] = random.normal(0, 0.25, self.shapes["u"])
        counts = np.zeros(size)
        counts[: len(symbol_counts)] = symbol_counts
        counts = counts.reshape(self.classes, _CLASS) + 1e-3
        p["c"][:, -1] = np.log(counts.sum(1) / counts.sum())
        p["w"][:, :, -1] = np.log(counts / counts.sum(1, keepdims=True))

    def parts(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        out, at = {}, 0
        for name, shape in self.shapes.items():
            out[name] = flat[at : at + int(np.prod(shape))].reshape(shape)
            at += int(np.prod(shape))
        return out

    @staticmethod
    def _gates(p: dict, x: np.ndarray, h: np.ndarray, kept: np.ndarray) -> np.ndarray:
        """The states after ``h`` and the input ``x``, one text a column; ``kept`` takes what the gradient needs."""
        zr, n, g = kept[: 2 * _HIDDEN], kept[2 * _HIDDEN : 3 * _HIDDEN], kept[3 * _HIDDEN :]
        ahead = p["u"].T @ h
        np.add(x[: 2 * _HIDDEN], ahead[: 2 * _HIDDEN], out=zr)
        zr *= 0.5  # the logistic function by the hyperbolic tangent
        np.tanh(zr, out=zr)
        zr *= 0.5
        zr += 0.5
        g[:] = ahead[2 * _HIDDEN :]
        np.multiply(zr[_HIDDEN:], g, out=n)
        n += x[2 * _HIDDEN :]
        np.tanh(n, out=n)
        new = h - n
        new *= zr[:_HIDDEN]
        new += n
        return new

    @staticmethod
    def _softmax(states: np.ndarray, parts: list, target: np.ndarray, back: np.ndarray | None) -> np.ndarray:
        """Log-probability of each target, one state a column; with ``back``, adds to it the states' gradient.

        ``parts`` has a range of columns, its weights and their gradient to add to.  Only the products go part by part.
        """
        x, hit = np.empty((len(parts[0][1]), len(target)), np.float32), (target, np.arange(len(target)))
        for own, weights, _ in parts:
            np.matmul(weights, states[:, own], out=x[:, own])
        # states are between -1 and 1, so small weights can't make the exponentials overflow or vanish
        if max(float(np.abs(weights).sum(1).max()) for _, weights, _ in parts) > 60:
            x -= x.max(0)
        found = x[hit]
        np.exp(x, out=x)
        total = np.ones(len(x), np.float32) @ x
        found -= np.log(total)
        if back is not None:
            # the few rows of the states are divided by the totals, not the many of the exponentials
            x[hit] -= total
            share, error = states / total, np.empty_like(back)
            for own, weights, grad in parts:
                grad += x[:, own] @ share[:, own].T
                np.matmul(weights[:, :-1].T, x[:, own], out=error[:, own])
            error /= total
            back += error
        return found

    def log_probs(self, p: dict, h: np.ndarray, target: np.ndarray, grad: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each target after its column of ``h``; with ``grad``, also the states' gradient."""
        group = (target // _CLASS).astype(np.int16)
        order = np.argsort(group, kind="stable")
        group, within = group[order], target[order] % _CLASS
        states = np.ones((_HIDDEN + 1, len(order)), np.float32)
        np.take(h, order, axis=1, out=states[:-1], mode="clip")
        ends = np.searchsorted(group, np.arange(self.classes + 1))
        ahead = None if grad is None else np.zeros((_HIDDEN, len(order)), np.float32)
        of = lambda name, k=...: None if grad is None else grad[name][k]
        found = self._softmax(states, [(slice(None), p["c"], of("c"))], group, ahead)
        found += self._softmax(states, [(slice(ends[k], ends[k + 1]), p["w"][k], of("w", k)) for k in np.flatnonzero(np.diff(ends))], within, ahead)
        out, back = np.empty_like(found), None
        out[order] = found
        if grad is not None:
            back = np.empty_like(ahead)
            back[:, order] = ahead
        return out, back

    def train(self, symbols: np.ndarray, counts: np.ndarray, start: int, lanes: int = 256, rate: float = 0.01) -> None:
        """One pass over whole texts by Adam; ``symbols`` holds the texts in order, each with its end token.

        Lanes are equally long, so a very long text is learned in several of them at once.  Fewer tokens have fewer
        lanes, for the sake of enough steps.  All arrays have the lanes side by side in memory.
        """
        if not len(symbols):
            return
        lanes = min(lanes, 1 + len(symbols) // (_STEPS * _WINDOW))
        p, flat = self.parts(self.flat), np.zeros_like(self.flat)
        grad, mean, square, move = self.parts(flat), np.zeros_like(flat), np.zeros_like(flat), np.empty_like(flat)
        begin = np.cumsum(counts) - counts
        before, goes_on = np.roll(symbols, 1), np.ones(len(symbols), np.float32)
        before[begin], goes_on[begin] = start, 0
        bounds = np.arange(lanes + 1) * len(symbols) // lanes
        length = np.diff(bounds)
        order = np.argsort(-length, kind="stable")
        first, length = bounds[order], length[order]
        h = np.zeros((_HIDDEN, lanes), np.float32)
        old, new, kept, change = (np.empty((_WINDOW, k * _HIDDEN, lanes), np.float32) for k in (1, 1, 4, 4))
        by_symbol = np.empty(p["x"].shape[::-1], np.float32)
        for step, at in enumerate(range(0, int(length[0]), _WINDOW), 1):
            flat[:] = 0
            steps = min(_WINDOW, int(length[0]) - at)
            # only the very last step can have fewer lanes; what stands in for the others has no gradient
            live = int(np.minimum(length - at, steps).sum())
            place = np.minimum(first + np.arange(at, at + steps)[:, None], len(symbols) - 1).ravel()
            source, on = before[place].astype(np.int64), goes_on[place].reshape(steps, lanes)
            x = np.ascontiguousarray(np.take(p["x"], source, 0, mode="clip").reshape(steps, lanes, -1).transpose(0, 2, 1))
            for t in range(steps):
                np.multiply(h, on[t], out=old[t])
                new[t] = h = self._gates(p, x[t], old[t], kept[t])
            states = new[:steps].transpose(1, 0, 2).reshape(_HIDDEN, -1)
            back = np.zeros_like(states)
            back[:, :live] = self.log_probs(p, states[:, :live], symbols[place[:live]], grad)[1]
            back = np.ascontiguousarray(back.reshape(_HIDDEN, steps, lanes).transpose(1, 0, 2))
            ahead = np.zeros((_HIDDEN, lanes), np.float32)
            for t in range(steps - 1, -1, -1):
                (z, r, n, g), (dz, dr, ds, dn) = kept[t].reshape(4, _HIDDEN, lanes), change[t].reshape(4, _HIDDEN, lanes)
                ahead += back[t]
                rest = 1 - z
                np.multiply(n, n, out=dn)
                np.subtract(1, dn, out=dn)
                dn *= rest
                dn *= ahead
                ahead *= z
                np.subtract(old[t], n, out=dz)
                dz *= rest
                dz *= ahead
                np.multiply(dn, r, out=ds)  # the part of n that comes from the state
                np.subtract(1, r, out=dr)
                dr *= g
                dr *= ds
                ahead += p["u"] @ change[t, : 3 * _HIDDEN]
                ahead *= on[t]
            grad["u"] += np.matmul(old[:steps], change[:steps, : 3 * _HIDDEN].transpose(0, 2, 1)).sum(0)
            change[:, 2 * _HIDDEN : 3 * _HIDDEN] = change[:, 3 * _HIDDEN :]
            by_symbol[:] = 0
            for k, row in enumerate(by_symbol):
                np.add.at(row, source, change[:steps, k].ravel())
            grad["x"][:] = by_symbol.T
            flat /= min(live, lanes)
            np.subtract(flat, mean, out=move)
            move *= 0.1
            mean += move
            np.multiply(flat, flat, out=move)
            move -= square
            move *= 0.01
            square += move
            np.multiply(square, 1 / (1 - 0.99**step), out=move)
            np.sqrt(move, out=move)
            move += 1e-6
            np.divide(mean, move, out=move)
            # windows of few lanes are noisy, so they move the weights less
            move *= rate * np.sqrt(live / (lanes * _WINDOW)) / (1 - 0.9**step)
            self.flat -= move

    def score(self, symbols: np.ndarray, counts: np.ndarray, start: int, states_at_once: int = 1 << 12) -> np.ndarray:
        """Natural log-probability of each whole text; ``symbols`` holds the texts in order.

        The softmax takes windows of about ``states_at_once`` states, which bounds its memory: few steps while
        many texts go on, and many once only long ones do.
        """
        p = self.parts(self.flat)
        order = np.argsort(-counts, kind="stable")
        begin, length = (np.cumsum(counts) - counts)[order], counts[order]
        total = np.zeros(len(counts))
        h, last = np.zeros((_HIDDEN, len(counts)), np.float32), np.full(len(counts), start)
        at = 0
        while at < (length[0] if len(length) else 0):
            window = max(1, states_at_once // int(np.searchsorted(-length, -at)))
            states, targets, owner = [], [], []
            for t in range(at, min(at + window, int(length[0]))):
                live = int(np.searchsorted(-length, -t))
                h = self._gates(p, np.ascontiguousarray(p["x"][last[:live]].T), h[:, :live], np.empty((4 * _HIDDEN, live), np.float32))
                last = symbols[begin[:live] + t]
                states.append(h)
                targets.append(last)
                owner.append(np.arange(live))
            found, _ = self.log_probs(p, np.concatenate(states, 1), np.concatenate(targets))
            total += np.bincount(np.concatenate(owner), found, len(counts))
            at += window
        out = np.empty(len(counts))
        out[order] = total
        return out


def _tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(tokens per text, their hashes, their groups)``; every text ends with an end token."""
    counts, flat = split_words(text, lower=True)
    hashes, group = word_hashes(flat), np.zeros(len(flat), np.int64)
    if len(flat):
        ends = np.frombuffer(flat.buffers()[1], np.int32, len(flat) + 1, flat.offset * 4)[1:]
        group = np.frombuffer(flat.buffers()[2], np.uint8)[ends - 1] % _GROUPS
    at = np.cumsum(counts)
    return counts + 1, np.insert(hashes, at, _END), np.insert(group.astype(np.int64), at, 0)


def count_words(docs: DataFrame) -> DataFrame:
    """``(h, part, n)``: each word of ``text`` by its hash, with its group and count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text", 16 << 20):
            _, hashes, group = _tokens(part.column("text"))
            code, distinct = pd.factorize(hashes)
            own = np.empty(len(distinct), np.int64)
            own[code] = group
            yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(own), pa.array(np.bincount(code))], names=["h", "part", "n"])

    return docs.select("text").mapInArrow(run, "h long, part long, n long").groupBy("h").agg(F.min("part").alias("part"), F.sum("n").alias("n"))


class Vocabulary:
    """What scoring needs of the counts: totals, the most frequent words, and the symbols of the network."""

    def __init__(self, counts: DataFrame):
        top = counts.orderBy(F.desc("n"), "h").limit(KNOWN_WORDS).toArrow()
        h, n, part = (top[c].to_numpy() for c in ("h", "n", "part"))
        totals = {r.part: (r.n, r.v) for r in counts.groupBy("part").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
        self.tokens, self.words = (sum(t[i] for t in totals.values()) for i in (0, 1))
        head = (np.arange(len(h)) < HEAD_WORDS) | (h == _END)
        tail = np.array([totals.get(g, (0, 0)) for g in range(_GROUPS)], np.int64)
        np.subtract.at(tail, part[head], np.stack([n[head], np.ones(head.sum(), np.int64)], 1))
        self.group_size = np.log10(tail.sum(1) + 1.0)  # counts plus one for each word, and one for unseen words
        mass = np.concatenate([n[head], tail[:, 0]])
        rank = np.empty(len(mass), np.int64)
        rank[np.argsort(-mass, kind="stable")] = np.arange(len(mass))
        self.symbol_counts = np.sort(mass)[::-1]
        self.group_symbol = rank[head.sum() :]
        symbol = np.full(len(h), -1)
        symbol[head] = rank[: head.sum()]
        order = np.argsort(h)
        self.h, self.n, self.symbol = h[order], n[order], symbol[order]
        end = self.symbol[self.h == _END]
        self.start = int(end[0]) if len(end) else int(self.group_symbol[0])

    def look_up(self, hashes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(count or -1 if not among the most frequent, symbol, whether the symbol is a group)``."""
        if not len(self.h):
            return np.full(len(hashes), -1), self.group_symbol[group], np.ones(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.h, hashes), len(self.h) - 1)
        known = self.h[at] == hashes
        symbol = np.where(known, self.symbol[at], -1)
        return np.where(known, self.n[at], -1), np.where(symbol < 0, self.group_symbol[group], symbol), symbol < 0


def _symbols(docs: DataFrame, shared) -> DataFrame:
    """``symbols``: every text with its end token, as 32-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            counts, hashes, group = _tokens(part.column("text"))
            symbol = shared.value.look_up(hashes, group)[1].astype(np.int32)
            ends = np.concatenate([[0], 4 * np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(symbol)])],
                                             names=["symbols"])

    return docs.select("text").mapInArrow(run, "symbols binary")


def train_model(texts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> GatedModel:
    """Train copies of the network where the texts are, and average them after each round."""
    model = GatedModel(vocabulary.symbol_counts)
    for k in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, start=vocabulary.start, rate=0.01 * (1 - k / rounds)) -> Iterator[pa.RecordBatch]:
            own, seen = copy(shared.value), 0
            own.flat = own.flat.copy()
            for part in chunks(batches, "symbols"):
                counts = pc.binary_length(part.column("symbols")).to_numpy().astype(np.int64) // 4
                own.train(np.frombuffer(b"".join(part.column("symbols").to_pylist()), np.int32), counts, start, rate=rate)
                seen += int(counts.sum())
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([own.flat], pa.list_(pa.float32()))], names=["seen", "weights"])

        copies = texts.mapInArrow(run, "seen long, weights array<float>").select("seen", F.posexplode("weights").alias("at", "w"))
        mean = copies.groupBy("at").agg((F.sum(F.col("w").cast("double") * F.col("seen")) / F.sum("seen")).alias("w")).toArrow()
        if mean.num_rows:
            model.flat[mean["at"].to_numpy()] = mean["w"].to_numpy()
    return model


def score_documents(docs: DataFrame, is_training, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` per row of ``docs``.

    Both scores are log10 probabilities of the whole text with its end token: ``base_score``
    by smoothed counts, ``score`` by the network.  The counts and the network learn from the
    rows for which ``is_training`` holds; a small corpus needs more ``rounds``.  A null or empty text has only its end token.  Rows
    that repeat an id are scored each.
    """
    spark = docs.sparkSession
    learning = docs.where(is_training).select(F.col(text_col).alias("text"))
    counts = materialize(count_words(learning), "word_counts")
    vocabulary = Vocabulary(counts)
    words = spark.sparkContext.broadcast(vocabulary)
    model = spark.sparkContext.broadcast(train_model(materialize(_symbols(learning, words), "symbols"), vocabulary, rounds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text", 16 << 20):
            known = words.value
            length, hashes, group = _tokens(part.column("text"))
            code, distinct = pd.factorize(hashes)
            own = np.empty(len(distinct), np.int64)
            own[code] = group
            count, symbol, grouped = known.look_up(distinct, own)
            plus = np.log10(np.maximum(count, 0) + 1.0)
            row = np.repeat(np.arange(len(length)), length)
            add = lambda each: np.bincount(row, each[code], len(length))
            base = add(plus) - length * np.log10(known.tokens + known.words + 1.0)
            score = model.value.score(symbol[code], length, known.start) / np.log(10) + add(np.where(grouped, plus - known.group_size[own], 0))
            rare = count[code] < 0
            ends = np.concatenate([[0], np.cumsum(np.bincount(row[rare], minlength=len(length)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(length), pa.array(add(count > 0).astype(np.int64)), pa.array(base), pa.array(score),
                 pa.ListArray.from_arrays(ends, hashes[rare])], names=["id", "n_tokens", "n_known", "base_score", "score", "rare"])

    kind = dict(docs.dtypes)[id_col]
    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_tokens long, n_known long, base_score double, score double, rare array<long>")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    # words beyond the most frequent ones get their counts by a join; both scores lack the same term
    rare = (scored.select("row", F.explode("rare").alias("h")).join(counts.select("h", "n"), "h").groupBy("row")
            .agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count(F.lit(1)).alias("found")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(int(vocabulary.tokens)).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def lm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its log10 probability by counts and by the network; a seventh of all documents is held out."""
    rest = lambda c: F.coalesce(F.crc32(F.col(c).cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_documents(table(tables, "documents", spark), ~rest("doc_id"))
    return scored.select(F.col("id").alias("doc_id"), rest("id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
