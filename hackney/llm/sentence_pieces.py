"""Encode texts to the piece ids of a SentencePiece model, and decode them, in numpy batches.

A byte-pair model builds pieces by merging neighbours, best first.  Its result has two
properties that turn it into a shortest-path search: every prefix of a text ends in exactly
one piece, and a row of pieces is the model's own encoding if every two neighbours are.  So
the search steps through the characters, keeps the piece that ends at each place, and takes
the candidate that agrees with the piece before it.

No piece goes on after the end of a word, or holds two characters side by side that no merge
joins, so texts are cut there and every distinct word is encoded once per batch.  Words of one length advance together: rolling hashes of all their
substrings are looked up among the sorted hashes of the pieces, the valid candidate wins, and
backpointers give the pieces.  The ids equal those of the model's own library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import chunks, table

_STEP = np.int64(0x5851F42D4C957F2D)
_SPACE = "▁"
KEPT_WORDS = 1_500_000
PROBES = 65_536
_NEVER = np.int64(2**62)


def _spread(codes: np.ndarray) -> np.ndarray:
    x = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class PieceModel:
    """The pieces of a byte-pair SentencePiece model as arrays, ready to be sent to tasks."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.unknown = model.unk_id()
        self.byte_ids = np.full(256, self.unknown)
        own, self.raw = [], [b""] * size
        for i, piece in enumerate(self.pieces):
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)], self.raw[i] = i, bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                own.append(i)
                self.raw[i] = piece.replace(_SPACE, " ").encode()
        if any(_SPACE in self.pieces[i].lstrip(_SPACE) for i in own):
            raise ValueError("a piece of this model goes on after a word's end")
        score = np.array([model.get_score(i) for i in range(size)])
        if (score[own] % 1).any():
            raise ValueError("not a byte-pair model: its scores are no merge order")
        self.rank = np.where([len(p) == 1 for p in self.pieces], -1, -score).astype(np.int64)  # characters need no merge
        self.length = np.array([len(p) for p in self.pieces])
        self.longest = int(self.length[own].max())
        self.power = np.cumprod(np.concatenate([[1], np.full(self.longest, _STEP)]).astype(np.int64))
        self.hash = np.zeros(size, np.int64)
        for i in own:
            for c in _spread(_codes(self.pieces[i])):
                self.hash[i] = self.hash[i] * _STEP + c
        order = np.array(own)[np.argsort(self.hash[own])]
        self.keys, self.ids = self.hash[order], order
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys.view(np.uint64) >> np.uint64(44)] = True
        self.known = np.zeros(0x110000, bool)
        self.known[[ord(self.pieces[i]) for i in own if self.length[i] == 1]] = True
        self.beside = np.zeros(1 << 20, bool)
        for i in own:
            piece = _codes(self.pieces[i])
            self.beside[self._pair(piece[:-1], piece[1:])] = True
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        number = {self.pieces[i]: i for i in own}
        self.usable = np.zeros(size, bool)
        for i in own:
            self.usable[i] = self._split(i, number)
        self.answers = None  # made where it is used, not sent to tasks
        self.forget()

    @staticmethod
    def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of two neighbouring characters in ``beside``; pairs that share one at worst miss a cut."""
        return (a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA6B)) >> np.uint32(12)

    def _split(self, i: int, number: dict[str, int]) -> bool:
        """Find the last merge that makes a piece; false if merging never arrives at it."""
        parts = list(self.pieces[i])
        while len(parts) > 1:
            merges = [(self.rank[number[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in number]
            if not merges:
                return False
            k = min(merges)[1]
            if len(parts) == 2:
                self.left[i], self.right[i] = number.get(parts[0], -1), number.get(parts[1], -1)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts[0] in number

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The ids of the pieces with these hashes, or -1."""
        out = np.full(len(hashes), -1)
        hit = np.flatnonzero(self.maybe[hashes.view(np.uint64) >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.keys, hashes[hit]), len(self.keys) - 1)
        out[hit] = np.where(self.keys[at] == hashes[hit], self.ids[at], -1)
        return out

    def _judge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging would leave ``a`` and ``b`` apart.

        Going back in time from the two finished pieces, each undone merge shows the two
        parts that then met at the border.  They would have been merged if that merge came
        before the next one on either side; of equal merges the left one comes first.
        """
        ok, live = np.ones(len(a), bool), np.arange(len(a))
        until_a, until_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(live):
            both = self.length[a] + self.length[b]
            fits = np.flatnonzero(both <= self.longest)
            joint = self.find(self.hash[a[fits]] * self.power[self.length[b[fits]]] + self.hash[b[fits]])
            fits, joint = fits[joint >= 0], joint[joint >= 0]
            ok[live[fits]] &= ~((self.rank[joint] < until_a[fits]) & (self.rank[joint] <= until_b[fits]))
            undo_a = self.rank[a] > self.rank[b]
            until_a, until_b = np.where(undo_a, self.rank[a], until_a), np.where(undo_a, until_b, self.rank[b])
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            go = ok[live] & (a >= 0) & (b >= 0)
            live, a, b, until_a, until_b = live[go], a[go], b[go], until_a[go], until_b[go]
        return ok

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether piece ``b`` may follow piece ``a``.

        Answers are kept in a table of fixed size, a slot for each hash of a pair; a pair whose
        slot another one took is judged again.
        """
        if self.answers is None:
            self.answers = np.full(1 << 21, -1)
        code = a * len(self.pieces) + b
        slot = (code * _STEP).view(np.uint64) >> np.uint64(43)
        known = self.answers[slot]
        if len(new := np.flatnonzero(known >> 1 != code)):
            fresh, of = np.unique(code[new], return_inverse=True)
            judged = fresh * 2 + self._judge(*np.divmod(fresh, len(self.pieces)))
            known[new] = judged[of]
            self.answers[slot[new]] = judged[of]
        return (known & 1).astype(bool)

    def encode_words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of words of one length (a row of character codes each), and how many each has."""
        n, width = codes.shape
        rolled = np.zeros((width + 1, n), np.int64)
        for j, c in enumerate(_spread(codes.T)):
            rolled[j + 1] = rolled[j] * _STEP + c
        last, back = np.full((width + 1, n), -1), np.zeros((width + 1, n), np.int64)
        at_once = max(1, PROBES // n)  # few long words look up all pieces that end at a place together
        for j in range(1, width + 1):
            for low in range(max(0, j - self.longest), j, at_once):
                starts = np.arange(low, min(low + at_once, j))
                piece = self.find((rolled[j] - rolled[starts] * self.power[j - starts][:, None]).ravel())
                hit = np.flatnonzero(piece >= 0)
                piece, i, row = piece[hit], low + hit // n, hit % n
                open_ = self.usable[piece] & (last[j, row] < 0) & ((i == 0) | (last[i, row] >= 0))
                piece, i, row = piece[open_], i[open_], row[open_]
                fits = i == 0
                fits[~fits] = self.agree(last[i[~fits], row[~fits]], piece[~fits])
                last[j, row[fits]], back[j, row[fits]] = piece[fits], i[fits]
        steps, at, rows = [], np.full(n, width), np.arange(n)
        while at.any():
            steps.append(np.where(at > 0, last[at, rows], -1))
            at = np.where(at > 0, back[at, rows], 0)
        path = np.array(steps[::-1]).T.reshape(n, -1)
        return path[path >= 0], (path >= 0).sum(1)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(ids of all texts in order, number of ids per text)``."""
        marked = [(_SPACE + t.replace(" ", _SPACE)) if t else "" for t in texts]
        codes = _codes("".join(marked))
        if len(self.seen) > KEPT_WORDS:
            self.forget()
        if not len(codes):
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        text_start = np.cumsum([0, *map(len, marked)])
        space, alone = codes == ord(_SPACE), ~self.known[codes]
        cut = np.concatenate([[True], (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1] | ~self.beside[self._pair(codes[:-1], codes[1:])]])
        cut[text_start[:-1][text_start[:-1] < len(codes)]] = True
        start = np.flatnonzero(cut)
        length = np.diff(np.append(start, len(codes)))
        place = np.arange(len(codes)) - np.repeat(start, length)
        word = np.add.reduceat(_spread(codes + place.astype(np.uint64) * np.uint64(0x110000)), start)
        code, distinct = pd.factorize(word)
        first = np.empty(len(distinct), np.int64)
        first[code[::-1]] = np.arange(len(code))[::-1]
        at = np.minimum(np.searchsorted(self.seen, distinct), len(self.seen) - 1)
        if len(new := np.flatnonzero(self.seen[at] != distinct)):
            self._learn(distinct[new], codes, start[first[new]], length[first[new]])
            at = np.searchsorted(self.seen, distinct)
        begin, each = self.seen_begin[at][code], self.seen_count[at][code]
        ends = np.cumsum(each)
        ids = self.seen_ids[np.arange(ends[-1]) + np.repeat(begin - ends + each, each)]
        return ids, np.diff(np.concatenate([[0], ends])[np.searchsorted(start, text_start)])

    def _learn(self, words: np.ndarray, codes: np.ndarray, begin: np.ndarray, size: np.ndarray) -> None:
        """Encode new distinct words and keep them for later batches of the same task."""
        found, owner = [], []
        unknown = ~self.known[codes[begin]]
        for k in np.flatnonzero(unknown):
            ids = self.byte_ids[list(chr(codes[begin[k]]).encode("utf-8", "replace"))]
            found.append(ids)
            owner.append(np.full(len(ids), k))
        for width in np.unique(size[~unknown]):
            rows = np.flatnonzero(~unknown & (size == width))
            for part in np.array_split(rows, 1 + len(rows) * int(width) // 4_000_000):
                ids, counts = self.encode_words(codes[begin[part][:, None] + np.arange(width)])
                found.append(ids)
                owner.append(np.repeat(part, counts))
        found, owner = np.concatenate(found), np.concatenate(owner)
        counts = np.bincount(owner, minlength=len(words))
        order = np.argsort(owner, kind="stable")
        words = np.concatenate([self.seen, words])
        by = np.argsort(words, kind="stable")
        self.seen = words[by]
        self.seen_begin = np.concatenate([self.seen_begin, len(self.seen_ids) + np.cumsum(counts) - counts])[by]
        self.seen_count = np.concatenate([self.seen_count, counts])[by]
        self.seen_ids = np.concatenate([self.seen_ids, found[order].astype(np.int32)])

    def forget(self) -> None:
        """Drop the words kept from earlier batches."""
        self.seen, self.seen_begin, self.seen_count = (np.zeros(1, np.int64) for _ in range(3))
        self.seen_ids = np.zeros(0, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a row of ids; the space that encoding puts first is taken off again."""
        return b"".join([self.raw[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


def encode_batches(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[pa.RecordBatch]:
    """``id, piece_ids, decoded`` for batches of ``id, text``."""
    # encoding takes dozens of bytes for each character at once, so the texts come in small parts
    for part in chunks(batches, "text", 2 << 20):
        ids, counts = model.encode(part.column("text").fill_null("").to_pylist())
        ends = np.concatenate([[0], np.cumsum(counts)])
        decoded = [model.decode(ids[a:b]) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32)), pa.array(decoded, pa.string())],
            names=["id", "piece_ids", "decoded"])


def encode_texts(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, piece_ids, decoded)`` per row of ``docs``.

    ``decoded`` is the text that the ids give back.  Null and empty texts have no ids and
    decode to an empty text.  Characters that the model lacks become byte pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = dict(docs.dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_batches(batches, shared.value)

    return docs.selectExpr(f"`{id_col}` id", f"`{text_col}` text").mapInArrow(run, f"id {kind}, piece_ids array<int>, decoded string")


def load_model(model_file: str | None = None) -> PieceModel:
    return PieceModel(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sentence_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its piece ids, and the SHA-256 of the text they decode to."""
    found = encode_texts(table(tables, "documents", spark), load_model())
    return found.select(F.col("id").alias("doc_id"), "piece_ids", F.size("piece_ids").alias("n_pieces"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def sentence_pieces_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The corpus as piece ids, ready for training."""
    return encode_texts(docs, load_model()).select(F.col("id").alias("doc_id"), "piece_ids", F.size("piece_ids").alias("n_pieces"))
