"""Count word pieces without building them.

Greedy longest-match tokenizers cut a word into the longest known piece, then the longest
piece that continues it, and so on.  A trie of all pieces with failure links finds the same
cut in one pass: when no piece goes on with the next character, the link says where in the
trie to continue, and how many finished pieces that step pops off is known in advance.
Counting needs nothing else, so a word costs a few array look-ups whatever its pieces are.

A vocabulary with byte pieces cuts every word: a character that no piece fits counts as its
UTF-8 bytes.

Each task runs the distinct words of a run of texts side by side, longest first, and adds
their counts up per text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hackney.llm.common import chunks, split_words, table
from hackney.llm.ngram_join import word_hashes

_START = "▁"
_LONGER = np.array([0x80, 0x800, 0x10000], np.uint32)  # from these characters on, UTF-8 takes a byte more


class PieceCounter:
    """The automaton for a vocabulary of ``first`` pieces, which begin a word, and ``later`` ones.

    An empty ``first`` piece is the mark of a word's start alone; later pieces go on from it.
    ``by_bytes`` says whether the vocabulary has a piece for every byte.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str], by_bytes: bool = False):
        first = list(first)
        children: list[dict[str, int]] = [{}, {}]
        ends = [False, False]
        for root, pieces in ((0, first), (1, later)):
            for piece in pieces:
                node = root
                for c in piece:
                    if c not in children[node]:
                        children[node][c] = len(children)
                        children.append({})
                        ends.append(False)
                    node = children[node][c]
                ends[node] |= node > 1
        link, pops = np.full(len(children), -1), np.zeros(len(children), np.int64)
        if "" in first or by_bytes:
            link[0], pops[0] = 1, 1 if "" in first else len(_START.encode())
        level = [0, 1]
        while level:
            below = []
            for parent in level:
                for c, node in children[parent].items():
                    below.append(node)
                    if ends[node]:
                        link[node], pops[node] = 1, 1
                        continue
                    at, popped = link[parent], pops[parent]
                    while at >= 0 and c not in children[at]:
                        popped, at = popped + pops[at], link[at]
                    if at >= 0:
                        link[node], pops[node] = children[at][c], popped
                    elif by_bytes:
                        link[node], pops[node] = 1, popped + len(c.encode("utf-8", "surrogatepass"))
            level = below
        symbols = sorted({c for node in children for c in node})
        self.symbol = np.zeros(0x110000, np.int32)
        self.symbol[[ord(c) for c in symbols]] = np.arange(1, len(symbols) + 1)
        self.width = len(symbols) + 1
        number = {c: k for k, c in enumerate(symbols, 1)}
        edges = sorted((node * self.width + number[c], to) for node, out in enumerate(children) for c, to in out.items())
        self.keys, self.to = (np.array(x, np.int64) for x in (zip(*edges) if edges else ((-1,), (0,))))
        self.link, self.pops, self.by_bytes = link, pops, by_bytes

    def _next(self, node: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        key = node * self.width + symbol
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.to[at], -1)

    def count(self, words: list[str]) -> np.ndarray:
        """Pieces per word; without byte pieces, a word that can't be cut into known pieces is one unknown token."""
        length = np.array([len(w) for w in words], np.int64)
        order = np.argsort(-length, kind="stable")
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbol[codes]
        start, length = (np.cumsum(length) - length)[order], length[order]
        node, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for k in range(int(length[0]) if len(length) else 0):
            live = np.flatnonzero(node[: np.searchsorted(-length, -k)] >= 0)
            symbol = symbols[start[live] + k].astype(np.int64)
            while len(live):
                to = self._next(node[live], symbol)
                node[live[to >= 0]] = to[to >= 0]
                live, symbol = live[to < 0], symbol[to < 0]
                total[live] += self.pops[node[live]]
                node[live] = self.link[node[live]]
                lost, live, symbol = live[node[live] < 0], live[node[live] >= 0], symbol[node[live] >= 0]
                if self.by_bytes:
                    total[lost] += 1 + np.searchsorted(_LONGER, codes[start[lost] + k], side="right")
                    node[lost] = 1
        # at a word's end the rest is popped until only the start of a next piece is left
        while len(live := np.flatnonzero(node > 1)):
            total[live] += self.pops[node[live]]
            node[live] = self.link[node[live]]
        out = np.empty(len(words), np.int64)
        out[order] = np.where(node == 1, total, 1)
        return out


def count_tokens(docs: DataFrame, counter: PieceCounter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_tokens)`` per row of ``docs``.

    Words end at ASCII white space.  Null, empty and blank texts have 0 tokens; rows that
    repeat an id are counted each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counter)
    kind = dict(docs.dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            counts, flat = split_words(part.column("text"))
            code, distinct = pd.factorize(word_hashes(flat))
            where = np.empty(len(distinct), np.int64)
            where[code[::-1]] = np.arange(len(code))[::-1]
            pieces = shared.value.count(flat.take(pa.array(where)).to_pylist())[code]
            row = np.repeat(np.arange(len(counts)), counts)
            total = np.bincount(row, pieces, minlength=len(counts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts.astype(np.int64)), pa.array(total)],
                                             names=["id", "n_words", "n_tokens"])

    return docs.selectExpr(f"`{id_col}` id", f"`{text_col}` text").mapInArrow(run, f"id {kind}, n_words long, n_tokens long")


def piece_vocabulary(model_file: str) -> tuple[list[str], list[str], bool]:
    """The pieces of a SentencePiece model that begin words, those that go on, and whether it has byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [p[1:] for p in pieces if p[:1] == _START], [p for p in pieces if _START not in p], any(map(model.is_byte, ids))


def token_counts(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Per document: its words and its word-piece tokens, by the pieces of the model in ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(table(tables, "documents", spark), PieceCounter(*piece_vocabulary(model_file)))
    return counts.withColumnRenamed("id", "doc_id")
