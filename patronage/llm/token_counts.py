"""Greedy word-piece lengths in linear time, without building the pieces.

The vocabulary becomes a trie. Each node has a failure link (where matching
goes on when the next byte has no branch) and the number of pieces that are
final by then. A word's piece count is the sum of these numbers along its
path, so each byte is looked at a constant number of times.

Words are separated by ASCII white space and carry the vocabulary's word-start
mark, so pieces at the start of a word differ from those inside it. Texts that
are null, empty or blank count zero. Repeated rows count alike; other columns
are kept.
"""

from __future__ import annotations

import json
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.bpe import byte_alphabet
from patronage.llm.common import REMEMBERED_WORDS, text_function

_REMEMBERED_LENGTH = 40
WORD_START = b" "


def vocabulary_pieces(definition: str) -> list[bytes]:
    """The byte strings of a byte-level vocabulary in the ``tokenizers`` JSON format."""
    spec = json.loads(definition)
    to_byte = {c: b for b, c in byte_alphabet().items()}
    special = {t["content"] for t in spec["added_tokens"]}
    return [bytes(to_byte[c] for c in piece) for piece in spec["model"]["vocab"] if piece not in special]


class _Counts(dict):
    """Word -> pieces; words beyond the bound are counted anew each time."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, word: bytes) -> int:
        n = self.count(word)
        if len(self) < REMEMBERED_WORDS and len(word) <= _REMEMBERED_LENGTH:
            self[word] = n
        return n


class LongestMatch:
    """Trie with failure links and popped-piece counts over a vocabulary that holds every single byte."""

    def __init__(self, pieces: list[bytes]):
        if not {bytes([b]) for b in range(256)} <= set(pieces):
            raise ValueError("the vocabulary must hold every single byte")
        self.next: list[dict[int, int]] = [{}]
        whole = {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                node = self.next[node][byte]
            whole[node] = True
        self.fail, self.popped = [0] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.next[parent].items():
                queue.append(node)
                if whole.get(node):
                    self.popped[node] = 1
                    continue
                at, popped = self.fail[parent], self.popped[parent]
                while byte not in self.next[at]:
                    popped += self.popped[at]
                    at = self.fail[at]
                self.fail[node], self.popped[node] = self.next[at][byte], popped
        self.words = _Counts(self.count_word)

    def count_word(self, word: bytes) -> int:
        """Pieces that greedy longest-match-first gives for ``word`` at the start of a word."""
        node, pieces = 0, 0
        for byte in WORD_START + word:
            while byte not in self.next[node]:
                pieces += self.popped[node]
                node = self.fail[node]
            node = self.next[node][byte]
        while node:
            pieces += self.popped[node]
            node = self.fail[node]
        return pieces

    def count(self, text: bytes | None) -> tuple[int, int]:
        """Words and pieces of a text."""
        words = text.split() if text else ()
        return len(words), sum(map(self.words.__getitem__, words))


_BUILT: dict[int, LongestMatch] = {}


def count_pieces(df: DataFrame, pieces: list[bytes], text: str = "text", to: str = "counts") -> DataFrame:
    """``df`` with ``to``: a struct of the words and word pieces in ``text``."""
    shared = df.sparkSession.sparkContext.broadcast(pieces)
    key = hash(tuple(pieces))

    def batch(texts: pa.Array) -> pa.Array:
        if key not in _BUILT:
            _BUILT.clear()
            _BUILT[key] = LongestMatch(shared.value)
        count = _BUILT[key].count
        found = [count(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)],
                                          names=["words", "pieces"])

    return df.withColumn(to, text_function(batch, "words bigint, pieces bigint")(F.col(text).cast("binary")))
