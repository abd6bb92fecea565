"""Byte-pair encoding and decoding as a streaming transducer with bounded lookahead.

A merge can only be changed by text to its right through a chain of merges,
each later in the merge list and each starting where the previous one
reached. The longest such chain, in symbols, is the merge list's *sufficient
lookahead*: once that many symbols follow a token, no continuation can alter
it. ``Transducer`` computes the bound from the merges, encodes words of any
length through a window of bounded size and emits tokens as soon as they are
stable. Short words are remembered in a table of bounded size.

Decoding feeds the pieces' bytes through an incremental UTF-8 decoder, block
by block, so characters split across tokens come out whole.

Supported vocabulary files: byte-level BPE with word-end suffix, NFC,
white-space folding and lower case (the ``tokenizers`` JSON format). Ids are
packed as little-endian unsigned 32-bit integers, the form in which token
shards are stored; ``unpack_ids`` turns them into an array column.

Null and empty texts give no ids and an empty decoded text. Repeated rows are
encoded alike. Other columns are kept; the added column replaces one of the
same name.
"""

from __future__ import annotations

import codecs
import json
import struct
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patronage.llm.common import REMEMBERED_WORDS, text_function

# What the vocabulary's normaliser folds to one space.
_SPACES = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
# Characters that str.split() takes for white space and the normaliser does not.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
_BEYOND_LATIN = "\u0250"
# Letters before this one are composed already and have a lower case of one character.
_BEYOND_SIMPLE = "\u0130"
_MARKS = frozenset(".,;:!?)")
_REMEMBERED_LENGTH = 40
_USED_SLOTS = 1 << 21
_NO_MERGE = 1 << 62
_ID = (1 << 32) - 1
_DECODE_BLOCK = 1 << 16


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {b: chr(b) for b in printable}
    hidden = (b for b in range(256) if b not in table)
    return table | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Words(dict):
    """Word -> packed ids, kept from a word's second use on; words beyond the bound are encoded anew each time."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.used = bytearray(_USED_SLOTS)

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) < REMEMBERED_WORDS and len(word) <= _REMEMBERED_LENGTH:
            slot = hash(word) % _USED_SLOTS
            if self.used[slot]:
                self[word] = ids
            self.used[slot] = 1
        return ids


class Transducer:
    """Encoder and decoder for one vocabulary file; cheap to ship, built once per Python worker."""

    def __init__(self, definition: str):
        self.definition = definition
        spec = json.loads(definition)
        model = spec["model"]
        if spec.get("decoder") or model.get("continuing_subword_prefix") or model.get("byte_fallback"):
            raise ValueError("only byte-level BPE with a word-end suffix and no decoder is supported")
        self.suffix = model.get("end_of_word_suffix") or ""
        vocab: dict[str, int] = model["vocab"]
        self.merges: dict[tuple[int, int], int] = {}  # pair -> rank << 32 | merged token
        for rank, (left, right) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            self.merges.setdefault((vocab[left], vocab[right]), rank << 32 | vocab[left + right])
        alphabet = byte_alphabet()
        self.to_byte = {c: b for b, c in alphabet.items()}
        self.inner = [vocab[alphabet[b]] for b in range(256)]
        self.final = [vocab[alphabet[b] + self.suffix] for b in range(256)]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = self._pieces(vocab)
        self.length = self._lengths(vocab)
        self.lookahead = self._sufficient_lookahead()
        self.step = max(self.lookahead, max(self.length.values()))
        self.words = _Words(self._encode_chunk)
        self.plain_words = bool(self.split.fullmatch("letters"))

    def _pieces(self, vocab: dict[str, int]) -> list[bytes]:
        every = {**vocab, **self.special}
        pieces = [b""] * (max(every.values()) + 1)
        for text, i in every.items():
            pieces[i] = text.encode()
        return pieces

    def _lengths(self, vocab: dict[str, int]) -> dict[int, int]:
        """Symbols (bytes of text) in each token."""
        return {i: len(text.removesuffix(self.suffix) if self.suffix else text) or 1 for text, i in vocab.items()}

    def _sufficient_lookahead(self) -> int:
        """Longest reach, in symbols, of a difference that starts at the end of the known text.

        A merge (a, b) moves the difference left by a; the next merge that can
        move it further has a right part that starts with the token a.
        """
        starts_with: dict[int, int] = {}  # token -> its left part
        reach: dict[int, int] = {}  # token -> longest chain that ends by moving over it
        longest = 0
        for (left, right), merge in sorted(self.merges.items(), key=lambda m: m[1]):
            starts_with.setdefault(merge & _ID, left)
            before, part = 0, right
            while part is not None:
                before = max(before, reach.get(part, 0))
                part = starts_with.get(part)
            chain = before + self.length[left]
            reach[left] = max(reach.get(left, 0), chain)
            longest = max(longest, chain)
        return longest

    def _merge(self, ids: list[int]) -> list[int]:
        """Apply the merge list to a bounded run of symbols: best rank first, from the left."""
        found = self.merges.get
        order = list(map(found, zip(ids, ids[1:]), repeat(_NO_MERGE)))
        while order and (best := min(order)) != _NO_MERGE:
            i = order.index(best)
            ids[i] = best & _ID
            del ids[i + 1], order[i]
            if i:
                order[i - 1] = found((ids[i - 1], ids[i]), _NO_MERGE)
            if i < len(order):
                order[i] = found((ids[i], ids[i + 1]), _NO_MERGE)
        return ids

    def stable_tokens(self, data: bytes) -> Iterable[int]:
        """Tokens of one pre-token, emitted once ``lookahead`` further symbols cannot change them."""
        if len(data) > self.step + self.lookahead:
            return self._long_tokens(data)
        ids = list(map(self.inner.__getitem__, data))
        ids[-1] = self.final[data[-1]]
        return self._merge(ids)

    def _long_tokens(self, data: bytes) -> Iterator[int]:
        start = 0
        while len(data) - start > self.step + self.lookahead:
            window = [self.inner[b] for b in data[start:start + self.step + self.lookahead]]
            end = 0
            for token in self._merge(window):
                end += self.length[token]
                if end > self.step:
                    end -= self.length[token]
                    break
                yield token
            start += end
        inner = self.inner
        rest = [inner[b] for b in data[start:-1]]
        yield from self._merge([*rest, self.final[data[-1]]])

    def _encode_chunk(self, chunk: str) -> bytes:
        """Packed ids of a run without white space, special tokens included."""
        if self.plain_words and (chunk.isascii() or max(chunk) < _BEYOND_SIMPLE):
            if chunk.isalpha():
                lower = chunk.lower()
                return self.words[lower] if lower != chunk else array("I", self.stable_tokens(chunk.encode())).tobytes()
            # Letters and the mark that follows them are split apart, so each has its own ids.
            if chunk[:-1].isalpha() and chunk[-1] in _MARKS:
                return self.words[chunk[:-1].lower()] + self.words[chunk[-1]]
        ids = array("I")
        for part in self.special_split.split(chunk) if self.special_split and "<|" in chunk else (chunk,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            for word in self._pre_tokens(part):
                ids.extend(self.stable_tokens(word))
        return ids.tobytes()

    def _pre_tokens(self, part: str):
        """Normalised UTF-8 words of a run; letters beyond the Latin ones follow the library's Unicode tables."""
        if part and max(part) < _BEYOND_LATIN:
            return [word[0].encode() for word in self.split.finditer(unicodedata.normalize("NFC", part).lower())]
        words = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(part))
        return [bytes(map(self.to_byte.__getitem__, word)) for word, _ in words]

    @cached_property
    def rules(self) -> Tokenizer:
        """The vocabulary's own normaliser and splitter."""
        return Tokenizer.from_str(self.definition)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a text."""
        if not text:
            return b""
        if any(c in text for c in _SEPARATORS):
            return b"".join(map(self.words.__getitem__, filter(None, _SPACES.split(text))))
        return b"".join(map(self.words.__getitem__, text.split()))

    def decode(self, packed: bytes | None) -> str:
        """Text of packed ids, as the vocabulary writes it: pieces joined by spaces."""
        if not packed:
            return ""
        decoder, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        ids, piece = np.frombuffer(packed, "<u4"), self.pieces.__getitem__
        for i in range(0, len(ids), _DECODE_BLOCK):
            block = b" ".join(map(piece, ids[i:i + _DECODE_BLOCK].tolist()))
            out.append(decoder.decode(b" " + block if i else block))
        return "".join(out) + decoder.decode(b"", final=True)


def load_definition(path: str) -> str:
    """Contents of a vocabulary file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


_BUILT: dict[int, Transducer] = {}


def _transducer(shared) -> Transducer:
    """The worker's transducer for a broadcast definition, with the words it remembers."""
    if (key := hash(shared.value)) not in _BUILT:
        _BUILT.clear()
        _BUILT[key] = Transducer(shared.value)
    return _BUILT[key]


def encode(df: DataFrame, definition: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the packed token ids of ``text`` in column ``ids`` (binary)."""
    shared = _share(df.sparkSession, definition)

    def batch(texts: pa.Array) -> pa.Array:
        encode_text = _transducer(shared).encode
        return pa.array((encode_text(t.as_py()) for t in texts), pa.binary())

    return df.withColumn(ids, text_function(batch, "binary")(F.col(text).cast("string")))


def decode(df: DataFrame, definition: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text of the packed ``ids`` in column ``text``."""
    shared = _share(df.sparkSession, definition)

    def batch(packed: pa.Array) -> pa.Array:
        decode_ids = _transducer(shared).decode
        return pa.array((decode_ids(p.as_py()) for p in packed), pa.string())

    return df.withColumn(text, text_function(batch, "string")(F.col(ids)))


def round_trip(df: DataFrame, definition: str, text: str = "text", to: str = "tokens") -> DataFrame:
    """``df`` with a struct (ids, decoded): the packed ids of ``text`` and what they decode to, in one pass."""
    shared = _share(df.sparkSession, definition)

    def batch(texts: pa.Array) -> pa.Array:
        coder = _transducer(shared)
        ids = [coder.encode(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())],
                                          names=["ids", "decoded"])

    return df.withColumn(to, text_function(batch, "ids binary, decoded string", rows=32)(F.col(text).cast("string")))


def unpack_ids(df: DataFrame, ids: str = "ids", to: str = "token_ids") -> DataFrame:
    """``df`` with packed ``ids`` as an array of integers."""

    def batch(packed: pa.Array) -> pa.Array:
        return pa.array((struct.unpack(f"<{len(p) // 4}I", p) if (p := x.as_py()) is not None else None
                         for x in packed), pa.list_(pa.int64()))

    return df.withColumn(to, text_function(batch, "array<bigint>")(F.col(ids)))


def _share(spark: SparkSession, definition: str):
    return spark.sparkContext.broadcast(definition)
