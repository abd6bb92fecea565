"""Secret scanning behind a trigram index.

Every batch of documents gets an inverted index: trigram -> documents that
hold it, for the trigrams the rules ask for. Each rule's regular expression is
turned into a Boolean query over trigrams its matches must contain;
intersecting and uniting the postings gives the few documents on which the
expression is run. Rules without a mandatory trigram (long hexadecimal runs)
scan every document. The index follows the documents, so nothing is shuffled
and its memory is bounded by the batch.

Spans are in code points, end exclusive, leftmost and non-overlapping within a
rule. Null and empty texts hold none. Repeated rows give the same spans. Other
columns are kept; the added column replaces one of the same name.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import text_function

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """An expression, and how long the match (or one of its groups) must be to count."""

    kind: str
    pattern: str
    flags: int = re.ASCII
    group: int = 0
    length: int = 0

    @property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, self.flags)


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         re.ASCII | re.IGNORECASE, group=2, length=6),
    Rule("access", r"AKIA[A-Z0-9]+", length=20),
    # A greedy run of 24 or more is the same match as any run filtered by length, found faster.
    Rule("hex", r"[0-9a-f]{24,}"),
)
# What parts the lines of a key: white space, escaped line breaks as in JSON, and marks of quoting.
_KEY_BREAK = r"""(?:\s|\\[rn]|[>"',])"""
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:"
    # Up to the END line, unless the next line of this kind is another one.
    r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
    # Without one: header fields, then Base64, of which short runs must end their line.
    rf"|(?:{_KEY_BREAK}++(?:Proc-Type|DEK-Info):(?:(?!\\[rn])[^\r\n])*+)*+"
    rf"(?:{_KEY_BREAK}++(?:[A-Za-z0-9+/]{{20,}}+=*+|[A-Za-z0-9+/]++=*+(?=[\r\n\\\"']|\Z)))*+)")
MORE_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("code_host", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^\s/:@]*+:[^\s/:@]++@"),
)
RULES = BASE_RULES + MORE_RULES

_MOST_STRINGS = 64
_INDEX_BYTES = 1 << 21


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a match must contain, in lower case: every clause, by one alternative's whole set of trigrams.

    An empty list means that the expression has no mandatory trigram.
    """
    clauses: list[list[frozenset[str]]] = []

    def flush(strings: set[str]) -> None:
        if min(map(len, strings)) >= 3:
            clauses.append([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(strings)])

    def exact(items) -> set[str] | None:
        """All strings that a part can match, if they are few."""
        strings = {""}
        for op, value in items:
            part = one(str(op), value)
            if part is None or len(strings) * len(part) > _MOST_STRINGS:
                return None
            strings = {a + b for a, b in product(strings, part)}
        return strings

    def one(op: str, value) -> set[str] | None:
        if op == "LITERAL":
            return {chr(value).lower()}
        if op == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            return {chr(v).lower() for _, v in value}
        if op == "SUBPATTERN":
            return exact(value[-1])
        if op == "BRANCH":
            parts = [exact(b) for b in value[1]]
            return None if None in parts else set().union(*parts)
        if op == "MAX_REPEAT" and value[1] <= 2 and (part := exact(value[2])) is not None:
            return {"".join(p) for n in range(value[0], value[1] + 1) for p in product(part, repeat=n)}
        return None

    strings = {""}
    for op, value in re._parser.parse(pattern):
        part = one(str(op), value)
        if part is None or len(strings) * len(part) > _MOST_STRINGS:
            flush(strings)
            strings = part or {""}
        else:
            strings = {a + b for a, b in product(strings, part)}
    flush(strings)
    return clauses


class Scanner:
    """Rules with their trigram queries; indexes, selects and verifies one batch of texts at a time."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(rule, rule.regex, trigram_query(rule.pattern)) for rule in rules]
        wanted = sorted({t for _, _, query in self.rules for clause in query for way in clause for t in way})
        self.ids = {t: i for i, t in enumerate(wanted, 1)}
        self.table = np.zeros(1 << 24, np.uint8 if len(wanted) < 256 else np.uint16)
        for trigram, i in self.ids.items():
            self.table[int.from_bytes(trigram.encode("ascii"), "big")] = i

    def postings(self, texts: list[str]) -> dict[int, np.ndarray]:
        """Trigram id -> sorted positions of the texts that hold it."""
        found: dict[int, list[np.ndarray]] = {}
        starts, parts, size = [], [], 0

        def index(first: int) -> None:
            data = np.frombuffer(b"\0\0".join(parts).lower(), np.uint8).astype(np.int32)
            if len(data) < 3:
                return
            ids = self.table[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
            at = np.flatnonzero(ids)
            documents = np.searchsorted(starts, at, side="right") - 1 + first
            pairs = np.unique(documents.astype(np.int64) << 16 | ids[at])
            for i in np.unique(pairs & 0xFFFF):
                found.setdefault(int(i), []).append(pairs[(pairs & 0xFFFF) == i] >> 16)

        first = 0
        for n, text in enumerate(texts):
            data = text.encode()
            starts.append(size)
            parts.append(data)
            size += len(data) + 2
            if size >= _INDEX_BYTES:
                index(first)
                starts, parts, size, first = [], [], 0, n + 1
        index(first)
        return {i: np.concatenate(documents) for i, documents in found.items()}

    def candidates(self, query: list[list[frozenset[str]]], postings: dict[int, np.ndarray], n: int) -> np.ndarray:
        """Texts that satisfy a rule's query; all of them if it has none."""
        if not query:
            return np.arange(n)
        none = np.empty(0, np.int64)
        either = [reduce(np.union1d, [reduce(np.intersect1d, [postings.get(self.ids[t], none) for t in way])
                                      for way in clause]) for clause in query]
        return reduce(np.intersect1d, either)

    def scan(self, texts: list[str]) -> list[list[tuple[int, int, str]]]:
        """Per text, (start, end, kind) ordered by start, then by the rules' order."""
        spans: list[list] = [[] for _ in texts]
        postings = self.postings(texts)
        for order, (rule, regex, query) in enumerate(self.rules):
            for i in self.candidates(query, postings, len(texts)):
                for m in regex.finditer(texts[i]):
                    if len(m[rule.group]) >= rule.length:
                        spans[i].append((m.start(), order, m.end(), rule.kind))
        return [[(start, end, kind) for start, _, end, kind in sorted(s)] if s else s for s in spans]


_BUILT: dict[tuple[Rule, ...], Scanner] = {}


def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    if rules not in _BUILT:
        _BUILT[rules] = Scanner(rules)
    return _BUILT[rules]


def find_secrets(df: DataFrame, text: str = "text", to: str = "secrets", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``df`` with the secret spans of ``text``, ordered by start and rule."""

    def batch(texts: pa.Array) -> pa.Array:
        found = _scanner(rules).scan([t or "" for t in texts.to_pylist()])
        return pa.array([[{"kind": k, "start": s, "end": e} for s, e, k in spans] for spans in found],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return df.withColumn(to, text_function(batch, SPAN_TYPE)(F.col(text).cast("string")))


def mask_secrets(df: DataFrame, text: str = "text", mask: str = "[secret]",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``df`` with every secret in ``text`` replaced by ``mask``; overlapping spans are masked as one."""

    def batch(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        out = []
        for value, spans in zip(values, _scanner(rules).scan([t or "" for t in values])):
            parts, at = [], 0
            for start, end, _ in spans:
                if start >= at:
                    parts += [value[at:start], mask]
                at = max(at, end)
            out.append("".join([*parts, value[at:]]) if spans else value)
        return pa.array(out, pa.string())

    return df.withColumn(text, text_function(batch, "string")(F.col(text).cast("string")))


def joined_spans(spans: Column | str, kinds: tuple[str, ...] | None = None) -> Column:
    """``kind:start:end`` of the spans (of some kinds only, if given), comma-joined."""
    column = F.col(spans) if isinstance(spans, str) else spans
    if kinds:
        column = F.filter(column, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
