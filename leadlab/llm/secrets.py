"""Secrets in texts, found through an index of three-byte sequences.

From each rule's regular expression follows which sequences a text must hold.
Each task indexes a slice of the texts at a time: for every sequence that some
rule asks for, the texts that hold it. The rule's question to the index
gives the candidates, and only these are searched with the expression. Rules
from which no sequence follows search every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlab.llm.tasks import tidy
from leadlab.llm.words import slices, text_bytes

#: Strings that are followed at once while a rule is read; beyond it the sequences so far are asked for.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of a match, or of one of its groups."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    ignore_case: bool = False

    @property
    def expression(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
    # Up to the END line, header lines included; the BEGIN line alone where none follows.
    Rule("key_block", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:(?:\s*[A-Za-z-]+:[^\n]*\n)*+[A-Za-z0-9+/=\\\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("prefixed_token", r"(?:ghp|gho|ghu|ghs|ghr|glpat|xoxb|xoxp|xoxa|xoxr)[_-][A-Za-z0-9_-]{16,}"),
    Rule("url_password", r"://[A-Za-z0-9._~-]{1,64}:[^\s:@/]{3,64}@[A-Za-z0-9.-]+"),
)


def _ask(strings: set[str]) -> tuple | None:
    """("or", ...) of ("and", sequences) for one of the strings; None if one of them is too short to ask for."""
    if any(len(s.encode()) < 3 for s in strings):
        return None
    return ("or", *sorted({("and", *sorted({s.encode()[i : i + 3] for i in range(len(s.encode()) - 2)})) for s in strings}))


def _read(items, strings: set[str], asked: list) -> set[str]:
    """Follow an expression's items: strings that may just have been matched, and what must hold so far."""
    def flush(now: set[str]) -> set[str]:
        if question := _ask(now):
            asked.append(question)
        return {""}

    for kind, value in items:
        if kind is op.LITERAL:
            strings = {s + chr(value).lower() for s in strings}
        elif kind is op.SUBPATTERN:
            strings = _read(value[3], strings, asked)
        elif kind is op.BRANCH:
            inner = [(own := [], _read(branch, {""}, own)) for branch in value[1]]
            if any(own for own, _ in inner):
                flush(strings)
                whole = [("and", *own, *filter(None, [_ask(ends)])) for own, ends in inner]
                if all(len(x) > 1 for x in whole):
                    asked.append(("or", *whole))
                strings = {""}
            else:
                strings = {a + b for a in strings for _, ends in inner for b in ends}
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            own: list = []
            ends = _read(value[2], {""}, own)
            strings = flush(strings) if own or "" in ends else strings | {a + b for a in strings for b in ends}
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0]:
            flush(strings)
            flush(_read(value[2], {""}, asked))
            strings = {""}
        else:
            strings = flush(strings)
        if len(strings) > MOST_STRINGS:
            strings = flush(strings)
    return strings


def question(rule: Rule) -> tuple | None:
    """What a text must hold, A-Z read as a-z: nested ("and", ...) and ("or", ...) of three-byte sequences; None: anything."""
    asked: list = []
    if last := _ask(_read(_parser.parse(rule.pattern), {""}, asked)):
        asked.append(last)
    return ("and", *asked) if asked else None


def _sequences(asked) -> set[bytes]:
    return {asked} if isinstance(asked, bytes) else set().union(*map(_sequences, asked[1:]))


@cache
def _wanted(rules: tuple[Rule, ...]) -> tuple[dict[Rule, tuple | None], np.ndarray]:
    asked = {rule: question(rule) for rule in rules}
    table = np.zeros(1 << 24, bool)
    table[[int.from_bytes(s, "big") for q in asked.values() if q for s in _sequences(q)]] = True
    return asked, table


FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32


def postings(data: np.ndarray, at: np.ndarray, table: np.ndarray) -> dict[int, np.ndarray]:
    """For each wanted sequence that occurs: the texts that hold it, in order."""
    found = []
    for start in range(0, len(data) - 2, 1 << 20):
        low = FOLDED[data[start : start + (1 << 20) + 2]].astype(np.int32)
        codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
        hit = np.flatnonzero(table[codes])
        text = np.searchsorted(at, hit + start, "right") - 1
        inside = hit + start + 3 <= at[text + 1]
        found.append(np.unique(codes[hit[inside]].astype(np.int64) << 32 | text[inside]))
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    codes, start = np.unique(pairs >> 32, return_index=True)
    return dict(zip(codes.tolist(), np.split(pairs & 0xFFFFFFFF, start[1:])))


def candidates(asked: tuple | bytes, index: dict[int, np.ndarray]) -> np.ndarray:
    if isinstance(asked, bytes):
        return index.get(int.from_bytes(asked, "big"), np.zeros(0, np.int64))
    parts = [candidates(part, index) for part in asked[1:]]
    if asked[0] == "or":
        return np.unique(np.concatenate(parts))
    found = parts[0]
    for part in parts[1:]:
        found = np.intersect1d(found, part, assume_unique=True)
    return found


@tidy
def _scan(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    asked, table = _wanted(rules)
    for batch in slices(batches, "text", 8 << 20):
        column = batch.column("text")
        index = postings(*text_bytes(column), table)
        texts = column.to_pylist()
        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for order, rule in enumerate(rules):
            find = rule.expression.finditer
            for i in range(len(texts)) if asked[rule] is None else candidates(asked[rule], index).tolist():
                spans[i] += [(m.start(), order, m.end()) for m in find(texts[i] or "") if m.end(rule.group) - m.start(rule.group) >= rule.least]
        found = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(s)] for s in spans]
        yield pa.RecordBatch.from_arrays([*(c for n, c in zip(batch.schema.names, batch.columns) if n != "secrets"), pa.array(found, SPANS)],
                                         [*(n for n in batch.schema.names if n != "secrets"), "secrets"])


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """docs with a column secrets: array of (kind, start, end), in characters, end exclusive, by start and then by rule.

    Matches of one rule don't overlap; those of different rules may. Null and
    empty texts have none. All rows and columns stay; docs' own column secrets,
    if any, is replaced.
    """
    docs = docs.drop("secrets")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(partial(_scan, rules=tuple(rules)), f"{kinds}, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def _mask(batches: Iterator[pa.RecordBatch], mark: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("secrets").to_pylist()):
            parts, done = [], 0
            for span in spans:
                if span["end"] > done:
                    if span["start"] >= done:
                        parts += [text[done : span["start"]], mark]
                    done = span["end"]
            out.append("".join(parts) + text[done:] if parts else text)
        names = [n for n in batch.schema.names if n != "secrets"]
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.string()) if n == "text" else batch.column(n) for n in names], names)


def without_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """docs with each secret in text replaced by a mark (one for secrets that overlap); texts without secrets stay as they are."""
    return with_secrets(docs, rules).mapInArrow(partial(_mask, mark=mark), docs.drop("secrets").schema)


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets of each document: counts by kind, the spans as text, and a digest of the assigned, access-key and hexadecimal ones."""
    found = with_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).drop("text")
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = "cast(size(filter(secrets, s -> s.kind = '{}')) as bigint)"
    return found.select(
        "doc_id", *(F.expr(count.format(kind)).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(F.expr(listed.format("filter(secrets, s -> s.kind in ('assign', 'access', 'hex'))")), 256).alias("base_sha256"),
        F.expr(listed.format("secrets")).alias("spans"))
