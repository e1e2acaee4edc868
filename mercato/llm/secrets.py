"""Finding credentials in texts with one combined automaton, and blanking them out."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.automaton import Automaton
from mercato.llm.common import prepare


class Rule(NamedTuple):
    """``pattern`` delimits a match, which counts if its ``group`` has ``least``
    characters. ``scan`` is what the automaton looks for: something that every match
    holds. Length conditions multiply the automaton's states, so only one rule has one."""

    kind: str
    pattern: bytes
    scan: bytes
    group: int = 0
    least: int = 1


_NAME = rb"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"

RULES = [
    Rule("assign", _NAME + rb"([A-Za-z0-9+/_.=-]+)", _NAME + rb"[A-Za-z0-9+/_.=-]", 2, 6),
    Rule("access", rb"AKIA[A-Z0-9]+", rb"AKIA[A-Z0-9]", 0, 20),
    Rule("hex", rb"[0-9a-f]+", rb"[0-9a-f]{24}", 0, 24),
    Rule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", rb"eyJ[A-Za-z0-9_-]+\.eyJ"),
    Rule("code_host", rb"gh[opsur]_[A-Za-z0-9]+", rb"gh[opsur]_[A-Za-z0-9]", 0, 40),
    Rule("chat_app", rb"xox[abprs]-[A-Za-z0-9-]+", rb"xox[abprs]-[A-Za-z0-9]", 0, 15),
]

SPANS = "array<struct<kind: int, start: long, end: long>>"


def _batch_spans(texts: pa.Array, automaton: Automaton, rules: list[Rule], compiled) -> list[list[tuple]]:
    """Per text, (start, rule number, end) in code points, in order of start and rule."""
    spans: list[list[tuple]] = [[] for _ in range(len(texts))]
    blobs = [t.as_py().encode() if t.is_valid else b"" for t in texts]
    sizes = np.array([len(b) for b in blobs], np.int64)
    starts = np.cumsum(sizes) - sizes
    joined = b"".join(blobs)
    owner, points = -1, None
    for begin, end, bits in automaton.scan(np.frombuffer(joined, np.uint8), starts[sizes > 0]):
        row = int(np.searchsorted(starts, begin, "right")) - 1
        if row != owner:  # code points before each byte of the text
            heads = (np.frombuffer(blobs[row], np.uint8) & 0xC0) != 0x80
            owner, points = row, np.concatenate([[0], np.cumsum(heads)])
        base = begin - int(starts[row])
        for i, rule in enumerate(rules):
            if bits >> i & 1:
                for m in compiled[i].finditer(joined[begin:end]):
                    if len(m[rule.group]) >= rule.least:
                        spans[row].append((int(points[base + m.start()]), i, int(points[base + m.end()])))
    return [sorted(s) for s in spans]


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text") -> DataFrame:
    """All columns and ``spans``: rule number, start and exclusive end, in code points, of
    the leftmost non-overlapping matches of every rule, by start and then rule. A text that
    is null or empty has none."""
    prepare(docs.sparkSession)
    automaton = Automaton([r.scan for r in rules])
    compiled = [re.compile(r.pattern) for r in rules]
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf(SPANS)
    def spans_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = _batch_spans(texts, automaton, rules, compiled)
            yield pa.array([[{"kind": k, "start": s, "end": e} for s, k, e in x] for x in found], kind)

    return docs.withColumn("spans", spans_of(F.col(text).cast("string")))


def blank(text: str, spans: list[tuple], mark: str) -> str:
    """``text`` with every span replaced by ``mark``, overlapping ones together."""
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The same rows and columns, with every match in ``text`` replaced by ``mark``.
    Overlapping matches are replaced once, from the first start to the last end."""
    prepare(docs.sparkSession)
    automaton = Automaton([r.scan for r in rules])
    compiled = [re.compile(r.pattern) for r in rules]

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = _batch_spans(texts, automaton, rules, compiled)
            yield pa.array([t.as_py() if not s else blank(t.as_py(), s, mark) for t, s in zip(texts, found)], pa.string())

    return docs.withColumn(text, clean(F.col(f"`{text}`").cast("string")))
