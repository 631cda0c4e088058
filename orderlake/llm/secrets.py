"""Credentials in documents: fixed patterns, and random-looking strings.

Patterns find assignments (``password=...``), access keys and long hexadecimal
strings.  Every other long string is scored by two first-order character
Markov models, one of random strings and one of ordinary identifiers: the
log-likelihood ratio per character says which of them wrote it.  Both models
are learned from labelled samples; ``label_strings`` makes such samples from a
corpus, taking what the patterns find as random if it has a digit, and strings
outside of their finds as ordinary.

A null or empty text has no spans.  Every row gives one result; an empty table
gives none.  Without samples both models are uniform and find nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import free_names
from orderlake.llm.spans import SPANS
from orderlake.llm.tokens import slices, text_list

KINDS = ["assign", "access", "hex"]
RANDOM = "random"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_STRING = re.compile("[A-Za-z0-9+/_=-]{16,}")
_SAMPLE = re.compile("[A-Za-z0-9+/_=-]{6,}")
_DIGIT = re.compile("[0-9]")

# Characters of candidate strings; all others share the last place.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
PLACES = len(ALPHABET) + 1

# Natural logarithm of the likelihood ratio, per character, from which a string counts as random.
MIN_RATIO = 1.0
# Sightings that the share of single characters is worth against pairs.
PRIOR = 10
# Documents that the samples are taken from, about.
SAMPLE_DOCS = 20_000

_codes = np.full(128, PLACES - 1, np.int64)
_codes[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """What the fixed patterns find, by start, then kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(KINDS[k], start, end) for start, k, end in sorted(found)]


def _values(text: str) -> Iterator[tuple[int, int]]:
    """Where the secret strings themselves lie: of an assignment, its value."""
    yield from (m.span(2) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6)
    yield from (m.span() for p in (_ACCESS, _HEX) for m in p.finditer(text))


def transitions(string: str) -> np.ndarray:
    """Number of each pair of neighbouring characters."""
    codes = _codes[np.frombuffer(string.encode("ascii", "replace"), np.uint8)]
    return codes[:-1] * PLACES + codes[1:]


def label_strings(docs: DataFrame, text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Labelled samples (``string``, ``is_random``) from about ``sample_docs`` documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            strings, random = [], []
            for text in text_list(batch.column(0)):
                secret = list(_values(text))
                # Values without a digit may be names or passwords, so they teach neither model.
                sure = [text[a:b] for a, b in secret if _DIGIT.search(text, a, b)]
                strings += sure
                random += [True] * len(sure)
                plain = [m[0] for m in _SAMPLE.finditer(text) if not any(a < m.end() and m.start() < b for a, b in secret)]
                strings += plain
                random += [False] * len(plain)
            yield pa.RecordBatch.from_arrays([pa.array(strings, pa.string()), pa.array(random, pa.bool_())],
                                             ["string", "is_random"])

    count = docs.count()
    share = int(1_000_000 * min(1.0, sample_docs / max(1, count)))
    chosen = docs.select(F.col(text_col).cast("string").alias("text")).where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)
    return chosen.mapInArrow(run, "string string, is_random boolean")


def learn_ratios(samples: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of random to ordinary for each pair of characters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, PLACES * PLACES), np.int64)
        for batch in batches:
            for string, random in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if string and random is not None:
                    np.add.at(counts[int(random)], transitions(string), 1)
        kind, pair = counts.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(pair), pa.array(counts[kind, pair])], ["kind", "pair", "n"])

    rows = samples.select("string", "is_random").mapInArrow(run, "kind bigint, pair bigint, n bigint") \
                  .groupBy("kind", "pair").agg(F.sum("n").alias("n")).collect()  # at most two tables of pairs
    counts = np.zeros((2, PLACES * PLACES))
    for r in rows:
        counts[r.kind, r.pair] = r.n
    if not counts.any(axis=1).all():
        return np.zeros(PLACES * PLACES)
    counts = counts.reshape(2, PLACES, PLACES)
    # Rarely seen pairs fall back on how common the second character is.
    single = counts.sum(axis=1, keepdims=True) + 1
    single /= single.sum(axis=2, keepdims=True)
    likely = np.log((counts + PRIOR * single) / (counts.sum(axis=2, keepdims=True) + PRIOR))
    return (likely[1] - likely[0]).ravel()


def scan_secrets(docs: DataFrame, ratios: np.ndarray, text_col: str = "text", out: str = "secrets",
                 min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with the spans of each text, by start, then kind.

    A random-looking string that a pattern has found is not reported again.
    """
    @F.arrow_udf(SPANS)
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = []
            for text in text_list(batch):
                known = pattern_spans(text)
                spans = [(start, KINDS.index(kind), kind, end, 1.0) for kind, start, end in known]
                for m in _STRING.finditer(text):
                    if any(a < m.end() and m.start() < b for _, a, b in known):
                        continue
                    ratio = float(ratios[transitions(m[0])].mean())
                    if ratio >= min_ratio:
                        spans.append((m.start(), len(KINDS), RANDOM, m.end(), ratio))
                rows.append([{"kind": k, "start": a, "end": b, "score": s} for a, _, k, b, s in sorted(spans)])
            yield pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                                     ("score", pa.float64())])))

    out, = free_names(docs, out)
    return docs.withColumn(out, scan(F.col(text_col).cast("string")))
