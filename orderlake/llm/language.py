"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams (one to three
letters, word ends included).  A document's own list is compared with each
profile by the out-of-place distance: how far each n-gram's rank is from its
rank there, or the full length where it is missing.  The nearest language wins.

A text that is null or has no letter gets the language ``und`` and score 0.
Equal distances go to the language that sorts first.  Without labelled
documents every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.common import free_names
from orderlake.llm.tokens import slices

UNKNOWN = "und"
PROFILE_GRAMS = 400
# Labelled documents per language that profiles are learned from, about.
SAMPLE_DOCS = 3_000

_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    global _letters
    if _letters is None:
        _letters = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)
    return _letters


def ranked_grams(text: str | None, top: int | None = PROFILE_GRAMS) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` most frequent n-grams of a text (all if None), most frequent first, and their counts.

    An n-gram is an integer of 21 bits a letter; 0 stands for a word's end.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")
    letter = _letter_table()[codes]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate(([0], np.where(letter, codes, 0), [0])).astype(np.int64)
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    pairs = codes[:-1] << 21 | codes[1:]
    grams = np.concatenate((codes[codes != 0], pairs, pairs[:-1] << 21 | codes[2:]))
    grams.sort()
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    counts = np.diff(first, append=len(grams))
    order = np.argsort(-counts, kind="stable")[:top]
    return grams[first[order]], counts[order]


@dataclass
class Profiles:
    """Languages, all their n-grams in ascending order, and each one's rank per language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and 1 less its share of the greatest possible distance."""
        grams, _ = ranked_grams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        there = np.where((self.grams[at] == grams)[:, None], self.ranks[at], -1)
        own = np.arange(len(grams))[:, None]
        apart = np.where(there < 0, PROFILE_GRAMS, np.abs(there - own)).sum(0)
        best = int(apart.argmin())
        return self.languages[best], 1 - float(apart[best]) / (PROFILE_GRAMS * len(grams))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        langs, grams, counts = [], [], []
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own, n = ranked_grams(text, top=None)
            langs += [lang] * len(own)
            grams.append(own)
            counts.append(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate(grams)), pa.array(np.concatenate(counts))],
            ["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   sample_docs: int = SAMPLE_DOCS) -> Profiles:
    """Profiles from labelled documents; rows without a label are left out.

    About ``sample_docs`` documents of each language are used, chosen by a
    hash of their text; a language with fewer gives them all.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()) \
                   .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    sizes = labelled.groupBy("lang").agg((F.lit(sample_docs) / F.count(F.lit(1))).alias("share"))
    chosen = (labelled.join(F.broadcast(sizes), "lang")  # one row per language
                      .where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000))
    counts = (chosen.select("lang", "text").mapInArrow(_count_grams, "lang string, gram bigint, n bigint")
                    .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("rank", F.row_number().over(by_count) - 1).where(F.col("rank") < PROFILE_GRAMS).collect()
    languages = sorted({r.lang for r in rows})
    grams = np.unique(np.array([r.gram for r in rows], np.int64))
    ranks = np.full((len(grams), len(languages)), -1, np.int64)
    for r in rows:
        ranks[np.searchsorted(grams, r.gram), languages.index(r.lang)] = r.rank
    return Profiles(languages, grams, ranks)


def _identify(profiles: Profiles) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [profiles.nearest(t.as_py()) for t in texts]
            yield pa.array([{"lang": lang, "score": score} for lang, score in found], kind)
    return run


def identify_language(docs: DataFrame, profiles: Profiles, text_col: str = "text", lang_out: str = "lang_pred",
                      score_out: str = "score") -> DataFrame:
    """``docs`` with the language of each text and a score from 0 to 1."""
    found, = free_names(docs, "_found")
    kept = [c for c in docs.columns if c not in (lang_out, score_out)]

    @F.arrow_udf("lang string, score double")
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _identify(profiles)(texts)

    return (docs.withColumn(found, identify(F.col(text_col).cast("string")))
                .select(*kept, F.col(f"{found}.lang").alias(lang_out), F.col(f"{found}.score").alias(score_out)))
