"""Personal data in documents: strict patterns, and candidates that trees judge.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Besides, loose generators propose overlapping spans with high recall.  Boosted
trees score each candidate from its format and its surroundings; candidates
above their kind's threshold, calibrated on held-out samples, are reported too.

The trees are there for what the patterns miss, so they learn from just that:
spans that a pattern confirms are rewritten in place into forms that no pattern
knows, and into numbers that only look alike.  Candidates that no pattern
touches may be personal data or not.  They count as clean only where they are
much more common than rewritten spans of the same looks.

A null or empty text has no spans.  Every row gives one result; an empty table
gives none.  Where the patterns confirm nothing, there is nothing to learn from.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlake.llm.common import free_names
from orderlake.llm.tokens import slices, text_list

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Loose formats, each tried at every place where a run of digits or a name can start.
_AT = r"(?:\x20?(?:@|[(\[]at[)\]])\x20?|\x20at\x20(?=[\w-]+\x20dot\x20))"
_DOT = r"(?:\x20?(?:\.|[(\[](?:dot|\.)[)\]])\x20?|\x20dot\x20)"
_CODE = r"(?:(?:\+|00)?[0-9]{1,3}[\x20.-])?"
_AREA = r"(?:\([0-9]{2,5}\)[\x20/-]?|[0-9]{2,5}(?:[\x20./-]|\x20[/-]\x20))"
GENERATORS = [(kind, re.compile(form, re.ASCII | re.IGNORECASE)) for kind, form in [
    ("email", rf"(?<![\w.+-])(?=([\w.+-]{{1,64}}{_AT}[\w-]+(?:{_DOT}[\w-]+)+))"),
    ("ip", rf"(?<![0-9.])(?=([0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}})(?![0-9]))"),
    ("card", r"(?<![0-9])(?=((?:[0-9]{4}[\x20.-]?){3}[0-9]{4,7})(?![0-9]))"),
    ("phone", rf"(?<![0-9+])(?=(\+?{_CODE}{_AREA}[0-9]{{3,4}}[\x20.-]?[0-9]{{3,4}})(?![0-9]))"),
    ("phone", rf"(?<![0-9+])(?=({_CODE}{_AREA}[0-9]{{5,8}})(?![0-9]))"),
    ("phone", rf"(?<![0-9+])(?=({_CODE}{_AREA}[0-9]{{3}}(?:[\x20.-][0-9]{{2}}){{2}})(?![0-9]))"),
    ("phone", rf"(?<![0-9+])(?=({_CODE}[0-9]{{1,3}}(?:[\x20.-][0-9]{{2}}){{4}})(?![0-9]))"),
    ("phone", r"(?<![\w+])(?=([0-9]{9,12})(?!\w))"),
]]

# The precision that a threshold must reach.
PRECISION = 0.98

# Untouched candidates are clean where rewritten spans make up less than this share of their like.
CLEAN = 1 / 3


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """What the strict patterns find, by kind, then start."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Spans that the generators propose; they may overlap.  Card numbers with a
    wrong check digit and addresses beyond 255 are none."""
    small = text.lower()
    names = any(map(small.__contains__, ("@", "(at)", "[at]", " dot ")))
    digits = any(map(text.__contains__, "0123456789"))
    found = {(kind, m.start(), m.end(1)): m[1] for kind, p in GENERATORS
             if (names if kind == "email" else digits) for m in p.finditer(text)}
    return [place for place, span in found.items() if _possible(place[0], re.findall("[0-9]+", span))]


def _possible(kind: str, groups: list[str]) -> bool:
    if kind == "ip":
        return all(int(g) <= 255 for g in groups)
    return passes_luhn("".join(groups)) if kind == "card" else True


def rewritten(kind: str, span: str, rng: random.Random) -> str:
    """A confirmed span in a form that the patterns don't know."""
    if kind in ("email", "ip"):
        at, dot = rng.choice([("(at)", "."), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" at ", " dot "), (" @ ", ".")])
        name, _, host = span.rpartition("@")
        return name + at + host.replace(".", dot) if name else span.replace(".", rng.choice(["[.]", "(dot)", " (dot) "]))
    digits = "".join(re.findall("[0-9]+", span))
    if kind == "card":
        return ".".join([digits[:4], digits[4:8], digits[8:12], digits[12:]])
    number = rng.choice(["0", "0", ""]) + digits[-rng.randint(8, 10):]
    area, rest = number[:(k := rng.randint(2, 4))], number[k:]
    mark = rng.choice(" -./")
    pairs = mark.join(re.findall("..", "0" + digits[-9:]))
    threes = rng.choice(["({}) {}-{}", "{}-{}-{}", "{} {} {}"]).format(digits[-10:-7], digits[-7:-4], digits[-4:])
    return rng.choice([pairs, pairs, threes, threes, f"({area}) {rest}", f"{area}{mark}{rest}",
                       f"{area}{mark}{rest[:3]} {rest[3:]}", f"{area} {rest[:3]} {rest[3:5]} {rest[5:7]}", number])


def look_alike(rng: random.Random) -> str:
    """A number that a generator may propose though it is no personal data:
    an amount, a count, a range, a series, a time, a book or part number."""
    part = lambda size: str(rng.randrange(10 ** (size - 1), 10 ** size))
    mark, start = rng.choice(" ."), rng.randint(10, 60)
    return rng.choice([
        mark.join([part(rng.randint(1, 3)), part(3), part(3), part(3)]) + rng.choice([",00", " 000", "%"]),
        f"{part(5)}-{part(5)}", " ".join(str(start + k * rng.randint(1, 3)) for k in range(9)),
        f"978-{part(1)}-{part(2)}-{part(6)}-{part(1)}", f"{part(3)}-{part(3)}-{part(4)}/{part(1)}",
        f"20{part(2)}-{rng.randint(1, 12):02}-{part(2)} {part(2)} {part(2)} {part(2)}", part(rng.randint(9, 12))])


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a candidate and of the characters around it."""
    span, before, after = text[start:end], text[max(0, start - 20):start], text[end:end + 2]
    digits = [c for c in span if c in "0123456789"]
    groups = re.findall("[0-9]+", span)
    return [float(x) for x in (
        KINDS.index(kind), kind == "phone", len(span), len(digits), len(groups), max(map(len, groups), default=0),
        max((int(g[:6]) for g in groups), default=0), span.count("."), span.count("-"), span.count(" "), span.count("("),
        span.startswith("+"), "@" in span, kind == "card" and passes_luhn("".join(digits)),
        before[-1:].isalnum(), before[-1:] in tuple("+.-/=#:"), before.rstrip()[-1:].isdigit(), before.rstrip()[-1:] == ":",
        after[:1].isalnum(), after[:1] in tuple("./-@"), after[1:].isdigit(),
        span.lstrip("+(")[:1] == "0", min(map(len, groups), default=0), after[:1] in tuple(",%"))]


def examples(text: str) -> list[tuple[int, list[float]]]:
    """Features to learn from, labelled 1 for rewritten spans, 0 for numbers
    that look alike, and -1 for candidates that no pattern touches."""
    base = pattern_spans(text)
    found = [(-1, features(text, *c)) for c in _untouched(text, base)]
    for kind, start, end in base:
        rng, before, after = random.Random(text[start:end]), text[max(0, start - 40):start], text[end:end + 40]
        if kind == "card":  # the pattern takes a card and a number beside it for one long number
            beside = str(rng.randrange(10 ** rng.randint(1, 8)))
            ahead, behind = rng.choice([(f"{beside} ", ""), ("", f" {beside}")])
            first, last = len(before + ahead), len(before + ahead) + end - start
            changed = before + ahead + text[start:end] + behind + after
            found += [(1, features(changed, *c)) for c in candidates(changed) if c == (kind, first, last)]
        for label, span in ((1, rewritten(kind, text[start:end], rng)), (0, look_alike(rng))):
            changed, first, last = before + span + after, len(before), len(before) + len(span)
            found += [(label, features(changed, k, a, b)) for k, a, b in candidates(changed)
                      if ((k, a, b) == (kind, first, last) if label else first <= a and b <= last)]
    return found


def _untouched(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return [c for c in candidates(text) if not any(a < c[2] and c[1] < b for _, a, b in base)]


_PLACE = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_FEATURES = ("features", pa.list_(pa.float64()))


def _propose(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Pattern spans, and the candidates that none of them touches, with their features."""
    kind_of_row = pa.struct([("base", pa.list_(pa.struct(_PLACE))), ("more", pa.list_(pa.struct([*_PLACE, _FEATURES])))])
    for batch in texts:
        rows = []
        for text in text_list(batch):
            base = pattern_spans(text)
            rows.append({"base": [{"kind": k, "start": a, "end": b} for k, a, b in base],
                         "more": [{"kind": k, "start": a, "end": b, "features": features(text, k, a, b)}
                                  for k, a, b in _untouched(text, base)]})
        yield pa.array(rows, kind_of_row)


def _learnable(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([[{"label": label, "features": x} for label, x in examples(text)] for text in text_list(batch)],
                       pa.list_(pa.struct([("label", pa.int32()), _FEATURES])))


def _proposed(text: Column) -> Column:
    return F.arrow_udf(_propose, "struct<base:array<struct<kind:string,start:bigint,end:bigint>>,"
                                 "more:array<struct<kind:string,start:bigint,end:bigint,features:array<double>>>>")(text)


def learn_trees(docs: DataFrame, text_col: str = "text") -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Boosted trees over examples from all documents, and for each kind the
    least score at which held-out examples reach the wanted precision.  Kinds
    without held-out personal data take that of all together.

    First trees tell rewritten spans from all else; untouched candidates that
    they find unlike rewritten spans are clean, the others stay out of learning.
    """
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    chosen = docs.select(F.col(text_col).cast("string").alias("text"))
    rows = (chosen.select(draw.alias("draw"), F.explode(F.arrow_udf(
                _learnable, "array<struct<label:int,features:array<double>>>")(F.col("text"))).alias("c"))
                  .select((F.col("draw") % 4 == 0).alias("held"), F.col("c.label").cast("double").alias("known"),
                          F.greatest("c.label", F.lit(0)).cast("double").alias("label"),
                          array_to_vector("c.features").alias("features")).cache())
    score = vector_to_array("probability")[1]
    try:
        kinds = {r.known for r in rows.where(~F.col("held")).select("known").distinct().collect()}  # at most three
        if not {0.0, 1.0} <= kinds:
            return None
        learner, sure = GBTClassifier(maxIter=10, maxDepth=3, seed=0), rows.where("known >= 0")
        if -1.0 in kinds:
            sure = (learner.fit(rows.where(~F.col("held"))).transform(rows)
                           .where((F.col("known") >= 0) | (score < CLEAN)).select(*rows.columns))
        trees = learner.fit(sure.where(~F.col("held")))
        scored = trees.transform(sure.where("held")).select(
            vector_to_array("features")[0].cast("int").alias("kind"), F.round(score, 2).alias("score"), "label")
        steps = scored.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).collect()
        own = {kind: [s for s in steps if KINDS[s.kind] == kind] for kind in KINDS}  # at most 101 scores each
        return trees, {kind: _least_score(some if any(s.right for s in some) else steps) for kind, some in own.items()}
    finally:
        rows.unpersist()


def _least_score(steps: list[Row]) -> float:
    """The least score from which on the wanted share of examples is personal data."""
    threshold, right, total = 1.0, 0.0, 0
    for score, some in groupby(sorted(steps, key=attrgetter("score"), reverse=True), attrgetter("score")):
        for step in some:
            right, total = right + step.right, total + step.all
        if right >= PRECISION * total:
            threshold = score
    return max(threshold - 0.005, 0.5)


def scan_personal_data(docs: DataFrame, trees: tuple[GBTClassificationModel, dict[str, float]] | None, text_col: str = "text",
                       out: str = "personal_data") -> DataFrame:
    """``docs`` without the text, with the spans to redact, by kind, then start.

    Spans of the patterns always stay and have no score.  A candidate is left out
    if it overlaps one of them or lies within another candidate that is reported.
    """
    out, row, found, c = free_names(docs, out, "_row", "_found", "_c")
    kept = [x for x in docs.columns if x != text_col]
    read = docs.select(F.struct(*kept, F.monotonically_increasing_id().alias(row)).alias(row),
                       _proposed(F.col(text_col).cast("string")).alias(found))
    base = F.transform(f"{found}.base", lambda s: F.struct(s["kind"], s["start"], s["end"], F.lit(None).cast("double").alias("score")))
    if trees is None:
        return read.select(*[F.col(f"{row}.{k}") for k in kept], base.alias(out))
    model, thresholds = trees
    threshold = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])[F.col(f"{c}.kind")]
    read = read.select(row, base.alias("base"), F.col(f"{found}.more").alias("free"))
    opened = read.select(row, "base", F.explode_outer("free").alias(c))
    blank = F.array(*[F.lit(0.0)] * len(features("", KINDS[0], 0, 0)))
    scored = model.transform(opened.withColumn("features", array_to_vector(F.coalesce(F.col(f"{c}.features"), blank))))
    good = F.col(c).isNotNull() & (vector_to_array("probability")[1] >= threshold)
    span = F.struct(F.col(f"{c}.kind").alias("kind"), F.col(f"{c}.start").alias("start"), F.col(f"{c}.end").alias("end"),
                    vector_to_array("probability")[1].alias("score"))
    whole = scored.groupBy(row).agg(F.first("base").alias("base"), F.collect_list(F.when(good, span)).alias("more"))
    outer = F.filter("more", lambda m: ~F.exists("more", lambda o: (o["start"] <= m["start"]) & (m["end"] <= o["end"]) & (
        o["end"] - o["start"] > m["end"] - m["start"])))
    order = F.create_map(*[x for k, kind in enumerate(KINDS) for x in (F.lit(kind), F.lit(k))])
    keyed = F.transform(F.concat("base", outer), lambda s: F.struct(order[s["kind"]].alias("k"), s["start"], s["end"], s.alias("s")))
    ordered = F.transform(F.array_sort(keyed), lambda s: s["s"])
    return whole.select(*[F.col(f"{row}.{k}") for k in kept], ordered.alias(out))
