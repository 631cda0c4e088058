"""Bucket edges learned from the data: natural breaks of line amounts.

The edges split the amounts into ranges whose members lie as close to their
range's mean as possible (least squared error).  The search is a dynamic
programme over a histogram.  Its bins are single amounts while there are few,
and else steps of about 0.2%, so its size doesn't grow with the lines.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ["Small", "Mid", "High"]

# Histogram bins; also the number of different amounts up to which each has a bin of its own.
BINS = 8_192
# Further edges, by rank, so that amounts that are crowded together still fill many bins.
QUANTILES = 64


def amount_histogram(amounts: DataFrame, column: str, bins: int = BINS) -> DataFrame:
    """``lines``, ``total``, ``squares`` and the greatest amount (``upper``) of each bin."""
    values = amounts.groupBy(F.col(column).alias("amount")).agg(F.count(F.lit(1)).alias("lines"))
    quantiles = [n / QUANTILES for n in range(1, QUANTILES)]
    different, low, high, edges = values.agg(F.count(F.lit(1)), F.min("amount"), F.max("amount"),
                                             F.percentile_approx("amount", quantiles)).first()
    if different <= bins:
        place = [F.col("amount")]
    else:
        crowd = F.size(F.filter(F.lit(edges), lambda edge: edge < F.col("amount")))
        place = [F.floor(F.ln(F.col("amount") / low) * (bins / np.log(high / low))), crowd]
    amount, lines = F.col("amount"), F.col("lines")
    return values.groupBy(*[p.alias(f"place{n}") for n, p in enumerate(place)]).agg(
        F.sum("lines").alias("lines"), F.sum(amount * lines).alias("total"), F.sum(amount * amount * lines).alias("squares"),
        F.max("amount").alias("upper")).select("upper", "lines", "total", "squares")


def best_breaks(upper: np.ndarray, lines: np.ndarray, total: np.ndarray, squares: np.ndarray, ranges: int) -> list[float]:
    """Greatest amount of each range in the split with the least squared error.  Bins must ascend."""
    n, s, q = (np.concatenate([[0.0], np.cumsum(x)]) for x in (lines, total, squares))

    def error(start: np.ndarray, end: int) -> np.ndarray:
        return q[end] - q[start] - (s[end] - s[start]) ** 2 / (n[end] - n[start])

    size = len(upper)
    least = np.array([np.inf] + [error(np.array([0]), end)[0] for end in range(1, size + 1)])
    cuts = []
    for used in range(1, ranges):
        better, cut = np.full(size + 1, np.inf), np.zeros(size + 1, int)
        for end in range(used + 1, size + 1):
            starts = np.arange(used, end)
            errors = least[starts] + error(starts, end)
            cut[end] = starts[np.argmin(errors)]
            better[end] = errors.min()
        least = better
        cuts.append(cut)
    end, edges = size, []
    for cut in [*reversed(cuts), None]:
        edges.append(float(upper[end - 1]))
        end = 0 if cut is None else cut[end]
    return edges[::-1]


def order_size_breaks(lines: DataFrame, column: str = "sales", labels: list[str] = LABELS) -> DataFrame:
    """One row per range: ``order_type``, ``lower`` (exclusive), ``upper``
    (inclusive), ``lines`` and ``mean_sales``.  Only amounts above 0 count;
    with fewer different amounts than ranges there are no rows."""
    schema = "order_type string, lower double, upper double"
    amounts = lines.where(F.col(column) > 0).select(column)
    histogram = amount_histogram(amounts, column).toPandas().sort_values("upper")  # a bounded number of bins
    if len(histogram) < len(labels):
        return lines.sparkSession.createDataFrame([], f"{schema}, lines bigint, mean_sales double")
    edges = best_breaks(*(histogram[c].to_numpy(float) for c in ("upper", "lines", "total", "squares")), len(labels))
    ranges = lines.sparkSession.createDataFrame(list(zip(labels, [0.0, *edges], edges)), schema)
    value = F.col(column)
    label = F.coalesce(*[F.when(value <= edge, F.lit(name)) for name, edge in zip(labels, edges)])
    found = amounts.groupBy(label.alias("order_type")).agg(F.count(F.lit(1)).alias("lines"), F.avg(value).alias("mean_sales"))
    return ranges.join(found, "order_type")
