"""Helpers the corpus operators share: cutting lineage, free column names,
and running totals that never gather a whole group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import job_dir

# Rows that one window task sorts at most, give or take the hash's spread.
LANE_ROWS = 50_000

# White space that separates words, as a regular-expression class.
BLANK = r"[\x20\x09-\x0D]"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor can read, so losing
    an executor never repeats the steps before.
    """
    path = job_dir(df.sparkSession, f"llm/{name}", fresh=True)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each extended with underscores until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def word_count(text: str | Column) -> Column:
    """Number of words (runs of characters other than white space); null text has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def running_total(df: DataFrame, keys: list[str], weight: Column, order: list[str | Column],
                  out: str, rows: int | Column) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the rows before this one within its key.

    The order is a pseudo-random one that depends only on the ``order``
    values.  Rows are dealt into lanes by a hash of these values; a lane's
    start is the sum of the lanes before it, so a key that holds a third of
    all rows is still spread over many tasks.  ``rows`` is the row count of
    the key, which sets its number of lanes.  Null keys form one key.
    """
    lane, start = free_names(df, "_lane", "_start")
    df = df.withColumn(lane, F.pmod(F.xxhash64(*order), F.floor(F.lit(rows) / LANE_ROWS) + 1))
    earlier = (Window.partitionBy(*keys).orderBy(lane).rowsBetween(Window.unboundedPreceding, -1))
    starts = df.groupBy(*keys, lane).agg(F.sum(weight).alias(start))
    starts = starts.select(*[F.col(k).alias(f"{start}{i}") for i, k in enumerate([*keys, lane])],
                           F.coalesce(F.sum(start).over(earlier), F.lit(0)).alias(start))
    within = (Window.partitionBy(*keys, lane).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn(out, F.coalesce(F.sum(weight).over(within), F.lit(0)))
    same = reduce(Column.__and__, [df[k].eqNullSafe(starts[f"{start}{i}"]) for i, k in enumerate([*keys, lane])])
    columns = [df[c] for c in df.columns if c not in (lane, out)]
    return df.join(starts, same).select(*columns, (df[out] + starts[start]).cast("bigint").alias(out))


def numbered(df: DataFrame, keys: list[str], order: list[str], out: str) -> DataFrame:
    """Add ``out``: the row's place, from 0, within its key in ascending ``order``.

    All rows are dealt by range, so a key that holds a third of them spans many
    tasks; its later parts are shifted by the rows of the earlier ones.  Null
    keys form one key and null values come first.  ``df`` is sampled before it
    is dealt, so store it first where it is costly to compute.
    """
    at, part, before = free_names(df, "_at", "_part", "_before")
    dealt = stored(df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
                     .withColumn(at, F.monotonically_increasing_id()), "ordered")
    dealt = dealt.withColumn(part, F.shiftright(at, 33))
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    # Only the first key of a part can have rows before it, so at most one row a part is left.
    shifts = (dealt.groupBy(*keys, part).agg(F.count(F.lit(1)).alias(before))
                   .withColumn(before, F.sum(before).over(earlier)).where(F.col(before) > 0)
                   .select(*[F.col(k).alias(f"{before}{i}") for i, k in enumerate([*keys, part])], before))
    within = Window.partitionBy(*keys, part).orderBy(at)
    dealt = dealt.withColumn(out, F.row_number().over(within) - 1)
    same = reduce(Column.__and__, [dealt[k].eqNullSafe(shifts[f"{before}{i}"]) for i, k in enumerate([*keys, part])])
    return dealt.join(shifts, same, "left").select(
        *df.columns, (F.col(out) + F.coalesce(before, F.lit(0))).cast("bigint").alias(out))
