"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression evaluated inside whole-stage
code generation, except ``normal_text``, which needs Unicode normalization
that Spark SQL does not offer and therefore runs as an Arrow-batched pandas
UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas

MICROS_PER_DAY = 86_400_000_000

# Size buckets of a line amount, closed on the right: (0, 200], (200, 800], above 800.
SMALL_MAX = 200
MID_MAX = 800
BUCKET_LABELS = ["Small", "Mid", "High"]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(name: str) -> str:
    """Header normal form: trimmed, lower case, each space turned into ``_``."""
    return name.strip().lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normal form; two columns may not collide."""
    names = [normalize_name(c) for c in df.columns]
    seen = set()
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"column {original!r} normalizes to {new!r}, which already exists")
        seen.add(new)
    if names == df.columns:
        return df
    return df.toDF(*names)


def parse_timestamps(df: DataFrame, cols: list[str], fmt: str | None = None) -> DataFrame:
    """Parse text columns into zone-less timestamps.

    Missing values stay missing.  Without ``fmt`` the ISO-8601 forms are
    accepted; malformed text fails the job (ANSI mode) rather than turning
    silently into null.  Columns that already hold timestamps are cast.
    """
    out = df
    for name in cols:
        if name not in df.columns:
            continue
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.StringType):
            text = F.trim(F.col(name))
            value = F.to_timestamp_ntz(text, F.lit(fmt)) if fmt else F.to_timestamp_ntz(text)
            out = out.withColumn(name, F.when(text == "", F.lit(None).cast("timestamp_ntz")).otherwise(value))
        else:
            out = out.withColumn(name, F.col(name).cast("timestamp_ntz"))
    return out


def floor_div(numerator: Column, divisor: int) -> Column:
    """Integer division rounded toward negative infinity, exact for longs."""
    return ((numerator - F.pmod(numerator, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def elapsed_micros(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def elapsed_days(start, end) -> Column:
    """Whole 24-hour days from ``start`` to ``end``, rounded down.

    23:00 to 01:00 the next day is 0 and one hour backwards is -1; null when
    either side is null.  Zone-less timestamps are compared as written.
    """
    return floor_div(elapsed_micros(start, end), MICROS_PER_DAY)


def lead_time_days(order_date="order_date", ship_date="ship_date") -> Column:
    return elapsed_days(order_date, ship_date)


def order_size_bucket(sales="sales") -> Column:
    """Small (0, 200], Mid (200, 800], High above 800; null otherwise."""
    s = col(sales)
    return (F.when(s > MID_MAX, F.lit("High"))
            .when(s > SMALL_MAX, F.lit("Mid"))
            .when(s > 0, F.lit("Small")))


def month_start(ts="order_date") -> Column:
    return F.trunc(F.to_date(col(ts)), "month")


def day_of(ts="order_date") -> Column:
    return F.to_date(col(ts))


def year_of(ts="order_date") -> Column:
    return F.year(col(ts)).cast("bigint")


def format_currency(amount) -> Column:
    """``$`` then the amount rounded half-to-even to a whole number, with
    thousands separators: 1234567.5 gives ``$1,234,568``, -1234 ``$-1,234``."""
    a = col(amount)
    return F.when(a.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("$"), F.format_number(F.bround(a.cast("double"), 0), 0)))


def format_count(value) -> Column:
    return col(value).cast("bigint").cast("string")


def money_sum(c="sales") -> Column:
    """Sum of non-null amounts, 0 when there is none."""
    return F.coalesce(F.sum(col(c)), F.lit(0.0)).cast("double")


def mean_of(c="sales") -> Column:
    """Sum over the count of non-null values; null when that count is 0."""
    return F.try_divide(F.sum(col(c)).cast("double"), F.count(col(c)))


def null_safe_tuple_key(*cols) -> Column:
    """An unambiguous text encoding of a tuple: each field as ``V<len>:<text>``
    or ``N`` for null, so that null, empty text and any separator inside a
    value all stay distinct."""
    parts = [F.coalesce(F.concat(F.lit("V"), F.length(col(c).cast("string")).cast("string"),
                                 F.lit(":"), col(c).cast("string")), F.lit("N"))
             for c in cols]
    return F.concat_ws("|", *parts)


def surrogate_key(*cols) -> Column:
    """A stable key determined only by the tuple's values (SHA-256 hex)."""
    return F.sha2(null_safe_tuple_key(*cols), 256)


def flatten_rating(df: DataFrame, rating: str = "rating") -> DataFrame:
    """Replace ``rating`` with ``rating_rate`` and ``rating_count``.

    ``rating`` may be a struct or the JSON text of the object; anything that is
    not an object (a bare number, null, an absent key) gives nulls.
    """
    if rating not in df.columns:
        return df
    field = df.schema[rating].dataType
    if isinstance(field, T.StructType):
        names = set(field.fieldNames())
        rate = F.col(rating)["rate"].cast("double") if "rate" in names else F.lit(None).cast("double")
        count = F.col(rating)["count"].cast("bigint") if "count" in names else F.lit(None).cast("bigint")
    else:
        text = F.trim(F.col(rating).cast("string"))
        parsed = F.when(F.startswith(text, F.lit("{")), F.from_json(text, schemas.RATING))
        rate, count = parsed["rate"], parsed["count"]
    return (df.withColumn("rating_rate", rate.cast("double"))
              .withColumn("rating_count", count.cast("bigint"))
              .drop(rating))


def _normal_form(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


@F.pandas_udf(T.StringType())
def normal_text(values: pd.Series) -> pd.Series:
    """Matching form of a name: Unicode NFC, white space trimmed and
    collapsed to single spaces, lower case."""
    return values.map(_normal_form, na_action="ignore")
