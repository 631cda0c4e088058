"""Forecasting and scoring models built on Spark aggregations and Spark ML.

Demand forecast: monthly units per sub-category are aggregated on the
cluster (a few rows per sub-category and month); the forecast multiplies each
sub-category's level (mean of its last twelve training months) by a seasonal
index of the month of year, pooled over all sub-categories from the complete
training years.

Return risk: order-level features are aggregated from the lines (size,
amount, discount depth, same-day shipping), and gradient-boosted trees from
``pyspark.ml`` are fitted on earlier orders and applied to the scoring
period; training and scoring are distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import month_start


def monthly_units(df: DataFrame) -> DataFrame:
    return (df.where(F.col("order_date").isNotNull() & F.col("sub_category").isNotNull()
                     & F.col("quantity").isNotNull())
              .groupBy("sub_category", month_start().alias("month"))
              .agg(F.sum("quantity").cast("double").alias("units")))


def demand_forecast(df: DataFrame, cutoff: dt.date = dt.date(2024, 7, 1), horizon: int = 6) -> DataFrame:
    """Forecast units per sub-category for ``horizon`` months from ``cutoff``,
    using only months before ``cutoff``."""
    one_month = F.expr("INTERVAL 1 MONTH")
    units = monthly_units(df)
    train = units.where(F.col("month") < F.lit(cutoff))
    recent = F.col("month") >= F.add_months(F.lit(cutoff), -12)
    # Level: mean of the last twelve training months, months without lines counting as 0.
    level = (train.groupBy("sub_category")
                  .agg((F.coalesce(F.sum(F.when(recent, F.col("units"))), F.lit(0.0)) / 12).alias("level")))
    # Pooled seasonal index over every training month, zero months included.
    calendar = (train.agg(F.min("month").alias("first"))
                     .select(F.explode(F.sequence("first", F.add_months(F.lit(cutoff), -1), one_month))
                             .alias("month")))
    monthly = train.groupBy("month").agg(F.sum("units").alias("total"))
    totals = (calendar.join(monthly, "month", "left")
                      .withColumn("total", F.coalesce("total", F.lit(0.0))))
    years = (totals.groupBy(F.year("month").alias("y"))
                   .agg(F.avg("total").alias("year_mean"), F.count(F.lit(1)).alias("n")))
    index = (totals.join(years, F.year("month") == F.col("y"))
                   .where((F.col("n") == 12) & (F.col("year_mean") > 0))
                   .groupBy(F.month("month").alias("moy"))
                   .agg(F.avg(F.col("total") / F.col("year_mean")).alias("season")))
    horizon_months = F.sequence(F.lit(cutoff), F.add_months(F.lit(cutoff), horizon - 1), one_month)
    forecast = level.select("sub_category", "level", F.explode(horizon_months).alias("month"))
    # At most twelve rows: one seasonal factor per month of the year.
    return (forecast.join(F.broadcast(index), F.month("month") == F.col("moy"), "left")
                    .select("sub_category", "month",
                            F.greatest(F.lit(0.0), F.col("level") * F.coalesce("season", F.lit(1.0)))
                            .alias("forecast_units")))


ORDER_CATEGORICAL = ["ship_mode", "market", "segment", "order_priority"]
DEEP_DISCOUNT = 0.4


def order_features(df: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per order id: date, label and features from its own lines."""
    returned = (returns.where(F.col("order_id").isNotNull() & F.col("returned").isNotNull())
                       .select("order_id").distinct().withColumn("label", F.lit(1.0)))
    orders = (df.where(F.col("order_id").isNotNull())
                .groupBy("order_id")
                .agg(F.min("order_date").alias("order_date"),
                     F.count(F.lit(1)).cast("double").alias("lines"),
                     F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"),
                     F.coalesce(F.sum("sales"), F.lit(0.0)).alias("revenue"),
                     F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit"),
                     F.coalesce(F.avg("discount"), F.lit(0.0)).alias("avg_discount"),
                     F.coalesce(F.max("discount"), F.lit(0.0)).alias("max_discount"),
                     F.coalesce(F.avg("shipping_cost"), F.lit(0.0)).alias("avg_shipping"),
                     # Returns concentrate on deeply discounted and same-day orders.
                     F.coalesce(F.avg((F.col("discount") >= DEEP_DISCOUNT).cast("double")),
                                F.lit(0.0)).alias("deep_discount_share"),
                     F.coalesce(F.max((F.col("discount") >= DEEP_DISCOUNT).cast("double")),
                                F.lit(0.0)).alias("any_deep_discount"),
                     F.coalesce(F.max((F.col("ship_mode") == "Same Day").cast("double")),
                                F.lit(0.0)).alias("same_day"),
                     *[F.coalesce(F.min(c), F.lit("unknown")).alias(c) for c in ORDER_CATEGORICAL]))
    return (orders.join(returned, "order_id", "left")
                  .withColumn("label", F.coalesce("label", F.lit(0.0)))
                  .withColumn("log_revenue", F.log1p(F.greatest(F.col("revenue"), F.lit(0.0))))
                  .withColumn("margin", F.coalesce(F.try_divide(F.col("profit"), F.col("revenue")), F.lit(0.0))))


def return_risk_scores(df: DataFrame, returns: DataFrame,
                       score_from: dt.date = dt.date(2024, 1, 1),
                       score_to: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Probability of return for orders dated in [score_from, score_to),
    from a model fitted on orders dated before ``score_from``."""
    feats = order_features(df, returns).where(F.col("order_date").isNotNull())
    train = feats.where(F.col("order_date") < F.lit(score_from))
    score = feats.where((F.col("order_date") >= F.lit(score_from)) & (F.col("order_date") < F.lit(score_to)))
    numeric = ["lines", "units", "log_revenue", "avg_discount", "max_discount", "deep_discount_share",
               "any_deep_discount", "same_day"]
    assembler = VectorAssembler(inputCols=numeric, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=3, seed=7)
    fitted = Pipeline(stages=[assembler, scaler, model]).fit(train)
    scored = fitted.transform(score)
    from pyspark.ml.functions import vector_to_array

    return scored.select("order_id", vector_to_array("probability")[1].alias("score"))
