"""Statistical models over order lines: regression, classification, clustering, churn and forecasts.

Fitting uses Spark aggregates (closed-form least squares) or Spark MLlib
estimators, which train from distributed passes over the data; scoring is a
narrow projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import month_index
from ordermart.functions.numeric import sum_scaled, unscale
from ordermart.session import cut_lineage


def discount_margin_regression(silver: DataFrame) -> DataFrame:
    """Least-squares line of margin on discount per sub-category, with R squared.

    Computed in one aggregate from the centred sums; slope and intercept are
    null when discount takes fewer than two distinct values, and R squared is
    null when the margin does not vary.
    """
    rows = silver.filter(F.col("discount").isNotNull() & F.col("profit_margin_pct").isNotNull())
    x, y = F.col("discount"), F.col("profit_margin_pct")
    stats = rows.groupBy("sub_category").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_distinct(x).alias("_dx"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.covar_pop(x, y).alias("_cxy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    slope = F.when(F.col("_dx") >= 2, F.col("_cxy") / F.col("_vx"))
    stats = stats.withColumn("slope", slope).withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
    # Residual share of the variance: 1 - cov^2 / (var_x var_y).
    r2 = F.when(F.col("slope").isNotNull() & (F.col("_vy") > 0), F.lit(1.0) - (F.col("_vy") - F.col("slope") * F.col("_cxy")) / F.col("_vy"))
    return stats.select("sub_category", "n", "slope", "intercept", r2.alias("r2"))


# Features known before profit is booked.
LOSS_NUMERIC = ["discount", "quantity", "sales", "days_to_ship"]
LOSS_CATEGORICAL = ["category", "sub_category", "segment", "region", "ship_mode"]


def loss_feature_pipeline(classifier) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in LOSS_CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in LOSS_CATEGORICAL], outputCols=[f"{c}_vec" for c in LOSS_CATEGORICAL], handleInvalid="keep")
    imputer = Imputer(inputCols=LOSS_NUMERIC, outputCols=[f"{c}_imp" for c in LOSS_NUMERIC], strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_imp" for c in LOSS_NUMERIC] + [f"{c}_vec" for c in LOSS_CATEGORICAL], outputCol="features")
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, classifier])


def loss_training_rows(silver: DataFrame) -> DataFrame:
    """Lines usable for the loss model, with numeric features as doubles and the label."""
    rows = silver.filter(F.col("profit").isNotNull() & F.col("order_year").isNotNull())
    return rows.select(
        "row_id", "order_year", *LOSS_CATEGORICAL,
        *[F.col(c).cast("double").alias(c) for c in LOSS_NUMERIC],
        F.col("is_loss_making").cast("double").alias("label"),
    )


def fit_loss_classifier(rows: DataFrame, latest_year: int) -> PipelineModel:
    """Train a logistic model on lines ordered before ``latest_year``.

    One-hot categories plus standardised numeric features; L-BFGS runs as
    tree-aggregated passes over the cached training rows.
    """
    logistic = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100)
    return loss_feature_pipeline(logistic).fit(rows.filter(F.col("order_year") < latest_year))


def score_loss(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Probability of loss per line; one row per row_id."""
    scored = model.transform(rows).select("row_id", "order_year", "label", vector_to_array("probability")[1].alias("p_loss"))
    return scored.dropDuplicates(["row_id"])


def held_out_auc(scored: DataFrame, latest_year: int) -> float:
    """Area under the ROC curve of ``p_loss`` on the lines of ``latest_year``."""
    held = scored.filter(F.col("order_year") == latest_year)
    return BinaryClassificationEvaluator(rawPredictionCol="p_loss", labelCol="label", metricName="areaUnderROC").evaluate(held)


def customer_features(silver: DataFrame, as_of) -> DataFrame:
    """Recency, frequency, spend and mean discount per customer from lines up to ``as_of``."""
    as_of = as_of if isinstance(as_of, Column) else F.lit(as_of)
    lines = silver.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & (F.col("order_date") <= as_of))
    return lines.groupBy("customer_id").agg(
        F.datediff(as_of, F.max("order_date")).cast("double").alias("recency_days"),
        F.count_distinct("order_id").cast("double").alias("frequency"),
        F.coalesce(unscale(sum_scaled(F.col("sales"), 2), 2), F.lit(0.0)).alias("monetary"),
        F.coalesce(F.avg("discount"), F.lit(0.0)).alias("avg_discount"),
        F.datediff(as_of, F.min("order_date")).cast("double").alias("tenure_days"),
    )


CLUSTER_FEATURES = ["recency_days", "frequency", "monetary", "avg_discount"]


def customer_behaviour_clusters(silver: DataFrame, k: int = 4, seed: int = 5) -> DataFrame:
    """K-means clusters of customers on standardised recency, frequency, spend and discount use."""
    as_of = silver.agg(F.max("order_date")).scalar()
    # One row per customer; cut the lineage so the k-means passes reread it instead of re-cleaning lines.
    feats = cut_lineage(customer_features(silver, as_of))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select("customer_id", F.col("cluster").cast("long"), *CLUSTER_FEATURES)


CHURN_HORIZON_DAYS = 180
ACTIVE_DAYS = 365
CHURN_FEATURES = ["recency_days", "frequency", "monetary", "avg_discount", "tenure_days"]


def customer_churn_model(silver: DataFrame, horizon_days: int = CHURN_HORIZON_DAYS, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Chance that each active customer places no order in the next ``horizon_days`` days.

    A customer is active with an order in the last ``active_days`` days, both
    where the model learns and where it scores.

    Training looks back: features from lines up to ``as_of - horizon`` and
    the label "no order in the following horizon" for customers active by
    then.  The fitted logistic model then scores features as of the latest
    date.
    """
    as_of = silver.agg(F.max("order_date")).scalar()
    cutoff = F.date_sub(as_of, horizon_days)
    active = F.col("recency_days") <= active_days
    past = customer_features(silver, cutoff).filter(active)
    later = (
        silver.filter(F.col("customer_id").isNotNull() & (F.col("order_date") > cutoff))
        .select("customer_id").distinct().withColumn("_returned", F.lit(1.0))
    )
    train = cut_lineage(past.join(later, "customer_id", "left").withColumn("label", F.when(F.col("_returned").isNull(), 1.0).otherwise(0.0)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50),
    ])
    model = pipeline.fit(train)
    now = customer_features(silver, as_of).filter(active)
    return model.transform(now).select(
        "customer_id", "recency_days", "frequency", "monetary",
        vector_to_array("probability")[1].alias("p_no_order_180d"),
    )


FORECAST_MONTHS = 3


def monthly_revenue_forecast(silver: DataFrame, horizon: int = FORECAST_MONTHS, season_years: int = 1) -> DataFrame:
    """Next ``horizon`` months of revenue per region and category.

    The forecast starts after the latest month in the data, the same for every
    series.  Each series (dense up to that month, empty months zero) gets a
    least-squares trend fitted with Spark's regression aggregates, and the
    forecast adds the mean residual of the same calendar month (seasonal
    index) over its history.
    """
    dated = silver.filter(F.col("order_date").isNotNull()).select("region", "category", month_index(F.col("order_date")).alias("m"), "sales")
    keys = ["region", "category"]
    monthly = dated.groupBy(*keys, "m").agg(sum_scaled(F.col("sales"), 2).alias("_rev"))
    latest = dated.agg(F.max("m")).scalar()
    spans = monthly.groupBy(*keys).agg(F.min("m").alias("lo")).withColumn("hi", latest)
    calendar = spans.select(*keys, "hi", F.explode(F.sequence("lo", "hi")).alias("m")).alias("cal")
    sums = monthly.alias("sums")
    cond = [F.col(f"cal.{k}").eqNullSafe(F.col(f"sums.{k}")) for k in keys] + [F.col("cal.m") == F.col("sums.m")]
    series = calendar.join(sums, cond, "left").select(
        *[F.col(f"cal.{k}").alias(k) for k in keys], F.col("cal.m").alias("m"), F.col("cal.hi").alias("hi"),
        (F.coalesce(F.col("sums._rev"), F.lit(0)) / 100.0).alias("y"),
    )
    by_series = Window.partitionBy(*keys)
    t = F.col("m").cast("double")
    series = series.withColumn("_slope", F.coalesce(F.regr_slope("y", t).over(by_series), F.lit(0.0)))
    series = series.withColumn("_icpt", F.coalesce(F.regr_intercept("y", t).over(by_series), F.avg("y").over(by_series)))
    series = series.withColumn("_resid", F.col("y") - (F.col("_icpt") + F.col("_slope") * t))
    season = series.groupBy(*keys, (F.col("m") % 12).alias("moy")).agg(F.avg("_resid").alias("_season"))
    fits = series.groupBy(*keys).agg(F.first("_slope").alias("_slope"), F.first("_icpt").alias("_icpt"), F.max("hi").alias("hi"))
    ahead = fits.select(*keys, "_slope", "_icpt", F.explode(F.sequence(F.col("hi") + 1, F.col("hi") + horizon)).alias("m")).alias("ahead")
    seasonal = season.alias("season")
    cond = [F.col(f"ahead.{k}").eqNullSafe(F.col(f"season.{k}")) for k in keys] + [(F.col("ahead.m") % 12) == F.col("season.moy")]
    out = ahead.join(seasonal, cond, "left").select(
        *[F.col(f"ahead.{k}").alias(k) for k in keys], F.col("ahead.m").alias("m"), F.col("ahead._slope").alias("_slope"),
        F.col("ahead._icpt").alias("_icpt"), F.col("season._season").alias("_season"),
    )
    forecast = F.col("_icpt") + F.col("_slope") * F.col("m").cast("double") + F.coalesce(F.col("_season"), F.lit(0.0))
    label = F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"))
    return out.select(*keys, label.alias("order_year_month"), (F.round(F.greatest(forecast, F.lit(0.0)) * 100) / 100.0).alias("forecast_revenue"))


# DuckDB statement over ``orders_cleaned``: least-squares fit per sub-category.
DISCOUNT_MARGIN_REGRESSION_SQL = """
SELECT sub_category, n, slope, intercept,
  CASE WHEN slope IS NOT NULL AND vy > 0 THEN 1 - (vy - slope * cxy) / vy END AS r2
FROM (
  SELECT sub_category, n, cxy, vy, CASE WHEN dx >= 2 THEN cxy / vx END AS slope,
    my - (CASE WHEN dx >= 2 THEN cxy / vx END) * mx AS intercept
  FROM (SELECT sub_category, count(*) AS n, count(DISTINCT discount) AS dx, var_pop(discount) AS vx,
          var_pop(profit_margin_pct) AS vy, covar_pop(discount, profit_margin_pct) AS cxy,
          avg(discount) AS mx, avg(profit_margin_pct) AS my
        FROM orders_cleaned WHERE discount IS NOT NULL AND profit_margin_pct IS NOT NULL GROUP BY sub_category)
)
"""
