"""Learning jobs: review rating prediction and store-product demand forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.latest import latest_per_key
from ledgerline.sources.raw import SYNC_COL

# Share of labelled reviews held out for scoring, chosen by a hash of the
# review id so the split is stable across runs and partitionings.
HOLDOUT_BUCKETS = 5
HASH_FEATURES = 1 << 16
REG_PARAMS = (0.01, 0.3, 10.0)
MAX_ITER = 30


def holdout_flag(key: F.Column, buckets: int = HOLDOUT_BUCKETS) -> F.Column:
    return (F.abs(F.xxhash64(key)) % buckets) == 0


def review_rating_model(reviews: DataFrame) -> DataFrame:
    """Train on most labelled reviews, score the held-out ones.

    Text is tokenised into Unicode words, hashed into term frequencies and
    weighted by IDF; a multinomial logistic regression predicts the star
    rating. Returns one row per held-out review with the true rating, the
    predicted rating and the model's probability for it.
    """
    labelled = reviews.where(F.col("rating").isNotNull() & F.col("review_text").isNotNull()) \
        .select("review_id", "product_id", "review_text", F.col("rating").cast("double").alias("label"),
                holdout_flag(F.coalesce("review_id", "review_text")).alias("__held"))
    featurize = Pipeline(stages=[
        RegexTokenizer(inputCol="review_text", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
    ])
    train_text = labelled.where(~F.col("__held"))
    features = featurize.fit(train_text)
    # The search fits the classifier several times over the same vectors:
    # compute them once and keep them (spilling to disk if needed).
    train = features.transform(train_text).select("features", "label").persist(
        StorageLevel.MEMORY_AND_DISK)
    test = features.transform(labelled.where(F.col("__held")))
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            maxIter=MAX_ITER, elasticNetParam=0.0)
    # Regularisation is chosen on a validation split of the training reviews:
    # when the text says little about the rating, the strongest setting wins
    # and the model falls back towards the class prior instead of fitting noise.
    grid = ParamGridBuilder().addGrid(lr.regParam, list(REG_PARAMS)).build()
    search = TrainValidationSplit(
        estimator=lr, estimatorParamMaps=grid, trainRatio=0.8, seed=7,
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"))
    model = search.fit(train).bestModel
    scored = model.transform(test)
    train.unpersist()
    probs = vector_to_array("probability")
    return scored.select(
        "review_id", "product_id", F.col("label").cast("bigint").alias("rating"),
        F.col("prediction").cast("bigint").alias("predicted_rating"),
        F.element_at(probs, F.col("prediction").cast("int") + 1).alias("confidence"))


# ---- demand forecast -------------------------------------------------------------

# Weight of the newest month; each month before it weighs half of the next.
SMOOTHING = 0.5


def monthly_units(orders_all: DataFrame, items: DataFrame) -> DataFrame:
    """Units per (store, product, month) from current order lines of all dates."""
    o = latest_per_key(orders_all.select("order_id", "store_id", "order_date", SYNC_COL), "order_id")
    i = latest_per_key(items.select("order_item_id", "order_id", "product_id", "quantity", SYNC_COL),
                       "order_item_id")
    lines = i.join(o, "order_id", "inner").where(F.col("order_date").isNotNull())
    return (lines.groupBy("store_id", "product_id",
                          F.trunc("order_date", "month").alias("month"))
                 .agg(F.sum("quantity").alias("units")))


def months_apart(first: dt.date, last: dt.date) -> int:
    return (last.year - first.year) * 12 + last.month - first.month


def forecast_units(monthly: DataFrame, first: dt.date | None, horizon: dt.date | None,
                   alpha: float = SMOOTHING) -> DataFrame:
    """Exponentially weighted average of all months from ``first`` until before ``horizon``.

    The month k months before the horizon weighs ``alpha * (1 - alpha)**(k - 1)``;
    a month without sales counts as zero units, so the weights are normalised
    over the whole history, not over the months present.
    """
    months = months_apart(first, horizon) if first and horizon else 0
    norm = 1 - (1 - alpha) ** max(months, 1)
    k = F.months_between(F.lit(horizon).cast("date"), "month").cast("int")
    weight = F.lit(alpha / norm) * F.pow(F.lit(1 - alpha), k - 1)
    return monthly.groupBy("store_id", "product_id").agg(
        F.sum(F.when(k >= 1, F.col("units") * weight)).alias("forecast_units"),
        F.count_if(k >= 1).cast("int").alias("months_with_sales"))


def demand_forecast(monthly: DataFrame, inventory: DataFrame,
                    horizon: dt.date | None = None) -> DataFrame:
    """Next month's units of every store and product pair ever sold or stocked.

    ``monthly`` holds the units of ``monthly_units``, best as a stored table.
    ``horizon`` defaults to the month after the latest order month. A pair that
    is stocked but never sold is forecast at zero; one that is sold but not
    stocked has no current stock. The suggested reorder level covers the
    forecast month's units.
    """
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    if horizon is None and last is not None:
        horizon = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    sold = forecast_units(monthly, first, horizon)
    stocked = latest_per_key(inventory, "inventory_id").groupBy("store_id", "product_id").agg(
        F.sum("stock").alias("current_stock"), F.max("reorder_level").alias("reorder_level"))
    # Grouping the union instead of joining also pairs up NULL ids.
    pairs = sold.unionByName(stocked, allowMissingColumns=True).groupBy("store_id", "product_id").agg(
        F.coalesce(F.max("forecast_units"), F.lit(0.0)).alias("forecast_units"),
        F.coalesce(F.max("months_with_sales"), F.lit(0)).alias("months_with_sales"),
        F.max("current_stock").alias("current_stock"),
        F.max("reorder_level").alias("reorder_level"))
    return pairs.select(
        "store_id", "product_id", F.lit(horizon).cast("date").alias("forecast_month"),
        "forecast_units", "months_with_sales", "current_stock", "reorder_level",
        F.greatest(F.ceil("forecast_units").cast("bigint"), F.lit(0).cast("bigint"))
         .alias("suggested_reorder_level"))
