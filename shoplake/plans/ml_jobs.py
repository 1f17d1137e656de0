"""Model-based jobs: payment-failure and return risk scores, sales forecasts.

Risk scores are Spark ML pipelines (categorical encoding, assembled features,
logistic regression) trained on earlier outcomes and applied to later rows;
the fitted pipeline is saved in the lake for reuse. Features are limited to
what is known when the payment or sale happens.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import ts_lit
from shoplake.operators import history
from shoplake.operators.forecast import seasonal_forecast
from shoplake.operators.views import calendar_join
from shoplake.plans.context import Run
from shoplake.sources.lake import Lake

TRAINING_ROWS = 100_000  # about as many rows are learned from in one task


def _classifier(categorical: list[str], numeric: list[str], label: str,
                reg: float = 0.001) -> Pipeline:
    index = StringIndexer(inputCols=categorical, outputCols=[c + "_i" for c in categorical],
                          handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[c + "_i" for c in categorical],
                           outputCols=[c + "_v" for c in categorical], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[c + "_v" for c in categorical] + numeric,
                               outputCol="features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=20, tol=1e-5, regParam=reg)
    return Pipeline(stages=[index, onehot, assemble, model])


def _fit_and_score(spark: SparkSession, data_dir: str, name: str, pipeline: Pipeline,
                   features: DataFrame, train: Column, score: Column, key: str, out: str) -> DataFrame:
    """Fit on the feature rows that ``train`` selects, save the fitted pipeline
    as a new version, and score the rows that ``score`` selects with the saved copy.

    Fitting passes over its rows several times (category indexing, then each
    optimiser iteration), so the features are written to the lake once. The
    optimiser keeps each task's rows in memory, where they take far more room than
    in files, so tasks are cut by rows and not by file size.
    """
    lake = Lake.for_source(spark, data_dir)
    features = lake.overwrite(features, "features", name)
    known = features.filter(train)
    rows = known.count()
    if not rows:
        # nothing to learn from yet: no model, and no scores
        return spark.createDataFrame([], f"{key} bigint, {out} double")
    model = pipeline.fit(known.repartition(-(-rows // TRAINING_ROWS), key))
    earlier = [number for number, _ in lake._folders("models", name, committed=False)]
    path = f"{lake.path('models', name)}/v={(earlier[-1] + 1) if earlier else 1:06d}"
    model.write().save(path)
    scored = PipelineModel.load(path).transform(features.filter(score))
    return scored.select(key, vector_to_array("probability")[1].alias(out))


def _category(name: str) -> Column:
    """A categorical feature; what is missing or blank is a category of its own."""
    return F.when(F.trim(name) != "", F.col(name)).otherwise("?").alias(name)


def payment_features(run: Run) -> DataFrame:
    """Payments with what was known when they were made, and the failure label.

    A payment counts as first captured, its order and customer as they stood at
    payment time; later corrections change no feature.
    """
    paid = (run.clean("payments").filter(F.col("payment_status").isin("Success", "Failed"))
            .select("payment_id", "payment_ts", (F.col("payment_status") == "Failed").cast("double").alias("label")))
    made = history.first_states(run.extract("payments"), "payment_id",
                                ["order_id", "payment_method", "provider", "currency", "amount"])
    rows = history.known_at(paid.join(made, "payment_id"), "payment_ts",
                            run.extract("shop_orders").withColumnRenamed("country", "order_country"),
                            "order_id", ["customer_id", "channel", "order_country"])
    rows = history.known_at(rows, "payment_ts", run.extract("customers"), "customer_id", ["segment"])
    return rows.select(
        "payment_id", "payment_ts", "label",
        *[_category(c) for c in ("payment_method", "provider", "currency", "channel", "order_country", "segment")],
        F.hour("payment_ts").cast("string").alias("hour"),
        F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"))


def payment_failure_risk(spark: SparkSession, data_dir: str,
                         split: datetime = datetime(2026, 10, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Failure probability of each payment from ``split`` on, learned from earlier ones."""
    feats = payment_features(Run(spark, data_dir))
    cut = ts_lit(split)
    pipeline = _classifier(["payment_method", "provider", "currency", "channel", "order_country",
                            "segment", "hour"], ["log_amount"], "label")
    return _fit_and_score(spark, data_dir, "payment_failure_risk", pipeline, feats,
                          F.col("payment_ts") < cut, F.col("payment_ts") >= cut, "payment_id",
                          "failure_probability")


def sale_features(run: Run, returns: DataFrame) -> DataFrame:
    """Sold lines with what was known when they were sold, and the returned label.

    The line and its order count as first captured, the product and the customer
    as they stood at the time of sale; later corrections change no feature.
    """
    returned = (returns.filter(F.col("order_item_id").isNotNull()).select("order_item_id")
                .distinct().withColumn("label", F.lit(1.0)))
    sold = run.fact_sales.select("order_item_id", "order_id", "order_ts").join(returned, "order_item_id", "left")
    lines = history.first_states(run.extract("order_items"), "order_item_id",
                                 ["product_id", "quantity", "unit_price", "discount_amount"])
    orders = history.first_states(run.extract("shop_orders"), "order_id", ["customer_id", "channel"])
    rows = sold.join(lines, "order_item_id").join(orders, "order_id")
    rows = history.known_at(rows, "order_ts", run.extract("inventory"), "product_id", ["category", "brand"])
    rows = history.known_at(rows, "order_ts", run.extract("customers"), "customer_id", ["country", "segment"])
    gross = (F.col("unit_price") * F.col("quantity")).cast("double")
    return rows.select(
        "order_item_id", "order_ts", F.coalesce("label", F.lit(0.0)).alias("label"),
        *[_category(c) for c in ("category", "brand", "channel", "country", "segment")],
        F.log1p(F.greatest(F.col("unit_price").cast("double"), F.lit(0.0))).alias("log_price"),
        F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity"),
        F.coalesce(F.try_divide(F.col("discount_amount").cast("double"), gross), F.lit(0.0)).alias("discount_share"))


def return_risk(spark: SparkSession, data_dir: str,
                train_before: datetime = datetime(2026, 8, 1, tzinfo=timezone.utc),
                score_from: datetime = datetime(2026, 9, 1, tzinfo=timezone.utc),
                score_until: datetime = datetime(2026, 12, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Return probability of each line sold in the scoring period."""
    run = Run(spark, data_dir)
    feats = sale_features(run, run.extract("product_returns"))
    ts = F.col("order_ts")
    pipeline = _classifier(["category", "channel", "country", "segment"],
                           ["log_price", "quantity", "discount_share"], "label", reg=0.01)
    return _fit_and_score(spark, data_dir, "return_risk", pipeline, feats, ts < ts_lit(train_before),
                          (ts >= ts_lit(score_from)) & (ts < ts_lit(score_until)),
                          "order_item_id", "return_probability")


def sales_forecast(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    """Monthly sales per category and in total, with a seasonal forecast
    ``horizon`` months past the last observed month."""
    run = Run(spark, data_dir)
    star = run.star
    per_day = star.fact_sales.groupBy("date_key", "product_id").agg(F.sum("sales_amount").alias("s"))
    cats = star.dim_product.select("product_id", F.coalesce("category", F.lit("(none)")).alias("series"))
    by_cat = (calendar_join(per_day.join(cats, "product_id", "left")
                            .withColumn("series", F.coalesce("series", F.lit("(unknown product)"))),
                            star.dim_date)
              .groupBy("series", "year", "month").agg(F.sum("s").alias("sales")))
    total = by_cat.groupBy("year", "month").agg(F.sum("sales").alias("sales")).withColumn(
        "series", F.lit("(total)"))
    monthly = by_cat.unionByName(total).select(
        "series", F.make_date("year", "month", F.lit(1)).alias("month_start"),
        F.col("sales").cast("double").alias("sales"))
    return seasonal_forecast(monthly, horizon)
