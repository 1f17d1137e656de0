"""Risk scores meet their quality bounds on held-out later rows, and the
forecast reproduces a seasonal series it was fitted on."""

from datetime import date

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoplake.operators.forecast import fit_series
from shoplake.plans import ml_jobs
from shoplake.plans.context import Run


def _check(scored, labels, key, prob, min_auc):
    j = scored.join(labels, key)
    auc = BinaryClassificationEvaluator(rawPredictionCol=prob, labelCol="label").evaluate(j)
    mean_p, rate = j.agg(F.avg(prob), F.avg("label")).first()
    assert auc >= min_auc, auc
    assert abs(mean_p - rate) <= 0.3 * rate, (mean_p, rate)
    assert j.filter((F.col(prob) < 0) | (F.col(prob) > 1)).count() == 0


def test_payment_failure_risk_bounds(spark, sf_dir):
    scored = ml_jobs.payment_failure_risk(spark, sf_dir)
    labels = ml_jobs.payment_features(Run(spark, sf_dir)).select("payment_id", "label")
    _check(scored, labels, "payment_id", "failure_probability", 0.62)


def test_training_tasks_hold_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    tasks = []

    class Learner:
        def fit(self, known):
            tasks.extend(known.groupBy(F.spark_partition_id()).count().collect())
            raise StopIteration

    monkeypatch.setattr(ml_jobs, "TRAINING_ROWS", 1000)
    with pytest.raises(StopIteration):
        ml_jobs._fit_and_score(spark, str(tmp_path), "made_up", Learner(), spark.range(20_000).coalesce(1),
                               F.col("id") >= 0, F.col("id") < 0, "id", "chance")
    assert sum(t["count"] for t in tasks) == 20_000 and max(t["count"] for t in tasks) < 1500


def test_return_risk_bounds(spark, sf_dir):
    run = Run(spark, sf_dir)
    scored = ml_jobs.return_risk(spark, sf_dir)
    labels = ml_jobs.sale_features(run, run.extract("product_returns")).select("order_item_id", "label")
    _check(scored, labels, "order_item_id", "return_probability", 0.60)


def test_forecast_recovers_trend_and_season():
    months = pd.date_range("2023-01-01", periods=36, freq="MS")
    sales = [100 + 2 * i + (30 if m.month == 12 else 0) for i, m in enumerate(months)]
    out = fit_series(pd.DataFrame({"series": "x", "month_start": months.date, "sales": sales}), 3)
    ahead = out[out.is_forecast].reset_index(drop=True)
    assert list(ahead.month_start) == [date(2026, 1, 1), date(2026, 2, 1), date(2026, 3, 1)]
    assert abs(ahead.forecast[0] - (100 + 2 * 36)) < 1e-6


def test_sales_forecast_covers_every_series(spark, sf_dir):
    out = ml_jobs.sales_forecast(spark, sf_dir, horizon=6)
    per = {r.series: r.n for r in out.filter("is_forecast").groupBy("series").agg(F.count("*").alias("n")).collect()}
    assert "(total)" in per and set(per.values()) == {6}
