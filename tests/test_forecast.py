"""Alert forecasting is evaluated on windows held out by time."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardflow.plans import queries


def test_forecast_beats_majority_class_on_held_out_windows(spark):
    preds = queries.alert_forecast(spark, data_dir("sf0.01")).cache()
    n = preds.count()
    positives = preds.where("label = 1").count()
    assert n > 100 and 0 < positives < n
    accuracy = preds.where("label = predicted").count() / n
    assert accuracy >= 1 - positives / n
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        preds.withColumn("label", F.col("label").cast("double"))
    )
    assert auc > 0.8
    assert preds.where("window_start < timestamp'2025-06-07 00:00:00'").count() == 0


def test_training_job_saves_a_reloadable_model(spark):
    from pyspark.ml import PipelineModel

    from wardflow import session
    from wardflow.plans import jobs
    out = session.new_run_dir(spark, "forecast-job")
    m = jobs.train_alert_forecast(spark, data_dir("sf0.01"), out).first()
    assert m.windows > 100 and m.accuracy >= m.majority_accuracy and m.roc_auc > 0.8
    model = PipelineModel.load(f"{out}/model")
    assert len(model.stages) == 3
