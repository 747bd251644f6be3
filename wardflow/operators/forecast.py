"""Alert forecasting: predict from one window's vital means whether the patient's next window
(5 minutes later) will raise an alert.

Examples pair each scored window with the same patient's next window (a join on patient and
shifted window start, not a per-patient window function). A logistic regression from Spark ML is
trained on windows before a time split and evaluated on the windows after it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow import spec

FEATURES = (*spec.VITALS, "missing_vitals", "score")


def examples(scores: DataFrame) -> DataFrame:
    """Scored windows with ``label`` = 1.0 when the next window scores at or above the threshold.

    Only windows whose next window exists are examples (the outcome is known).
    """
    nxt = scores.select(
        "patient_id",
        (F.col("window_start") - F.make_dt_interval(secs=F.lit(spec.WINDOW_SECONDS))).alias("window_start"),
        (F.col("score") >= spec.ALERT_THRESHOLD).cast("double").alias("label"),
    )
    rows = scores.join(nxt, ["patient_id", "window_start"])
    return rows.select(
        "patient_id", "window_start",
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
        *[F.col(v).isNull().cast("double").alias(f"{v}_missing") for v in spec.VITALS],
        "label",
    )


def train_and_evaluate(data: DataFrame, split: Column, reg_param: float = 0.01):
    """Fit on rows before ``split`` (by window start), predict the rest.

    Returns (fitted pipeline model, predictions of held-out rows with ``probability`` of an alert
    and ``predicted`` 0/1).
    """
    train = data.where(F.col("window_start") < split)
    test = data.where(F.col("window_start") >= split)
    imputed = [f"{c}_f" for c in spec.VITALS]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=list(spec.VITALS), outputCols=imputed, strategy="median"),
        VectorAssembler(
            inputCols=[*imputed, "missing_vitals", "score", *[f"{v}_missing" for v in spec.VITALS]],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    p_alert = vector_to_array(F.col("probability"))[1]
    predictions = scored.select(
        "patient_id", "window_start", F.col("label").cast("int").alias("label"),
        p_alert.alias("probability"), F.col("prediction").cast("int").alias("predicted"),
    )
    return model, predictions


def metrics(predictions: DataFrame) -> DataFrame:
    """One row: held-out windows, alert share, accuracy, majority-class accuracy and ROC AUC."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = predictions.withColumn("label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    return predictions.agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg(F.col("label").cast("double")).alias("alert_share"),
        F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"),
    ).select(
        "windows", "alert_share", "accuracy",
        F.greatest(F.col("alert_share"), 1 - F.col("alert_share")).alias("majority_accuracy"),
        F.lit(auc).alias("roc_auc"),
    )
