"""Scoring each credited lead's chance of ending as a purchase.

A logistic regression from Spark MLlib (distributed training, JVM-side
scoring) over features of the touch and its timing only: the campaign
tags, hour and weekday of the touch and of the lead, and the time from
touch to lead. Amount, closing reason and status are never features, since
they reveal the outcome.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import LOST_STATUS, PURCHASE_STATUS, ntz_micros

TAGS = ("utm_source", "utm_medium", "utm_campaign")
NUMERIC = ("lag_hours", "log_lag", "touch_hour", "touch_weekday", "lead_hour", "lead_weekday", "same_day")


def is_holdout(lead_id: str | Column = "lead_id") -> Column:
    """Rows kept out of training for evaluation: lead ids ending in 0 or 1."""
    c = F.col(lead_id) if isinstance(lead_id, str) else lead_id
    return F.substring(c, -1, 1).isin("0", "1")


def features(credited: DataFrame) -> DataFrame:
    """Credited leads with the label (1 purchase, 0 lost, NULL open) and model inputs."""
    lag_hours = (ntz_micros("created_at") - ntz_micros("visit_date")) / 3.6e9
    return credited.select(
        "lead_id",
        *[F.coalesce(F.col(t), F.lit("(none)")).alias(t) for t in TAGS],
        lag_hours.alias("lag_hours"),
        F.log1p(F.greatest(lag_hours, F.lit(0.0))).alias("log_lag"),
        F.hour("visit_date").cast("double").alias("touch_hour"),
        F.dayofweek("visit_date").cast("double").alias("touch_weekday"),
        F.hour("created_at").cast("double").alias("lead_hour"),
        F.dayofweek("created_at").cast("double").alias("lead_weekday"),
        (F.to_date("visit_date") == F.to_date("created_at")).cast("double").alias("same_day"),
        F.when(F.col("status_id") == PURCHASE_STATUS, 1.0)
        .when(F.col("status_id") == LOST_STATUS, 0.0)
        .alias("label"),
    )


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=t, outputCol=f"{t}_ix", handleInvalid="keep") for t in TAGS]
    encoder = OneHotEncoder(inputCols=[f"{t}_ix" for t in TAGS], outputCols=[f"{t}_vec" for t in TAGS], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*[f"{t}_vec" for t in TAGS], *NUMERIC], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train(credited: DataFrame) -> PipelineModel:
    """Fit on labelled rows outside the holdout."""
    rows = features(credited)
    training = rows.filter(F.col("label").isNotNull() & ~is_holdout()).persist()
    try:
        return _pipeline().fit(training)
    finally:
        training.unpersist()


def score(model: PipelineModel, credited: DataFrame) -> DataFrame:
    """One row per distinct lead_id: p_purchase, averaged over the lead's credited rows."""
    scored = model.transform(features(credited))
    p = vector_to_array("probability")[1]
    return scored.groupBy("lead_id").agg(F.avg(p).alias("p_purchase"))


def holdout_auc(model: PipelineModel, credited: DataFrame) -> float:
    """Area under the ROC curve on the labelled holdout rows."""
    rows = model.transform(features(credited).filter(F.col("label").isNotNull() & is_holdout()))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return evaluator.evaluate(rows)
