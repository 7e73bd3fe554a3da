"""Close propensity of open deals, learned from closed and open stored deals.

A logistic regression (Spark ML, trained in parallel across partitions) scores how likely a
deal is to be closed given what is known while it is open: its age at the reporting date,
month and weekday of creation, the price of its service, the source of its lead and the
tenure of its employee when it was created. The model is fitted on a keyed 80% of deals and
measured on the other 20% (area under the ROC curve), then every open deal is scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmhouse import config
from crmhouse.functions.draws import draw_hash
from crmhouse.session import new_scratch_path

NUMERIC = ["age_days", "price", "tenure_days"]
CATEGORICAL = ["created_month", "created_weekday", "source_id"]
SCORE_STEPS = 100_000


def deal_features(
    deal: DataFrame, lead: DataFrame, service_type: DataFrame, price: DataFrame, employee: DataFrame, as_of: dt.date
) -> DataFrame:
    """One row per stored deal: label (1 closed, 0 open) and the features known while open."""
    priced = service_type.select(F.col("id").alias("type_id"), "price_id").join(
        price.select(F.col("id").alias("price_id"), F.col("price").cast("double").alias("price")), "price_id"
    )
    created = F.col("_created")
    # Only what the features need, as short as it gets, since two joins move every deal.
    short = deal.select(
        "deal_id", "lead_id", "type_id", "employee_id",
        (F.col("status_id") == config.DEAL_CLOSED).alias("_closed"), F.col("date_create").cast("date").alias("_created"),
    )
    return (
        short.join(lead.select("lead_id", "source_id"), "lead_id", "left")
        .join(priced, "type_id", "left")
        .join(employee.select(F.col("id").alias("employee_id"), F.col("date_start").alias("_staff_start")), "employee_id", "left")
        .select(
            "deal_id",
            F.col("_closed").cast("double").alias("label"),
            F.datediff(F.lit(as_of), created).cast("double").alias("age_days"),
            F.coalesce(F.col("price"), F.lit(0.0)).alias("price"),
            F.datediff(created, F.col("_staff_start").cast("date")).cast("double").alias("tenure_days"),
            F.month(created).alias("created_month"),
            F.dayofweek(created).alias("created_weekday"),
            F.coalesce(F.col("source_id"), F.lit(0)).cast("int").alias("source_id"),
        )
        .na.fill(0.0, ["tenure_days"])
    )


def propensity_pipeline() -> Pipeline:
    encoder = OneHotEncoder(inputCols=CATEGORICAL, outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    numeric = VectorAssembler(inputCols=NUMERIC, outputCol="numeric_raw")
    scaler = StandardScaler(inputCol="numeric_raw", outputCol="numeric", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["numeric", *encoder.getOutputCols()], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[encoder, numeric, scaler, features, model])


def split(features: DataFrame, seed: int, holdout_share: int = 5) -> tuple[DataFrame, DataFrame]:
    """A keyed split: every ``holdout_share``-th deal (by hash) is held out, on any partitioning."""
    bucket = F.pmod(draw_hash(seed, "propensity.split", F.col("deal_id")), F.lit(holdout_share))
    return features.where(bucket != 0), features.where(bucket == 0)


def without_summary(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """The model saved and read back, which drops its training summary.

    The summary refers to the session, so Spark would send the whole session along to every task.
    """
    path = new_scratch_path(spark, "propensity_model")
    model.save(path)
    return PipelineModel.load(path)


def area_under_roc(scored: DataFrame) -> float:
    """How often a closed deal scores above an open one, equal scores counting half.

    Deals are counted per score, in steps of 1/``SCORE_STEPS``, so only those counts are moved and
    sorted, however many deals there are. NaN without deals of both kinds.
    """
    step = F.floor(vector_to_array("probability")[1] * SCORE_STEPS)
    counts = scored.groupBy(step.alias("_step")).agg(F.sum("label").alias("closed"), F.sum(1 - F.col("label")).alias("open"))
    below = F.sum("open").over(Window.orderBy("_step")) - F.col("open") / 2
    won = counts.select("closed", "open", (F.col("closed") * below).alias("won"))
    total = won.agg(F.sum("won").alias("won"), (F.sum("closed") * F.sum("open")).alias("pairs")).first()
    return total["won"] / total["pairs"] if total["pairs"] else float("nan")


def fit(features: DataFrame, seed: int) -> tuple[PipelineModel, float]:
    """Fit on the training share and return the model with its held-out ROC AUC."""
    train, test = split(features, seed)
    model = without_summary(propensity_pipeline().fit(train), features.sparkSession)
    return model, area_under_roc(model.transform(test))


def score_open_deals(model: PipelineModel, features: DataFrame) -> DataFrame:
    """deal_id and close_score (probability of being closed) for every open deal."""
    open_deals = features.where(F.col("label") == 0.0)
    return model.transform(open_deals).select(
        "deal_id", vector_to_array("probability")[1].alias("close_score")
    )
