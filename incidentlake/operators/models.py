"""The chance that an incident ends with a charge, learned with Spark ML.

Each staged incident with at least one outcome is a labelled example: label 1
when any of its outcome types is a charge, 0 otherwise. Incidents still without
an outcome are unresolved and are scored, not trained on. The features are the
crime type, the district and the calendar month, one-hot encoded; a logistic
regression learns the log-odds of a charge. Examples are split into training
and held-out sets by a hash of the crime id, so the split is repeatable and
never depends on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.functions.stats import keyed_sample

FEATURES = ("crime_type", "district", "calendar_month")
HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 11


# Outcome types that only follow a charge: the charge itself and the results of a court case.
CHARGE_OUTCOMES = (
    "suspect charged",
    "suspect charged as part of another case",
    "awaiting court outcome",
    "court result unavailable",
    "court case unable to proceed",
    "defendant found not guilty",
    "defendant sent to crown court",
    "offender sent to prison",
    "offender given suspended prison sentence",
    "offender given community sentence",
    "offender given conditional discharge",
    "offender given absolute discharge",
    "offender fined",
    "offender ordered to pay compensation",
    "offender deprived of property",
    "offender otherwise dealt with",
)


def is_charge(outcome_type) -> F.Column:
    """Outcome types that mean a suspect was charged, whatever their case and outer blanks."""
    return F.lower(F.trim(outcome_type)).isin(*CHARGE_OUTCOMES)


def incident_examples(places: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per staged incident: features, resolved flag and label.

    An incident's features come from its smallest staged row, so repeated or
    re-delivered lines do not weigh it more than once.
    """
    first = places.groupBy("crime_id").agg(
        F.min(F.struct("crime_type", "reported_by", "month")).alias("f")
    )
    labels = outcomes.groupBy("crime_id").agg(F.max(is_charge("outcome_type").cast("int")).alias("label"))
    return first.join(labels, "crime_id", "left").select(
        "crime_id",
        F.coalesce(F.col("f.crime_type"), F.lit("unknown")).alias("crime_type"),
        F.coalesce(F.col("f.reported_by"), F.lit("unknown")).alias("district"),
        F.coalesce(F.substring(F.col("f.month"), 6, 2), F.lit("unknown")).alias("calendar_month"),
        F.col("label").isNotNull().alias("resolved"),
        F.coalesce(F.col("label"), F.lit(0)).cast("double").alias("label"),
        keyed_sample("crime_id", HOLDOUT_FRACTION, SPLIT_SEED).alias("held_out"),
    )


def charge_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in FEATURES], outputCols=[f"{c}_vec" for c in FEATURES],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in FEATURES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_charge_model(examples: DataFrame, model_dir: str | None = None) -> PipelineModel:
    """Fit on the resolved, not held-out incidents.

    With ``model_dir`` the fitted model is saved there and loaded back. The
    loaded model carries no training summary, and with it no reference to the
    session that a task would have to serialize: once a session has used an
    ``Observation``, such a reference makes later jobs on the model fail.
    """
    train = examples.where(F.col("resolved") & ~F.col("held_out"))
    model = charge_pipeline().fit(train)
    if model_dir is None:
        return model
    model.write().overwrite().save(model_dir)
    return PipelineModel.load(model_dir)


def held_out_auc(model: PipelineModel, examples: DataFrame) -> float:
    """Area under the ROC curve on the resolved, held-out incidents."""
    test = model.transform(examples.where(F.col("resolved") & F.col("held_out")))
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(test)


def has_training_data(examples: DataFrame) -> bool:
    """Whether any resolved incident is available to learn from."""
    return examples.where(F.col("resolved") & ~F.col("held_out")).limit(1).count() > 0


def charge_likelihood(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Predicted and observed charge rates per (crime type, district, calendar month).

    Columns: crime_type, district, calendar_month, incidents, resolved,
    charged, observed_rate (charged / resolved), predicted_probability. Without
    a model (no resolved incident to learn from) the prediction is NULL.
    """
    if model is None:
        scored = examples.withColumn("p", F.lit(None).cast("double"))
    else:
        scored = model.transform(examples).withColumn("p", vector_to_array("probability")[1])
    return scored.groupBy(*FEATURES).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if("resolved").alias("resolved"),
        F.sum(F.when(F.col("resolved"), F.col("label")).otherwise(0.0)).cast("long").alias("charged"),
        (F.sum(F.when(F.col("resolved"), F.col("label"))) / F.count_if("resolved")).alias("observed_rate"),
        F.avg("p").alias("predicted_probability"),
    )
