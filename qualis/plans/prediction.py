"""Learning from past survey quarters which responses show high adoption."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis import schema as S
from qualis.functions.columns import numeric_columns, present_value
from qualis.plans.survey import shared_clean_survey

FIRST_SCORED_QUARTER = "2026-Q1"
# These state the outcome itself, or identify a company or a moment rather than describe them.
NOT_PREDICTORS = (S.STAGE_COLUMN, S.TARGET_COLUMN, "ai_adoption_rate", "company_id", "quarter")
HASHED_FEATURES = 1 << 12


def _predictors(clean: DataFrame) -> DataFrame:
    """The copied columns, the label and the predictors: damped numbers, and categories as text.

    A missing number counts as 0 and is told apart by a category of its own.
    """
    numbers = numeric_columns(clean, exclude=NOT_PREDICTORS)
    values = {c: present_value(c, clean.schema[c].dataType) for c in numbers}
    damped = [F.coalesce(F.signum(v) * F.log1p(F.abs(v)), F.lit(0.0)).alias(f"x_{c}") for c, v in values.items()]
    gaps = [F.when(v.isNull(), "missing").otherwise("present").alias(f"c_{c}") for c, v in values.items()]
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"c_{c}")
             for c in (*S.CATEGORICAL_COLUMNS, "has_ai_strategy") if c not in NOT_PREDICTORS]
    return clean.select("company_id", "quarter", "received_at", S.TARGET_COLUMN,
                        F.col(S.TARGET_COLUMN).cast("double").alias("label"), *damped, *gaps, *texts)


def predict_high_adoption(spark: SparkSession, data_dir: str, first_scored: str = FIRST_SCORED_QUARTER) -> DataFrame:
    """Each clean response from ``first_scored`` on with the estimated chance that it shows high adoption.

    Learns from all clean responses of earlier quarters by logistic regression.
    Hashed categories need no list of known values, so new ones are no special
    case. Without earlier responses every chance is even.
    """
    rows = _predictors(shared_clean_survey(spark, data_dir))
    past, scored = rows.where(F.col("quarter") < first_scored), rows.where(F.col("quarter") >= first_scored)
    kept = ["company_id", "quarter", "received_at", S.TARGET_COLUMN]
    if past.isEmpty():
        return scored.select(*kept, F.lit(0.5).alias("probability"))
    inputs = [c for c in rows.columns if c.startswith(("x_", "c_"))]
    model = Pipeline(stages=[FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=HASHED_FEATURES),
                             LogisticRegression(regParam=0.001, maxIter=50)]).fit(past)
    return model.transform(scored).select(*kept, vector_to_array("probability")[1].alias("probability"))
