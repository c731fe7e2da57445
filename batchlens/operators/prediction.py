"""Predict from what is known once an aircraft has left whether it will arrive late."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATE_MINUTES = 15
# The chance of a late arrival bends with the departure delay at these minutes.
BENDS = [0, 10, 20, 30, 60]
LONGEST_DELAY = 180
# Probabilities stay this far from 0 and 1.
MARGIN = 1e-6


def is_late(minutes: int = LATE_MINUTES):
    return F.col("arrdelay") >= minutes


def late_arrival_pipeline() -> Pipeline:
    """Logistic regression on the departure delay, taxi-out and scheduled times, distance and carrier.

    All features are made inside the pipeline, so a stored model needs nothing but flight rows. Missing
    values count as 0, with a feature that says so for the departure delay.
    """
    delay = f"least(greatest(coalesce(depdelay, 0), -30), {LONGEST_DELAY})"
    numbers = {"delay": delay, **{f"delay_{b}": f"greatest({delay} - {b}, 0)" for b in BENDS},
               "no_delay": "if(depdelay is null, 1, 0)", "taxi_out": "coalesce(touttime, 0)",
               "scheduled": "coalesce(setime, 0)", "miles": "coalesce(dist, 0)", "hour": "coalesce(sdeptime, 0) / 100"}
    made = ", ".join(f"double({sql}) AS f_{name}" for name, sql in numbers.items())
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {made} FROM __THIS__"),
        StringIndexer(inputCol="carrier", outputCol="f_carrier", handleInvalid="keep"),
        OneHotEncoder(inputCol="f_carrier", outputCol="f_carriers"),
        VectorAssembler(inputCols=[f"f_{name}" for name in numbers] + ["f_carriers"], outputCol="features"),
        LogisticRegression(labelCol="label", regParam=1e-5, maxIter=100)])


def learn_late_arrivals(flights: DataFrame) -> PipelineModel:
    """A model of late arrivals from flights that arrived."""
    return late_arrival_pipeline().fit(flights.filter("arrdelay is not null").withColumn("label", is_late().cast("double")))


def late_arrival_chance(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Flights with ``probability``, the chance that they arrive 15 or more minutes late."""
    chance = vector_to_array("probability")[1]
    return model.transform(flights).select(
        *flights.columns, F.least(F.greatest(chance, F.lit(MARGIN)), F.lit(1 - MARGIN)).alias("probability"))
