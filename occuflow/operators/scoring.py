"""Occupancy models: the stand-in rule, MLlib classifiers and any ``predict`` object.

Scoring appends ``occupancy`` (0/1) to frame rows. Features are always taken
in the fixed order ``FEATURES`` (temperature in Celsius first), so a model
fitted here and one supplied from outside see the same vector layout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from occuflow.functions.units import standin_occupancy
from occuflow.schemas import FEATURES


FILLED = [f"filled_{f}" for f in FEATURES]


def score_standin(rows: DataFrame) -> DataFrame:
    """Append the stand-in rule's occupancy: 1 when light_level + co2 / 4 >= 400."""
    return rows.withColumn("occupancy", standin_occupancy(F.col("light_level"), F.col("co2")))


def standin_model():
    """The stand-in rule as a ``PipelineModel``, to stand wherever a fitted model can."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import SQLTransformer

    rule = "SELECT *, CASE WHEN light_level + co2 / 4 >= 400 THEN 1D ELSE 0D END AS prediction FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=rule)])


def with_prediction(rows: DataFrame, model, name: str) -> DataFrame:
    """The rows with the 0/1 prediction of any fitted Spark ML model as column ``name``."""
    return model.transform(rows).select(*rows.columns, F.col("prediction").cast("int").alias(name))


def assemble_features(rows: DataFrame, output: str = "features") -> DataFrame:
    """Add a feature vector in ``FEATURES`` order (MLlib's VectorAssembler, JVM-side)."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(FEATURES), outputCol=output, handleInvalid="keep").transform(rows)


def fit_classifier(samples: DataFrame, max_iter: int = 100):
    """Fit a scaled logistic regression on labelled samples (label column ``occupancy``).

    Returns a ``PipelineModel``; it scores batches and streams alike. Samples
    with a missing or infinite feature are left out of the fit; when rows are
    scored, the mean stands in for a missing feature.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=list(FEATURES), outputCols=FILLED),
            VectorAssembler(inputCols=FILLED, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                maxIter=max_iter,
                regParam=0.0,
            ),
        ]
    )
    finite = reduce(lambda a, b: a & b, [F.abs(F.col(f)) < float("inf") for f in FEATURES])
    return pipeline.fit(samples.where(finite).withColumn("label", F.col("occupancy").cast("double")))


def score_model(rows: DataFrame, model) -> DataFrame:
    """Append ``occupancy`` and ``probability_1`` from a fitted ``PipelineModel``."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows)
    out = scored.withColumn("occupancy", F.col("prediction").cast("int")).withColumn(
        "probability_1", vector_to_array("probability").getItem(1)
    )
    return out.drop(*FILLED, "raw_features", "features", "rawPrediction", "probability", "prediction")


def score_with_predict(rows: DataFrame, make_model: Callable[[], object]) -> DataFrame:
    """Score with any object that has ``predict(matrix) -> labels``, in Arrow batches.

    ``make_model`` is called once per task (for example to unpickle a model
    file from shared storage); each batch is scored with one ``predict`` call
    on its feature matrix in ``FEATURES`` order.
    """
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        model = make_model()
        for batch in batches:
            matrix = batch[list(FEATURES)].to_numpy(dtype="float64")
            yield pd.Series(np.asarray(model.predict(matrix)).astype("int32"))

    udf = pandas_udf(predict, "int")
    return rows.withColumn("occupancy", udf(F.struct(*[F.col(f) for f in FEATURES])))
