"""Room climate profiles and sensor anomaly scores over validated frame rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occuflow.plans.frames import accepted_frame_rows
from occuflow.session import materialize

CLIMATE = ("temperature", "humidity", "co2", "light_level")
# Spread of a normal distribution per unit of median absolute deviation.
MAD_TO_SIGMA = 1.4826
# Accuracy of the per-room median and MAD estimates (rank error 1/accuracy).
MEDIAN_ACCURACY = 10_000


def hourly_climate(rows: DataFrame) -> DataFrame:
    """Hourly means of temperature, humidity, CO2 and light per room."""
    return rows.groupBy("site_id", "room_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        *[F.avg(c).alias(f"avg_{c}") for c in CLIMATE]
    )


def room_climate_clusters(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Group room-hours into ``k`` climate profiles with k-means on standardised hourly means."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # Scaling, clustering and the result each read the hours, which are far fewer than the messages behind them.
    hours = materialize(hourly_climate(accepted_frame_rows(spark, tables_dir)), "hourly_climate")
    features = [f"avg_{c}" for c in CLIMATE]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="skip"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(hours)
    return model.transform(hours).select(
        "site_id", "room_id", "hour", *features, F.col("cluster").cast("int").alias("cluster")
    )


def sensor_anomaly_scores(spark: SparkSession, tables_dir: str, threshold: float = 4.0) -> DataFrame:
    """Robust z-scores of every room-minute reading against that room's own behaviour.

    Each room's normal behaviour is the median and the median absolute
    deviation of each measure over its validated rows, both estimated with
    mergeable quantile sketches, so a room's statistics are combined from
    partial sketches in every task. A reading is anomalous when any measure
    lies more than ``threshold`` robust standard deviations from its room's median.
    """
    # Medians, deviations and scores each read the rows, so the log behind them is decoded once.
    rows = materialize(accepted_frame_rows(spark, tables_dir), "accepted_rows")
    medians = rows.groupBy("site_id", "room_id").agg(
        *[F.percentile_approx(c, 0.5, MEDIAN_ACCURACY).alias(f"med_{c}") for c in CLIMATE]
    )
    dev = rows.join(medians, ["site_id", "room_id"])
    mads = dev.groupBy("site_id", "room_id").agg(
        *[
            F.percentile_approx(F.abs(F.col(c) - F.col(f"med_{c}")), 0.5, MEDIAN_ACCURACY).alias(f"mad_{c}")
            for c in CLIMATE
        ]
    )
    scored = dev.join(mads, ["site_id", "room_id"])
    z = {
        c: F.try_divide(F.col(c) - F.col(f"med_{c}"), F.col(f"mad_{c}") * F.lit(MAD_TO_SIGMA))
        for c in CLIMATE
    }
    score = F.greatest(*[F.coalesce(F.abs(z[c]), F.lit(0.0)) for c in CLIMATE])
    return scored.select(
        "site_id",
        "room_id",
        "timestamp",
        *[z[c].alias(f"z_{c}") for c in CLIMATE],
        score.alias("anomaly_score"),
        (score > F.lit(threshold)).alias("is_anomaly"),
    )
