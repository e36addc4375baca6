"""Cluster recipients into peer groups by plan count and average plan value."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop, struct

from cadinho.operators.skew import deduplicate_rows
from cadinho.session import checkpoint, stage
from cadinho.transfers import RECIPIENT_COLUMN

FEATURES = ("log_plans", "log_value")

# Fit centroids on features binned to 0.01 standard deviations, so training size does not scale with recipient count.
_GRID_DIGITS = 2
_SEED = 7


def recipient_segments(plans: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each recipient's features and its `segment`, assigned by k-means on the standardised features."""
    recipients = stage(
        deduplicate_rows(
            plans.filter(f"{RECIPIENT_COLUMN} IS NOT NULL"),
            RECIPIENT_COLUMN,
            "valor_total",
        )
        .groupBy(col(RECIPIENT_COLUMN).alias("tax_id"))
        .agg(
            expr("log1p(count(*)) AS log_plans"),
            expr(
                "coalesce(log1p(avg(double(valor_total)) FILTER (WHERE valor_total > 0)), 0) AS log_value"
            ),
        )
    )
    scaled_features = _standardise_features(recipients)
    grid = checkpoint(
        recipients.groupBy(
            array(
                *(F.round(feature, _GRID_DIGITS) for feature in scaled_features)
            ).alias("cell")
        )
        .count()
        .select(array_to_vector("cell").alias("features"), "count")
    )
    if len(grid.take(2)) < 2:
        return recipients.withColumn("segment", lit(0))
    model = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        seed=_SEED,
        tol=0.01,
        solver="row",
    ).fit(grid)
    return model.transform(
        recipients.withColumn("features", array_to_vector(array(*scaled_features)))
    ).drop("features")


def _standardise_features(recipients: DataFrame) -> list[Column]:
    """Scale the features to zero mean and unit variance. Constant features become 0."""
    stats = recipients.select(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
    ]
