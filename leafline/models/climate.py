"""Cluster grid cells into climate zones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, lit

from leafline.schemas import VARIABLES
from leafline.storage.scratch import materialize

MEAN_COLUMNS = tuple(f"{var}_mean" for var in VARIABLES)

# Maximum k-means attempts. A run that leaves a cluster empty is retried with a new seed and more initialisation steps.
MAX_STARTS = 8


def _with_scaled_features(cells: DataFrame) -> DataFrame:
    """Add a ``point`` column with the z-scores of the three means across cells. Constant features are set to 0."""
    stats = cells.selectExpr(
        *(
            f"array(avg({m}), IF(min({m}) < max({m}), stddev_pop({m}), NULL))"
            for m in MEAN_COLUMNS
        )
    )
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(MEAN_COLUMNS, stats.first(), strict=True)
    ]
    return cells.withColumn("point", array(*z_scores))


def climate_zones(weather: DataFrame, n_zones: int = 6, seed: int = 0) -> DataFrame:
    """Cluster cells by mean precipitation and temperatures with k-means. Zones are numbered from cold to warm.

    Returns fewer than ``n_zones`` zones only if there are fewer distinct feature vectors.
    """
    means = [
        avg(var).alias(name) for var, name in zip(VARIABLES, MEAN_COLUMNS, strict=True)
    ]
    cells = materialize(weather.groupBy("lat", "lon").agg(*means).dropna())
    points = _with_scaled_features(cells)
    n_zones = len(points.select("point").distinct().take(n_zones))
    if n_zones < 2:
        return cells.withColumn("zone", lit(0))
    points = points.withColumn("features", array_to_vector("point"))
    for attempt in range(MAX_STARTS):
        kmeans = KMeans(
            k=n_zones,
            seed=seed + attempt,
            initSteps=2 + 4 * attempt,
            maxIter=100,
            tol=1e-3,
        )
        clustered = kmeans.fit(points).transform(points)
        cluster_tmax = dict(clustered.groupBy("prediction").avg("tmax_mean").collect())
        if len(cluster_tmax) == n_zones:
            zone = (
                array_position(
                    lit(sorted(cluster_tmax, key=cluster_tmax.get)), col("prediction")
                )
                - 1
            )
            return clustered.select(*cells.columns, zone.cast("int").alias("zone"))
    raise ArithmeticError(f"k-means found no division into {n_zones} zones")
