"""Lightweight layers for maps that cannot load every point: tiles, a sample and clusters."""

import math
from itertools import count

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.geo import has_valid_coordinates, mercator_tile
from treeline.functions.values import is_remarkable
from treeline.operators.combine import null_safe_join
from treeline.operators.ranking import top_k_per_group
from treeline.sources.datasets import load_landed, load_register
from treeline.sources.scratch import materialize, create_scratch_dir
from treeline.sources.tables import save_table

MAX_MAP_LATITUDE = 85

# Centroid shifts below this threshold are treated as floating-point error.
_EPSILON_DEGREES = 1e-12


def count_points_per_tile(
    trees: DataFrame, min_zoom: int = 10, max_zoom: int = 18
) -> DataFrame:
    """Count total and remarkable points per Web Mercator tile at each zoom level in the range.

    Rows are counted once at `max_zoom`, and those counts are rolled up to the lower levels.
    """
    is_in_bounds = (
        has_valid_coordinates()
        & (F.col("lon") < 180)
        & (F.abs("lat") <= MAX_MAP_LATITUDE)
    )
    x, y = mercator_tile(F.col("lon"), F.col("lat"), max_zoom)
    max_zoom_counts = (
        trees.filter(is_in_bounds)
        .groupBy(x.alias("x"), y.alias("y"))
        .agg(
            F.count("*").alias("points"),
            F.count_if(is_remarkable()).alias("remarkable_points"),
        )
    )
    zoom_diff = max_zoom - F.col("zoom")
    return (
        max_zoom_counts.withColumn(
            "zoom", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom)))
        )
        .groupBy(
            "zoom",
            F.call_function("shiftright", F.col("x"), zoom_diff).alias("tile_x"),
            F.call_function("shiftright", F.col("y"), zoom_diff).alias("tile_y"),
        )
        .agg(
            F.sum("points").alias("points"),
            F.sum("remarkable_points").alias("remarkable_points"),
        )
    )


def sample_by_district(
    records: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` geolocated records per district, each with a sampling `weight`.

    Selects the records with the lowest hash of ID and seed, so the sample is independent of
    row order and partitioning.
    """
    geolocated_df = records.filter(has_valid_coordinates())
    hashed_df = geolocated_df.withColumn("lot", F.xxhash64(F.lit(seed), "record_id"))
    sampled_df = top_k_per_group(
        hashed_df, ["arrondissement"], ["lot", "record_id"], sample_size
    )
    weight = F.greatest(F.count("*") / sample_size, F.lit(1.0))
    weights = geolocated_df.groupBy("arrondissement").agg(weight.alias("weight"))
    return null_safe_join(sampled_df, weights, ["arrondissement"]).select(
        "record_id", "arrondissement", "espece", "lat", "lon", "weight"
    )


def cluster_points(
    records: DataFrame, k: int = 50, tolerance: float = 0.008, seed: int = 0
) -> DataFrame:
    """Assign each geolocated record to the nearest of up to `k` k-means centroids.

    Longitudes are scaled by the cosine of the mean latitude. The model is refitted with more
    iterations until one more would reduce the sum of squared distances by a fraction of at
    most `tolerance`.
    """
    geolocated_df = records.filter(has_valid_coordinates())
    lon_scale = math.cos(
        math.radians(geolocated_df.agg(F.avg("lat")).first()[0] or 0.0)
    )
    projected_df = geolocated_df.select(
        "record_id", (F.col("lon") * lon_scale).alias("x"), F.col("lat").alias("y")
    )
    points = materialize(projected_df.groupBy("x", "y").count())
    if points.limit(2).count() < 2:
        # There is nothing to cluster, and Spark's k-means fails with a single centroid.
        centroid_cols = F.col("lon").alias("centre_lon"), F.col("lat").alias(
            "centre_lat"
        )
        return geolocated_df.select(
            "record_id", F.lit(0).alias("cluster_id"), *centroid_cols
        )
    model = _fit_kmeans_until_converged(_with_features(points), k, tolerance, seed)
    centroid_cols = (_centroid_coordinate(model, 0) / lon_scale).alias(
        "centre_lon"
    ), _centroid_coordinate(model, 1).alias("centre_lat")
    return model.transform(_with_features(projected_df)).select(
        "record_id", "cluster_id", *centroid_cols
    )


def heatmap_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write counts of landed points per web map tile for zoom levels 10 to 18."""
    tiles = count_points_per_tile(load_landed(spark, data_dir))
    return save_table(
        tiles, f"{create_scratch_dir(spark, 'map')}/tiles", partition_by=["zoom"]
    )


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 200 geolocated trees per district."""
    return sample_by_district(load_register(spark, data_dir))


def map_point_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group geolocated trees into up to 50 compact clusters for an overview map."""
    return cluster_points(load_register(spark, data_dir))


def _with_features(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector(F.array("x", "y")))


def _fit_kmeans_until_converged(
    points: DataFrame, k: int, tolerance: float, seed: int
) -> KMeansModel:
    kmeans = KMeans(k=k, seed=seed, initSteps=5, tol=0, weightCol="count")
    kmeans.setPredictionCol("cluster_id")
    for attempt in count():
        model = kmeans.setMaxIter(12 * 4**attempt).fit(points)
        if (
            _compute_next_step_gain(model, points)
            <= tolerance * model.summary.trainingCost
        ):
            return model


def _centroid_coordinate(model: KMeansModel, axis: int) -> Column:
    return F.lit([float(centroid[axis]) for centroid in model.clusterCenters()])[
        F.col("cluster_id")
    ]


def _compute_next_step_gain(model: KMeansModel, points: DataFrame) -> float:
    """Return the reduction in k-means cost from moving each centroid to its cluster's mean."""
    weight = F.col("count")
    shift_x = F.sum(weight * (F.col("x") - _centroid_coordinate(model, 0))) / F.sum(
        weight
    )
    shift_y = F.sum(weight * (F.col("y") - _centroid_coordinate(model, 1))) / F.sum(
        weight
    )
    shift = F.hypot(shift_x, shift_y)
    gain = F.when(shift > _EPSILON_DEGREES, F.sum(weight) * shift**2).otherwise(0.0)
    cluster_gains = (
        model.transform(points).groupBy("cluster_id").agg(gain.alias("gain"))
    )
    return cluster_gains.agg(F.sum("gain")).first()[0]
