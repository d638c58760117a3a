"""Cluster sources by behaviour to distinguish workstations, servers, gateways and scanners."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, isnotnull, lit

from wiretally.functions.columns import log_scale, sum_if, sum_columns
from wiretally.operators.frames import group_by_each
from wiretally.storage.scratch import ScratchTable

FEATURES = ["flows", "destinations", "ports", "sent_volume", "received_volume"]

_MIN_TASKS = 8
_SOURCES_PER_TASK = 250_000


def source_profiles(flows: DataFrame) -> DataFrame:
    """Compute the `FEATURES` for each source address."""
    is_dst_group = isnotnull("dst")
    return (
        group_by_each(flows, ["src"], "dst", "dport")
        .agg(count("*").alias("flows"), *sum_columns("src_to_dst", "dst_to_src"))
        .groupBy("src")
        .agg(
            sum_if(is_dst_group, "flows").alias("flows"),
            count("dst").alias("destinations"),
            count("dport").alias("ports"),
            sum_if(is_dst_group, "src_to_dst").alias("sent_volume"),
            sum_if(is_dst_group, "dst_to_src").alias("received_volume"),
        )
    )


def cluster_sources(
    flows: DataFrame, model_path: str, clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Fit k-means to the standardised, log-scaled profiles, and save the scaler and centroids.

    If all profiles are identical, no model is fitted or saved and every source gets cluster 0.
    """
    has_variance = F.min(_log_features()) != F.max(_log_features())
    profiles = ScratchTable(
        source_profiles(flows), sources=count("*"), varied=has_variance
    )
    if not profiles.metrics["varied"]:
        return profiles.rows.withColumn("cluster_id", lit(0))
    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    num_partitions = max(_MIN_TASKS, profiles.metrics["sources"] // _SOURCES_PER_TASK)
    training = profiles.rows.repartition(num_partitions, "src").sortWithinPartitions(
        "src"
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    kmeans = KMeans(
        predictionCol="cluster_id", k=clusters, seed=seed, maxIter=100, tol=0.01
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(_with_log_features(training))
    model.save(model_path)
    return assign(profiles.rows, model)


def assign(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the `cluster_id` of the nearest centroid, using a fitted or loaded `model`."""
    return model.transform(_with_log_features(profiles)).select(
        "src", *FEATURES, "cluster_id"
    )


def _log_features() -> Column:
    return array(*map(log_scale, FEATURES))


def _with_log_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("logs", array_to_vector(_log_features()))
