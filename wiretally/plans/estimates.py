"""Queries based on sketches, sampling and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.analytics import sketches
from wiretally.models import access, anomalies, applications, forecast, roles, segments
from wiretally.plans.inputs import Inputs
from wiretally.storage.parquet import write_table


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily client sketches and use them to estimate daily and weekly distinct clients."""
    data = Inputs(spark, data_dir)
    daily_sketches = write_table(
        sketches.build_daily_client_sketches(data.flows()), data.new_path("sketches")
    )
    return sketches.estimate_distinct_clients(daily_sketches)


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of flow volume for each application."""
    return sketches.estimate_volume_quantiles(Inputs(spark, data_dir).flows())


def approx_heavy_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter endpoints, using a threshold of 0.1% of all flows."""
    return sketches.find_heavy_hitter_endpoints(Inputs(spark, data_dir).flows())


def volume_weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a sample that keeps every large flow and gives unbiased volume estimates."""
    data = Inputs(spark, data_dir)
    return write_table(sketches.sample_by_volume(data.flows()), data.new_path("sample"))


def application_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flow key's application for the last three days, training on earlier days."""
    data = Inputs(spark, data_dir)
    return applications.backtest(
        data["flow_records"], data.new_path("classifier")
    ).predictions


def source_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's traffic and assign it to one of six behaviour clusters."""
    data = Inputs(spark, data_dir)
    return roles.cluster_sources(data.flows(), data.new_path("clusters"))


def subnet_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly volume per internal /24 for the last three days."""
    return forecast.backtest(Inputs(spark, data_dir).flows()).forecasts


def unexpected_service_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank first-time service accesses by how rare they are among similar sources."""
    data = Inputs(spark, data_dir)
    return access.unexpected_accesses(
        data.flows(), data["stored_totals"], data["service_map"]
    )


def flow_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flow against the baseline for its source and application."""
    return anomalies.score_flows(Inputs(spark, data_dir).flows())


def segmentation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign internal addresses to proposed segments and report the cross-segment traffic."""
    return segments.propose_segments(Inputs(spark, data_dir).flows())
