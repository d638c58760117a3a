"""Tests for the models, using synthetic data with known patterns and held-out dataset splits."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import desc

from tests.support import (
    collect_multiset,
    make_flows_df,
    make_df,
    collect_dict,
    record,
    make_records_df,
    run_sql,
    settings,
)
from wiretally.models import access, anomalies, applications, forecast, roles
from wiretally.plans import estimates
from wiretally.plans.inputs import Inputs
from wiretally.plans.statements import load_statement
from wiretally.schemas import FLOW_KEY, SERVICES_SCHEMA

MINUTES_PER_DAY = 24 * 60
PRIVATE_IP_PATTERN = r"(?:10|172\.(?:1[6-9]|2\d|3[01])|192\.168)\."


def load_reference_flows(folder):
    flows = run_sql(folder, load_statement("clean_flow_records")).to_pandas()
    return flows.assign(
        recent=flows.start_ts >= flows.start_ts.max().floor("D") - timedelta(days=2)
    )


def log_scale(values):
    return np.log1p(np.maximum(values, 0).astype(float))


def test_classifier_uses_volume_features_without_label_leakage(spark, tmp_path):
    small = {"sent": 50, "received": 50}
    large = {"sent": 10**8, "received": 50}
    rows = [record(app="WEB", **small)] * 40 + [record(app="BACKUP", **large)] * 20
    rows += [record(app="UNCLASSIFIED", **large)] * 99
    recent = {"app": "UNCLASSIFIED", "minute": 3 * MINUTES_PER_DAY}
    rows += [
        record("10.1.0.1", **small, **recent),
        record("10.1.0.2", **large, **recent),
    ]
    rows += [
        record("10.1.0.3", port=9, **large, **recent),
        record("10.1.0.4", port=9, **recent),
    ]
    rows += [record("10.1.0.5", app="NEW", minute=MINUTES_PER_DAY, **small)] * 99

    result = applications.backtest(
        make_records_df(spark, rows), str(tmp_path / "model")
    )
    predicted = collect_dict(result.predictions, "src", "predicted_application")
    assert [predicted[src] for src in sorted(predicted)] == [
        "WEB",
        "BACKUP",
        "BACKUP",
        "WEB",
        "WEB",
    ]
    assert (result.labelled_keys, result.accuracy) == (1, 0)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
def test_classifier_matches_or_beats_port_baseline(spark, datasets, dataset):
    flows = load_reference_flows(datasets[dataset])
    training = flows[~flows.recent & (flows.application != "UNCLASSIFIED")]
    mode_by_port = training.groupby("dport").application.agg(
        lambda labels: labels.mode()[0]
    )
    result = estimates.application_classifier(spark, datasets[dataset]).toPandas()

    counts = flows[flows.recent].groupby(FLOW_KEY).size()
    assert result.set_index(FLOW_KEY).flows.to_dict() == counts.to_dict()
    labelled = result[result.application != "UNCLASSIFIED"]
    baseline = labelled.dport.map(mode_by_port).fillna(training.application.mode()[0])
    true_labels = labelled.application
    assert (labelled.predicted_application == true_labels).sum() >= (
        baseline == true_labels
    ).sum()


def test_clusters_are_compact_deterministic_and_persisted(spark, datasets, tmp_path):
    flows = Inputs(spark, datasets["sf0.01"]).flows()
    result = roles.cluster_sources(flows, str(tmp_path / "model"))
    sources = result.toPandas().set_index("src").sort_index()
    expected_features = (
        load_reference_flows(datasets["sf0.01"])
        .groupby("src")
        .agg(
            {
                "src": "size",
                "dst": "nunique",
                "dport": "nunique",
                "src_to_dst": "sum",
                "dst_to_src": "sum",
            }
        )
    )
    assert (sources[roles.FEATURES].to_numpy() == expected_features.to_numpy()).all()

    log_features = log_scale(sources[roles.FEATURES])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(sources.cluster_id).mean()
    distances = pd.DataFrame(
        {
            cluster_id: ((points - centroid) ** 2).sum(axis=1)
            for cluster_id, centroid in centroids.iterrows()
        }
    )
    inertia = (
        (points.to_numpy() - centroids.loc[sources.cluster_id].to_numpy()) ** 2
    ).sum()
    assert set(centroids.index) <= set(range(6))
    assert (distances.idxmin(axis=1) == sources.cluster_id).mean() >= 0.95
    assert inertia <= 0.45 * (points**2).to_numpy().sum()

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_multiset(
            roles.cluster_sources(flows, str(tmp_path / "again"))
        ) == collect_multiset(result)
    saved_model = PipelineModel.load(str(tmp_path / "model"))
    assert collect_multiset(
        roles.assign(result.drop("cluster_id"), saved_model)
    ) == collect_multiset(result)


def test_sources_with_identical_features_form_one_cluster(spark, tmp_path):
    flows = make_flows_df(spark, [record(f"10.1.0.{host}") for host in range(3)])
    assert collect_multiset(
        roles.cluster_sources(flows, str(tmp_path / "model")), "cluster_id"
    ) == {(0,): 3}


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
def test_forecast_beats_subnet_mean_baseline(spark, datasets, dataset):
    flows = load_reference_flows(datasets[dataset])
    flows["cidr"] = flows.src.str.replace(r"\d+$", "0/24", regex=True)
    flows["hour_start"] = flows.start_ts.dt.floor("h")
    volumes = (
        flows.groupby(["cidr", "hour_start"]).total_volume.sum().unstack(fill_value=0)
    )
    volumes = volumes.loc[
        flows.cidr[~flows.recent & flows.src.str.match(PRIVATE_IP_PATTERN)].unique()
    ]
    held_out = volumes.columns.isin(flows.hour_start[flows.recent])
    means = log_scale(volumes.loc[:, ~held_out]).mean(axis=1)

    backtest = forecast.backtest(Inputs(spark, datasets[dataset]).flows())
    result = backtest.forecasts.toPandas()
    actual = result.set_index(["cidr", "hour_start"]).actual_volume
    assert actual.to_dict() == volumes.loc[:, held_out].stack().to_dict()
    assert (
        np.isfinite(result.forecast_volume).all()
        and (result.forecast_volume >= 0).all()
    )
    msle = (
        (log_scale(result.forecast_volume) - log_scale(result.actual_volume)) ** 2
    ).mean()
    baseline_msle = (
        (result.cidr.map(means) - log_scale(result.actual_volume)) ** 2
    ).mean()
    assert msle < baseline_msle
    assert (backtest.error, backtest.constant_error) == pytest.approx(
        (msle, baseline_msle)
    )


def test_forecast_ignores_held_out_volumes(spark):
    def collect_forecasts(held_out_volume):
        rows = [record(minute=day * MINUTES_PER_DAY, sent=100) for day in range(3)]
        rows.append(record(minute=7 * MINUTES_PER_DAY, sent=held_out_volume))
        return collect_multiset(
            forecast.backtest(make_flows_df(spark, rows)).forecasts.drop(
                "actual_volume"
            )
        )

    assert collect_forecasts(1) == collect_forecasts(10**9)


def test_cross_team_service_access_ranks_most_unexpected(spark):
    services = make_df(
        spark, [("10.9.0.1", port, f"s{port}") for port in range(10)], SERVICES_SCHEMA
    )
    team_accesses = {
        (f"10.0.0.{host}", port)
        for host in range(20)
        for port in range(10)
        if port % 2 == host % 2
    }
    totals = [
        (src, "10.9.0.1", port) for src, port in team_accesses - {("10.0.0.0", 2)}
    ]
    recent_accesses = [
        ("10.0.0.0", 2),
        ("10.0.0.2", 1),
        ("10.0.0.4", 2),
        ("10.0.0.99", 1),
    ]
    flows = make_flows_df(
        spark, [record(src, "10.9.0.1", port=port) for src, port in recent_accesses]
    )
    unexpected_df = access.unexpected_accesses(
        flows, make_df(spark, totals, "src string, dst string, dport int"), services
    )
    assert collect_dict(unexpected_df, "src", "surprise_rank") == {
        "10.0.0.2": 1,
        "10.0.0.99": 2,
        "10.0.0.0": 3,
    }


def test_held_out_accesses_score_higher_than_negative_samples(spark, datasets):
    sql = (
        "SELECT DISTINCT src, app_name FROM stored_totals "
        "JOIN service_map ON dst = dest_address AND dport = dest_port ORDER BY ALL"
    )
    known = [
        tuple(row.values()) for row in run_sql(datasets["sf0.01"], sql).to_pylist()
    ]
    rng = random.Random(1)
    held_out = rng.sample(known, len(known) // 10)
    negatives = {(rng.choice(known)[0], service) for _, service in held_out} - set(
        known
    )
    schema = "src string, app_name string"
    history = make_df(spark, sorted(set(known) - set(held_out)), schema)
    scored = access.with_likelihood(
        make_df(spark, [*held_out, *negatives], schema), history
    ).collect()

    likelihood = {(row.src, row.app_name): row.likelihood for row in scored}
    correctly_ranked = [
        likelihood[pos] > likelihood[neg] for pos in held_out for neg in negatives
    ]
    assert np.mean(correctly_ranked) > 0.8


def test_each_anomaly_type_increases_its_component_score(spark):
    rng = random.Random(1)

    def make_record(src, **overrides):
        volumes = {
            "sent": rng.randrange(800, 1200),
            "received": rng.randrange(8000, 12000),
        }
        return record(
            src,
            **{
                "minute": rng.randrange(9) * MINUTES_PER_DAY + 600,
                **volumes,
                **overrides,
            },
        )

    rows = [make_record(f"10.1.0.{host}") for host in range(1, 5) for _ in range(40)]
    rows += [
        make_record("10.1.0.9", sent=10**9, port=8443, minute=60) for _ in range(40)
    ]
    outliers = [
        make_record("10.1.0.1", sent=10**9),
        make_record("10.1.0.2", port=8443),
        make_record("10.1.0.3", minute=60),
    ]
    scored = anomalies.score_flows(
        make_flows_df(spark, [*rows, *outliers, record(app="ONCE", sent=-5)])
    )
    ranked = scored.orderBy(desc("anomaly_score")).collect()

    assert len(ranked) == len(rows) + len(outliers) + 1
    assert all(
        math.isfinite(row.anomaly_score) and row.anomaly_score >= 0 for row in ranked
    )
    score_columns = ["volume_score", "port_score", "time_score"]
    assert {row.src: max(score_columns, key=row.__getitem__) for row in ranked[:3]} == {
        "10.1.0.1": "volume_score",
        "10.1.0.2": "port_score",
        "10.1.0.3": "time_score",
    }


def test_segments_have_high_modularity_and_cover_all_private_traffic(spark, datasets):
    flows = load_reference_flows(datasets["sf0.01"])
    flows = flows[
        flows.src.str.match(PRIVATE_IP_PATTERN)
        & flows.dst.str.match(PRIVATE_IP_PATTERN)
        & (flows.src != flows.dst)
    ]
    result = {
        row.address: row
        for row in estimates.segmentation_communities(
            spark, datasets["sf0.01"]
        ).collect()
    }

    expected_metrics = defaultdict(Counter)
    segment_degrees = Counter()
    for flow in flows.itertuples():
        edge_type = (
            "internal"
            if result[flow.src].segment == result[flow.dst].segment
            else "crossing"
        )
        for address in (flow.src, flow.dst):
            expected_metrics[address].update(
                {f"{edge_type}_flows": 1, f"{edge_type}_volume": flow.total_volume}
            )
            segment_degrees[result[address].segment] += 1
    sizes = Counter(row.segment for row in result.values())
    assert result.keys() == expected_metrics.keys()
    for address, row in result.items():
        assert row.segment_size == sizes[row.segment]
        assert all(
            row[name] == value for name, value in expected_metrics[address].items()
        )

    internal_fraction = (
        sum(row.internal_flows for row in result.values()) / segment_degrees.total()
    )
    null_model_fraction = sum(
        (degree / segment_degrees.total()) ** 2 for degree in segment_degrees.values()
    )
    assert internal_fraction > 0.6
    assert internal_fraction - null_model_fraction > 0.5
