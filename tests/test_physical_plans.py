"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tests.support import make_flows_df, make_df, record, make_records_df, settings
from wiretally.analytics.sketches import build_daily_client_sketches
from wiretally.functions import ipv4
from wiretally.jobs.tables import TOTALS, upsert_totals, restore
from wiretally.models.access import with_likelihood
from wiretally.models.anomalies import score_flows
from wiretally.operators import graph
from wiretally.operators.communities import louvain
from wiretally.operators.flows import merge_totals, with_run_id, aggregate_flow_totals
from wiretally.operators.hosts import HostIndex, host_ranges
from wiretally.operators.report import enrich_totals, with_names
from wiretally.plans.inputs import Inputs
from wiretally.schemas import SERVICES_SCHEMA, VOLUMES
from wiretally.sources.listing import filter_records_by_captures
from wiretally.sources.streams import stream_records
from wiretally.storage import scratch
from wiretally.streaming.alerts import NEW_FLOW_ALERTS, filter_unknown_keys
from wiretally.streaming.sink import start_updates

# Simulate lookup tables too large to broadcast, with skew thresholds scaled down to kilobytes.
NO_BROADCAST_SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_physical_plan


def test_report_scans_and_shuffles_flows_once(spark, datasets, plan_of):
    inputs = Inputs(spark, datasets["sf0.001"])
    plan = plan_of(
        enrich_totals(
            aggregate_flow_totals(inputs.flows()), inputs.hosts(), inputs["service_map"]
        )
    )
    assert plan.count("FileScan parquet [file_name") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan
    assert not re.search("Python|NestedLoop|Cartesian|SortAggregate|Window", plan)


def test_non_broadcast_batch_join_does_not_shuffle_bucketed_tables(
    spark, store, plan_of
):
    batch = aggregate_flow_totals(
        make_flows_df(spark, [record(port=port) for port in range(300)])
    )
    restore(store, totals=batch.filter("dport < 100"))
    with settings(spark, NO_BROADCAST_SKEW_CONF), store.transaction() as transaction:
        for port_range in ("100 and 149", "150 and 199"):
            transaction.append(
                NEW_FLOW_ALERTS, batch.filter(f"dport between {port_range}")
            )
        new_keys_df = filter_unknown_keys(transaction, batch)
        merged_df = merge_totals(transaction.read_by_key(TOTALS), with_run_id(batch, 2))
        assert (len(new_keys_df.collect()), len(merged_df.collect())) == (100, 300)
        assert [plan_of(df).count("Exchange") for df in (new_keys_df, merged_df)] == [
            1,
            1,
        ]
        upsert_totals(transaction, batch)
    assert (
        len(store.read(TOTALS).inputFiles())
        == store.snapshot().parts["totals"][0].buckets
    )


def test_client_sketches_partially_aggregate_before_single_shuffle(spark, plan_of):
    plan = plan_of(build_daily_client_sketches(make_flows_df(spark, [record()])))
    assert plan.count("Exchange") == 1
    assert "partial_theta_sketch_agg" in plan.partition("Exchange")[2]


def test_import_pushes_down_file_name_filter(spark, datasets, plan_of):
    records = Inputs(spark, datasets["sf0.001"])["flow_records"]
    new_files_df = make_df(spark, [record()[:1]], "file_name string")
    assert re.search(
        r"PushedFilters: .*EqualTo\(file_name",
        plan_of(filter_records_by_captures(new_files_df, records), "formatted"),
    )


def test_enrichment_uses_skew_join_for_hot_address_without_broadcast(spark, plan_of):
    entries = [
        ("10.0.0.0/16", "campus"),
        ("10.0.0.0/24", "core"),
        ("10.0.0.53", "resolver"),
    ]
    hosts = HostIndex.of(
        host_ranges(make_df(spark, entries, "address string, hostname string"))
    )
    random_address = ipv4.to_dotted_quad(xxhash64("id"))
    flows = spark.range(30_000, numPartitions=8).select(
        random_address.alias("src"),
        when(col("id") % 2 == 0, "10.0.0.53").otherwise(random_address).alias("dst"),
        lit(53).alias("dport"),
    )
    with settings(spark, NO_BROADCAST_SKEW_CONF):
        enriched_df = with_names(
            flows, hosts, make_df(spark, [("10.0.0.53", 53, "dns")], SERVICES_SCHEMA)
        )
        assert (
            sum(row.dst_hostname == "resolver" for row in enriched_df.collect())
            == 15_000
        )
    assert plan_of(enriched_df).count("skew=true") == 4


@pytest.fixture
def split_keys(spark, plan_of, monkeypatch):
    """Return a function that runs a job and collects its skew join keys, including scratch writes."""
    plans, original_write = [], scratch.write_table

    def capture_plan(df):
        df.toArrow()
        plans.append(plan_of(df))

    def get_skew_join_keys(job):
        monkeypatch.setattr(
            scratch,
            "write_table",
            lambda df, path: capture_plan(df) or original_write(df, path),
        )
        with settings(spark, NO_BROADCAST_SKEW_CONF):
            capture_plan(job())
        keys = re.findall(r"Join\(skew=true\) \[(.*?)\]", "".join(plans))
        return {re.sub(r"#\w+", "", key) for key in keys}

    return get_skew_join_keys


def make_skewed_df(spark, *column_names):
    """Build a DataFrame with each column 0 in about 2/3 of rows and nearly unique otherwise."""
    hash_exprs = {
        name: pmod(xxhash64("id", lit(name)), lit(3 << 28)) - 2**29
        for name in column_names
    }
    df = spark.range(20_000, numPartitions=8)
    return df.select(
        *(greatest(expr, lit(0)).alias(name) for name, expr in hash_exprs.items())
    )


def test_anomaly_scoring_uses_skew_joins_for_hot_sources_applications_and_ports(
    spark, split_keys
):
    random_value = xxhash64(monotonically_increasing_id())
    filler_columns = dict.fromkeys(["dst", "minute", *VOLUMES], random_value) | {
        "file_name": lit("")
    }
    flows = make_skewed_df(spark, "src", "application", "dport").withColumns(
        filler_columns
    )
    expected_keys = {
        "src, application, dport",
        "application",
        "application, dport",
        "src, application",
    }
    assert split_keys(lambda: score_flows(flows)) == expected_keys


def test_access_likelihood_uses_skew_joins_for_hot_services_and_large_groups(
    spark, split_keys
):
    random_address = ipv4.to_dotted_quad(xxhash64(monotonically_increasing_id()))
    accesses = make_skewed_df(spark, "app_name").withColumn("src", random_address)
    skew_join_keys = split_keys(
        lambda: with_likelihood(accesses, accesses, groupings=2)
    )
    assert skew_join_keys >= {"app_name", "group", "group, app_name"}


def test_graph_algorithms_use_skew_joins_for_hubs_and_large_communities(
    spark, split_keys, monkeypatch
):
    monkeypatch.setattr(graph, "_BROADCAST_LABELS", 0)
    edges = make_skewed_df(spark, "src", "dst").filter("src != dst")
    assert "src" in split_keys(lambda: graph.connected_components(edges))
    skew_join_keys = split_keys(
        lambda: louvain(edges.withColumn("weight", lit(1)), tolerance=2)
    )
    assert skew_join_keys >= {"dst", "node", "target", "community"}


def test_louvain_avoids_broadcast_joins(spark, plan_of, monkeypatch):
    plans, original_write = [], scratch.write_table

    def capture_plan_and_write(df, path):
        df.toArrow()
        plans.append(plan_of(df))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "write_table", capture_plan_and_write)
    edges = make_df(
        spark, [(1, 2, 1), (3, 4, 1)], "src bigint, dst bigint, weight bigint"
    )
    assert louvain(edges).select("community").distinct().count() == 2
    assert "Join" in "".join(plans) and "Broadcast" not in "".join(plans)


def test_micro_batches_use_adaptive_query_execution(spark, store, tmp_path, plan_of):
    make_records_df(spark, [record()]).write.parquet(str(tmp_path / "landing"))
    plans = []

    def capture_batch_plan(_, batch):
        plans.append(plan_of(batch.groupBy("dst").count()))

    records = stream_records(spark, str(tmp_path / "landing"))
    start_updates(
        records, store, "probe", capture_batch_plan, {"availableNow": True}
    ).awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]
