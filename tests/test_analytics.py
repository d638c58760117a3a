"""Tests for edge cases in the analytics and their operators that the datasets don't cover."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from ipaddress import IPv4Address, collapse_addresses
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lit,
    spark_partition_id,
)

from tests.support import (
    MONDAY,
    collect_multiset,
    make_flows_df,
    make_df,
    collect_dict,
    record,
    make_records_df,
    settings,
)
from wiretally.analytics import (
    audit,
    capture_health,
    policy,
    similarity,
    subnets,
    threats,
)
from wiretally.operators import ordering
from wiretally.operators.skew import tiled_join
from wiretally.schemas import RECORDS_SCHEMA, SERVICES_SCHEMA


def test_order_dependent_columns_are_correct_across_buckets(spark):
    rng = random.Random(1)
    values = [rng.randrange(-5, i + 1) for i in range(100)]
    df = make_df(
        spark, rng.sample(list(enumerate(values)), 100), "place bigint, value bigint"
    )
    order_kwargs = {"bucket": floor(col("place") / 7), "order": ["place"]}

    positions = collect_dict(
        ordering.with_position(df, "n", **order_kwargs), "place", "n"
    )
    assert positions == {i: i + 1 for i in range(100)}
    maxima = collect_dict(
        ordering.with_preceding_max(df, "n", col("value"), **order_kwargs), "place", "n"
    )
    assert maxima == dict(enumerate([None, *accumulate(values[:-1], max)]))
    ranks = collect_dict(ordering.with_rank(df, "n", col("value") / 4), "place", "n")
    assert ranks == {
        i: sorted(values).index(value) + 1 for i, value in enumerate(values)
    }


@pytest.mark.parametrize(
    ("on_left", "on_right"), [(300, 20), (1000, 3), (3, 1000), (100, 100)]
)
def test_tiled_join_is_exact_and_spreads_hot_key_across_partitions(
    spark, on_left, on_right
):
    left = [(0, value) for value in range(on_left)] + [
        (1, 1),
        (1, 1),
        (2, 2),
        (None, 3),
    ]
    right = [(0, value) for value in range(on_right)] + [(1, 5), (3, 6), (None, 7)]
    input_dfs = make_df(spark, left, "key int, a int"), make_df(
        spark, right, "key int, b int"
    )
    joined_df = tiled_join(*input_dfs, ["key"], tile_rows=5).withColumn(
        "task", spark_partition_id()
    )

    expected = Counter(
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key == right_key is not None
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_multiset(joined_df, "key", "a", "b") == expected
        assert max(collect_multiset(joined_df, "task").values()) < expected.total() / 3


def test_duplicate_file_detection_handles_checksum_collisions(spark):
    row_a, row_b, blank_row, null_row = (
        record(app=app)[1:] for app in ("a", "b", "", None)
    )
    files = {
        "a": [row_a, row_a, row_b],
        "b": [row_a, row_b, row_b],
        "c": [row_b, row_a, row_b],
        "d": [row_b, row_a, row_a],
        "e": [row_a, row_a, blank_row],
        "f": [row_a, row_a, null_row],
        "g": [null_row, row_a, row_a],
    }
    records_df = make_df(
        spark,
        [(name, *row) for name, rows in files.items() for row in rows],
        RECORDS_SCHEMA,
    )
    duplicates_df = capture_health.find_duplicate_files(records_df, row_hash=lit(0))
    assert collect_dict(duplicates_df, "file_name", "original_name") == {
        "c": "b",
        "d": "a",
        "g": "f",
    }


def test_client_cidrs_match_collapse_addresses_across_full_subnets(spark):
    rng = random.Random(2)
    base = int(IPv4Address("10.2.0.0"))
    ip_ints = {
        *range(base - 5, base + 2**17 + 3),
        *rng.sample(range(600), 500),
        2**32 - 1,
    }
    clients = [IPv4Address(ip_int) for ip_int in ip_ints]
    flows_df = make_df(
        spark,
        [(str(src), "10.0.0.2", 443) for src in clients],
        "src string, dst string, dport int",
    )
    cidrs_df = policy.compute_client_cidrs(
        flows_df, make_df(spark, [("10.0.0.2", 443, "web")], SERVICES_SCHEMA)
    )
    expected = {
        str(block): block.num_addresses for block in collapse_addresses(clients)
    }
    assert collect_dict(cidrs_df, "cidr", "addresses") == expected


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_sources_match_brute_force(spark, threshold):
    rng = random.Random(3)
    dst_sets = [
        {0, 1, *rng.sample(range(offset, offset + 22), rng.randrange(7, 21))}
        for offset in [10, 20, 60] * 25
    ]
    dst_sets += [set(range(100, 110))] * 5
    dst_sets += [set(range(100, 120)), set(range(100, 121)), set(range(250))]
    rows = [
        record(f"10.0.0.{src}", f"10.1.0.{dst}")
        for src, dsts in enumerate(dst_sets)
        for dst in dsts
    ]
    expected = Counter(
        (f"10.0.0.{i}", f"10.0.0.{j}", len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(dst_sets), 2)
        if min(len(a), len(b)) >= 10 and Fraction(len(a & b), len(a | b)) >= threshold
    )
    assert (
        collect_multiset(
            similarity.find_similar_sources(make_flows_df(spark, rows * 2), threshold)
        )
        == expected
    )


def test_banding_prunes_candidate_pairs_on_popular_servers_with_high_recall(
    spark, monkeypatch
):
    rng = random.Random(4)
    samples = [rng.sample(range(300), 20) for _ in range(3000)]
    # Include pairs exactly at the similarity threshold and sources with identical sets.
    dst_sets = [sample[:15] for sample in samples + samples[:20]] + [
        sample[5:] for sample in samples[:500]
    ]
    rows = [
        (str(IPv4Address(src)), f"10.1.0.{dst}")
        for src, dsts in enumerate(dst_sets)
        for dst in dsts
    ]
    flows_df = make_df(spark, rows, "src string, dst string")
    bitmasks = [sum(1 << dst for dst in dsts) for dsts in dst_sets]
    expected = {
        (str(IPv4Address(i)), str(IPv4Address(j)), overlap)
        for (i, a), (j, b) in combinations(enumerate(bitmasks), 2)
        if (overlap := (a & b).bit_count()) >= 10
    }
    candidate_dfs = []
    original_fn = similarity._meetings
    monkeypatch.setattr(similarity, "_CROWD", 10)
    monkeypatch.setattr(
        similarity,
        "_meetings",
        lambda df: candidate_dfs.append(original_fn(df)) or candidate_dfs[-1],
    )

    actual = set(
        collect_multiset(similarity.find_similar_sources(flows_df).drop("jaccard"))
    )
    assert actual <= expected and len(actual) >= 0.98 * len(expected)
    assert all(overlap < 15 for *_, overlap in expected - actual)
    monkeypatch.setattr(similarity, "_CROWD", len(dst_sets))
    assert (
        set(collect_multiset(similarity.find_similar_sources(flows_df).drop("jaccard")))
        == expected
    )
    banded_count, unbanded_count = (
        df.filter("small != large").count() for df in candidate_dfs
    )
    assert 10 * banded_count < unbanded_count


def test_identical_sources_produce_each_pair_exactly_once(spark):
    sources = [f"10.0.{host // 200}.{host % 200}" for host in range(450)]
    rows = [record(src, f"10.1.0.{dst}") for src in sources for dst in range(10)]
    pairs_df = similarity.find_similar_sources(make_flows_df(spark, rows))
    agg_exprs = count("*"), count_distinct("src_a", "src_b"), F.min("jaccard")
    assert tuple(pairs_df.agg(*agg_exprs).first()) == (
        math.comb(450, 2),
        math.comb(450, 2),
        1,
    )


def test_high_fanout_relay_matches_logins_within_one_hour(spark):
    relay = "10.9.9.9"
    outbound_logins = [
        (f"10.1.{host // 200}.{host % 200}", host % 70) for host in range(600)
    ]
    rows = [
        record(relay, target, port=22, minute=minute)
        for target, minute in outbound_logins
    ]
    rows.append(record("10.0.0.1", relay, port=3389, minute=5))
    chains_df = threats.detect_relay_chains(
        threats.extract_remote_logins(make_records_df(spark, rows))
    )
    expected = {
        target: minute - 5 for target, minute in outbound_logins if 5 <= minute <= 65
    }
    assert collect_dict(chains_df, "target", "min_lag_minutes") == expected


def test_p95_ranks_idle_slots_as_zero_among_negative_and_positive_loads(spark):
    rng = random.Random(4)
    load_choices = [
        [-2, -1],
        [-1] * 25 + [None],
        [-1, 0, None],
        [None] * 9 + [3],
        [0, 1, 2, None],
    ]
    series = [
        [rng.choice(loads) for _ in range(39)] + [-1] for loads in load_choices * 6
    ]
    rows = [
        record(f"10.0.{subnet}.1", sent=load, received=0, minute=15 * slot)
        for subnet, loads in enumerate(series)
        for slot, load in enumerate(loads)
        if load is not None
    ]
    expected = Counter()
    for subnet, loads in enumerate(series):
        zero_filled = [load or 0 for load in loads]
        peak_slot = MONDAY + timedelta(minutes=15 * zero_filled.index(max(zero_filled)))
        expected[
            f"10.0.{subnet}.0/24", sorted(zero_filled)[37], max(zero_filled), peak_slot
        ] = 1
    assert (
        collect_multiset(
            subnets.compute_p95_load(make_flows_df(spark, rows)).drop("active_slots")
        )
        == expected
    )


def test_audit_counts_duplicate_keys_and_treats_null_as_violation(spark):
    df = make_df(spark, [(1, 1), (1, 2), (1, -1), (2, None)], "id int, n int")
    audit_df = audit.check_table("t", df, ["id"], positive=col("n") > 0)
    assert collect_dict(audit_df, "rule", "violations") == {
        "key_is_unique": 2,
        "positive": 2,
    }
