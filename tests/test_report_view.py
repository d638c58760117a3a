"""Tests for the report view persisted with the store."""

import shutil

import pytest

from tests.support import collect_multiset, make_flows_df, make_df, record
from wiretally import Store, create_report_view, open_views, read_report
from wiretally.jobs.tables import SERVICES, restore
from wiretally.operators.flows import aggregate_flow_totals
from wiretally.schemas import REPORT_TITLES, SERVICES_SCHEMA

ENRICHMENT_COLUMNS = (
    "MatchedSourceHostname",
    "MatchedDestHostname",
    "DestinationAppNameFromAddressandPort",
)


def hosts(spark, *entries):
    return make_df(spark, entries, "address string, hostname string")


def test_other_session_sees_all_commits_and_no_uncommitted_writes(spark, tmp_path):
    root = str(tmp_path / "a=1 [b]{c}*+%20`$'")
    create_report_view(Store(spark, root), "report", published=True)
    reader_session = spark.newSession()
    assert open_views(Store(reader_session, root)) == ["report"]
    assert reader_session.table("report").columns == list(REPORT_TITLES.values())
    assert reader_session.table("report").isEmpty()

    def commit_and_read(**tables):
        restore(Store(spark, root), **tables)
        return list(
            collect_multiset(
                reader_session.sql("SELECT * FROM report"), *ENRICHMENT_COLUMNS
            ).elements()
        )

    services_df = make_df(spark, [("10.0.0.2", 443, "shop")], SERVICES_SCHEMA)
    assert commit_and_read(
        totals=aggregate_flow_totals(make_flows_df(spark, [record()]))
    ) == [(None, None, None)]
    entries = ("10.0.0.1", "desk"), ("10.0.0.0/8", "campus")
    assert commit_and_read(host_entries=hosts(spark, *entries)) == [
        ("desk", "campus", None)
    ]
    with pytest.raises(KeyboardInterrupt), Store(
        spark, root
    ).transaction() as transaction:
        transaction.replace(SERVICES, services_df)
        raise KeyboardInterrupt
    assert commit_and_read(host_entries=hosts(spark, ("10.0.0.0/24", "lan"))) == [
        ("lan", "lan", None)
    ]
    assert commit_and_read(services=services_df) == [("lan", "lan", "shop")]


def test_view_survives_store_relocation_and_retention_cleanup(spark, store, tmp_path):
    create_report_view(store, "moved")
    for name in ("old", "new"):
        totals = aggregate_flow_totals(make_flows_df(spark, [record(app=name)]))
        restore(store, totals=totals, host_entries=hosts(spark, ("10.0.0.1", name)))
    obsolete = [folder.rpartition("/")[2] for folder in store.obsolete_folders()]
    shutil.copytree(
        tmp_path / "store", tmp_path / "copy", ignore=shutil.ignore_patterns(*obsolete)
    )
    open_views(Store(spark, str(tmp_path / "copy")))
    assert len(obsolete) == 3
    assert collect_multiset(spark.table("moved")) == collect_multiset(
        read_report(store)
    )
