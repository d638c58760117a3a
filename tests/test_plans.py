"""Tests that compare the built-in plans with their reference SQL statements."""

from pathlib import Path

import pytest

from tests.support import assert_matches_sql, check_all_datasets
from wiretally import plans
from wiretally.cli import main
from wiretally.plans.catalog import PLANS
from wiretally.plans.statements import load_statement

APPROXIMATE_PLANS = {
    name: plan for name, plan in PLANS.items() if plan.__module__.endswith(".estimates")
}
EXACT_PLANS = {
    name: plan for name, plan in PLANS.items() if name not in APPROXIMATE_PLANS
}


def test_every_exact_plan_has_reference_sql():
    assert {file.stem for file in Path(plans.__file__).parent.glob("sql/*.sql")} == set(
        EXACT_PLANS
    )


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_reference_sql(spark, datasets, name):
    def check_dataset(folder):
        assert_matches_sql(
            EXACT_PLANS[name](spark, folder), folder, load_statement(name)
        )

    check_all_datasets(datasets, check_dataset)


@pytest.mark.parametrize("name", APPROXIMATE_PLANS)
def test_approximate_plan_returns_no_rows_for_empty_dataset(spark, datasets, name):
    assert APPROXIMATE_PLANS[name](spark, datasets["empty"]).isEmpty()


def test_plan_runs_from_cli(spark, datasets, tmp_path):
    folder = datasets["sf0.001"]
    output_path = str(tmp_path / "out")
    assert main(["query", "service_usage", "--data", folder, "--out", output_path]) == 0
    assert_matches_sql(
        spark.read.parquet(output_path), folder, load_statement("service_usage")
    )
