import os
from pathlib import Path

import pytest

from tests import awkward_network
from wiretally import Store, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # The test data spans this time zone's DST transition, which must not affect any result.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Map the names of the realistic, edge-case and empty datasets to their directories."""
    dataset_dirs = {
        name: tmp_path_factory.mktemp(name) for name in ("awkward", "empty")
    }
    awkward_network.write(
        dataset_dirs["awkward"], awkward_network.generate_tables(seed=1)
    )
    awkward_network.write(dataset_dirs["empty"], {})
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.")
    for scale in ("sf0.001", "sf0.01"):
        dataset_dirs[scale] = Path(os.environ["TEST_DATA_DIR"]) / scale
    return {name: str(path) for name, path in dataset_dirs.items()}
