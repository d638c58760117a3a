"""Input tables and scratch output locations shared by the plans."""

from pyspark.sql import DataFrame

from wiretally.operators.flows import valid_flows
from wiretally.operators.hosts import HostIndex, host_ranges
from wiretally.operators.lookups import Lookup
from wiretally.sources.csv_files import CsvFiles
from wiretally.sources.dataset import Dataset
from wiretally.storage.scratch import scratch_folder
from wiretally.storage.store import Store


class Inputs(Dataset):
    """A dataset with accessors for the validated tables that the analyses expect."""

    def flows(self) -> DataFrame:
        return valid_flows(self["flow_records"])

    def ranges(self) -> DataFrame:
        return host_ranges(self["host_entries"])

    def hosts(self) -> HostIndex:
        return HostIndex.of(self.ranges())

    def editions(self, lookup: Lookup) -> CsvFiles:
        return lookup.editions(self["lookup_files"], self["lookup_lines"])

    def new_path(self, label: str) -> str:
        """Return a scratch path that does not exist yet."""
        return scratch_folder(self.spark, label).path

    def new_store(self) -> Store:
        """Create an empty store in scratch space."""
        return Store(self.spark, self.new_path("store"))
