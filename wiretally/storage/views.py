"""SQL views that are persisted in a store and always reflect its latest commit.

A DataFrame is bound to the files that existed when it was created. A view defined in SQL is
resolved again on every query, so the SQL itself looks up the latest manifest and filters to the
folders listed there. Writers do not need to know about views or share a session with the reader.
"""

from collections.abc import Sequence
from string import Template

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiretally.storage.filesystem import escape_glob
from wiretally.storage.store import Store, Table

# Manifest files are listed before table files, so every folder a manifest references is found.
_LATEST_MANIFEST_CTE = """newest AS (
    SELECT max_by(value, _metadata.file_name) AS manifest
    FROM text.`$root/manifests`
    WHERE _metadata.file_name >= '$known_manifest'
)"""

_LIVE_ROWS_CTE = """{name} AS (
    SELECT * FROM parquet.`$root/tables/{name}`
    WHERE contains((SELECT manifest FROM newest), concat('"tables/{name}/write=', {folder}, '"'))
)"""


def save_view(store: Store, name: str, tables: Sequence[Table], query: str) -> None:
    """Persist `query`, which references `tables` by name, in the store as the view `name`."""
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a plain SQL name")
    ctes = ",\n".join([_LATEST_MANIFEST_CTE, *map(_render_live_rows_cte, tables)])
    definition = f"WITH {ctes}\n{query.replace('$', '$$')}"
    if _read_view_definition(store, name) == definition:
        return
    _publish_if_absent(store, store.manifest_path(0), b"{}")
    for table in tables:
        # No manifest references this placeholder. It provides a schema before the first commit.
        folder = "write=none/partition=none" if table.partition_by else "write=none"
        path = f"{store.root}/tables/{table.name}/{folder}/schema.parquet"
        _publish_if_absent(store, path, _empty_parquet_bytes(table.schema))
    folder = f"{store.root}/views/{name}"
    store.files.publish_text(
        f"{folder}/{len(store.files.names(folder)):05d}.sql", definition
    )


def open_views(store: Store) -> list[str]:
    """Register the store's views as temporary views in its session and return their names."""
    definitions = {
        n: _read_view_definition(store, n)
        for n in store.files.names(f"{store.root}/views")
    }
    substitutions = {
        "root": escape_glob(store.root).replace("`", "``"),
        "known_manifest": store.manifest_path(store.snapshot().version).rpartition("/")[
            2
        ],
    }
    names = [name for name, definition in definitions.items() if definition]
    for name in names:
        query = Template(definitions[name]).substitute(substitutions)
        store.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")
    return names


def _render_live_rows_cte(table: Table) -> str:
    folder_expr = (
        "`write`, '/partition=', `partition`" if table.partition_by else "`write`"
    )
    return _LIVE_ROWS_CTE.format(name=table.name, folder=folder_expr)


def _read_view_definition(store: Store, name: str) -> str | None:
    folder = f"{store.root}/views/{name}"
    versions = [
        file_name
        for file_name in store.files.names(folder)
        if file_name.endswith(".sql")
    ]
    return store.files.read_text(f"{folder}/{versions[-1]}") if versions else None


def _publish_if_absent(store: Store, path: str, content: bytes) -> None:
    if not store.files.exists(path):
        store.files.publish_bytes(path, content)


def _empty_parquet_bytes(schema: str) -> bytes:
    buffer = pa.BufferOutputStream()
    pq.write_table(to_arrow_schema(StructType.fromDDL(schema)).empty_table(), buffer)
    return buffer.getvalue().to_pybytes()
