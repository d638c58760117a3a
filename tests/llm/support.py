"""Test helpers and small corpora. All texts, names and numbers are synthetic."""

import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  two\t\twords \r\n",
    "It's  THEY'RE we'll 'S ''s 12345 3.14",
    "e\u0301 \xe9 ΟΔΟΣ İstanbul ǅ ß ﬁ",
    "\ufeffmark a\x00b \x1c\x1d!\x1f \x85\xa0\u2003\u2028\u3000x \u180e \u200b",
    "日本語のテキスト 👩\u200d👩\u200d👧 \U0010ffff \ufffd",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|><|endoftext|",
    "ab" * 20_000,
    "many words " * 10_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id key value digest size count row block line number spans copies col toxic".split()


def table(spark, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents_df(spark, texts, ids=None):
    """Build a documents DataFrame with conflicting columns. `ids` default to 0, 1, 2, ..."""
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def collect_by_id(df, *columns, key="doc_id"):
    rows = df.select(key, *columns).collect()
    result = {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}
    assert len(result) == len(rows)
    return result


def data_dir(scale):
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def load_sample_texts(scale="sf0.001"):
    return pq.read_table(f"{data_dir(scale)}/documents.parquet")["text"].to_pylist()


def random_words(count, seed, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def reference_degrees_and_components(ids, edges):
    """Map each id to its degree and the smallest id in its connected component."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    degrees = Counter(node for edge in edges for node in edge)
    return {node: (degrees[node], find_root(node)) for node in ids}


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("EvalPython", "InArrow", "InPandas"))
