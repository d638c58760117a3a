"""Predefined queries that take `(spark, data_dir)` and each apply one operator to a whole table.

`data_dir` contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) for
a subset of them, `embeddings` (vec_id, embedding) and `conversations` (conv_id, turn, role, text),
each stored as `<name>.parquet`. Large outputs are reported as counts and digests.
"""

import hashlib
from collections.abc import Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    transform,
)

from wiretally.llm import bpe, identifiers
from wiretally.llm.batches import apply_batch_udf, text_or_empty
from wiretally.llm.embeddings import link_embeddings
from wiretally.llm.jaccard import jaccard_join
from wiretally.llm.mixing import MixPlan, plan_mix, word_count
from wiretally.llm.pii import sanitise
from wiretally.llm.quotas import Source
from wiretally.llm.token_counts import count_tokens
from wiretally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from wiretally.llm.vocabulary import tokenizer_path
from wiretally.storage.scratch import materialize

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and its masked spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, identifiers.IDENTIFIER_KINDS),
        sha2(format_spans(filter_spans(*identifiers.IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        count_spans("term"),
        sha2(coalesce("sanitised", lit("")), 256).alias("sanitised_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    documents = read_table(spark, data_dir, "documents")
    return count_tokens(documents, tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    ids_digest = apply_batch_udf(
        spark, col("token_ids"), "string", lambda: _hash_token_ids
    )
    return bpe.decode(encoded.select("doc_id", "token_ids"), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_digest.alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count (cosine similarity >= 0.95), group and representative flag."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def shingle_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count (Jaccard >= 0.9 on three-word shingles) and component."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, source size and target, and words sampled into the mix."""
    documents = read_table(spark, data_dir, "documents")
    document_sizes = materialize(
        documents.select("doc_id", "source", word_count().alias("size"))
    )
    plan = plan_training_mix(document_sizes, col("size"))
    sources = plan.sources.withColumnRenamed("source", "name")
    return (
        plan.with_copies(document_sizes)
        .join(sources, col("source").eqNullSafe(col("name")))
        .withColumn("taken", col("size") * col("copies"))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction and severity."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, build_toxicity_model(spark, data_dir))
    return scored.select("doc_id", "toxic", "p_toxic", "expected_severity", "grade")


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`."""
    return train_toxicity(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def plan_training_mix(documents: DataFrame, size: Column | None = None) -> MixPlan:
    """Plan a mix of 150% of the corpus size, using each document at most twice."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, float]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return plan_mix(documents, assign_weights, scale=1.5, max_repeats=2, size=size)


def _hash_token_ids(id_lists: pa.Array) -> pa.Array:
    packed = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in packed], pa.string()
    )
