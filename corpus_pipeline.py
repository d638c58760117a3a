"""Pipeline that turns raw documents into a tokenized training mix.

    spark-submit corpus_pipeline.py <folder with documents.parquet and labels.parquet> <output>

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the input table directory. All stages but the last return the columns of the documents table.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from wiretally import build_session
from wiretally.functions.columns import pushdown_barrier
from wiretally.llm import bpe, queries
from wiretally.llm.batches import text_or_empty
from wiretally.llm.jaccard import drop_near_duplicates
from wiretally.llm.lines import dedup_lines, has_content
from wiretally.llm.toxicity import drop_toxic
from wiretally.llm.vocabulary import tokenizer_path
from wiretally.storage.scratch import ScratchTable, scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return drop_toxic(docs.select(COLUMNS), queries.build_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within 5% or two edits of an earlier line; drop documents emptied by this."""
    deduped_df = dedup_lines(docs.select(COLUMNS))
    barrier_df = deduped_df.select(
        pushdown_barrier(**{name: col(name) for name in deduped_df.columns})
    )
    filtered_df = barrier_df.filter((size("removed_lines") == 0) | has_content("text"))
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs.select(COLUMNS), width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice yields two rows."""
    return queries.plan_training_mix(docs).apply(docs.select(COLUMNS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `token_ids` and flag whether the round trip is lossless."""
    tokenizer = tokenizer_path(queries.BYTE_TOKENIZER)
    return bpe.decode(bpe.encode(docs.select(COLUMNS), tokenizer), tokenizer).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == text_or_empty()).alias("is_lossless"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result in shared scratch storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    table = None
    for _, stage in STAGES:
        with scratch_scope(spark) as outer_scope:
            previous_table, table = table, outer_scope.run(
                ScratchTable, stage(spark, docs, sf_dir)
            )
        if previous_table:
            previous_table.drop()
        docs = table.rows
    return docs


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output)
