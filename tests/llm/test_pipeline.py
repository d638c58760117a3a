"""End-to-end tests for the corpus pipeline. The corpus, including toxic terms, is synthetic."""

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import random_words, table, with_conflicting_columns
from wiretally.llm import queries
from wiretally.llm.vocabulary import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder, texts, labels):
    rows = [(doc_id, text, None, "web", None) for doc_id, text in enumerate(texts)]
    with_conflicting_columns(table(spark, rows, SCHEMA)).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean = [" ".join(random_words(50, seed)) for seed in range(40)]
    toxic = [f"{' '.join(random_words(50, seed))} grumpkin" for seed in range(40, 60)]
    footer = "All rights are reserved by the publisher"
    texts = [f"{clean[0]}\n{footer}", f"{clean[1]}\n{footer}s.", *clean[2:], *toxic]
    # Add an exact duplicate, a near-duplicate that line dedup misses, and null and empty texts.
    texts += [clean[2], clean[3] + " and three more", None, ""]
    labels = [(doc_id, int(doc_id >= 40)) for doc_id in range(0, 60, 2)]
    rows = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, labels)
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    decoded = [(row.doc_id, tokenizer.decode(row.token_ids)) for row in rows]
    expected = {**dict(enumerate(clean)), 0: texts[0], 62: "", 63: ""}
    assert dict(decoded) == expected
    corpus_words, sampled_words = (
        sum(len(text.split()) for _, text in docs)
        for docs in (expected.items(), decoded)
    )
    assert abs(sampled_words - 1.5 * corpus_words) <= 30
    assert all(row.is_lossless for row in rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
