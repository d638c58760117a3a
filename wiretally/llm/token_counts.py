"""Count tokens without emitting token ids, as each word's symbol count minus its BPE merge count."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wiretally.llm.batches import BatchFunction, apply_batch_udf, text_or_empty
from wiretally.llm.vocabulary import BoundedCache, Vocabulary, broadcast_vocabulary


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text` under a `tokenizer.json` vocabulary.

    No BOS or EOS tokens are added. A special token in the text counts as one token. Null or empty
    texts have zero tokens. Each row is counted independently, with no deduplication or shuffle.
    """
    spark = documents.sparkSession
    vocab_broadcast = broadcast_vocabulary(spark, tokenizer_file)
    counts = apply_batch_udf(
        spark,
        text_or_empty(),
        "long",
        lambda: _make_token_counter(Vocabulary(vocab_broadcast)),
    )
    return documents.withColumn("n_tokens", counts)


def _make_token_counter(vocabulary: Vocabulary) -> BatchFunction:
    get_token_id = vocabulary.ids.__getitem__

    def count_word_tokens(word: str) -> int:
        symbols = [
            *map(get_token_id, word[:-1]),
            get_token_id(word[-1] + vocabulary.word_end),
        ]
        return len(symbols) - vocabulary.merge(symbols)

    def count_chunk_tokens(chunk: str) -> int:
        pieces = vocabulary.pieces(chunk)
        return sum(
            [word_cache[piece] if isinstance(piece, str) else 1 for piece in pieces]
        )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        distinct_chunks, chunk_indices, text_offsets = vocabulary.cut(texts)
        counts = np.fromiter(map(chunk_cache.__getitem__, distinct_chunks), np.int64)[
            chunk_indices
        ]
        return pa.array(np.diff(np.r_[0, np.cumsum(counts)][text_offsets]))

    word_cache = BoundedCache(count_word_tokens)
    chunk_cache = BoundedCache(count_chunk_tokens)
    return count_batch_tokens
