"""Byte-pair encoding (BPE) using forced token boundaries, and decoding.

Two bytes that are not adjacent in any vocabulary token can never be merged into one token,
regardless of the surrounding merges. Text is split between all such pairs, as well as at the
tokenizer's word boundaries. The resulting fragments are independent, so merges are vectorized
across all fragments in a batch, and their token ids are then concatenated.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wiretally.llm.batches import (
    BatchFunction,
    to_list_array,
    apply_batch_udf,
    text_or_empty,
)
from wiretally.llm.vocabulary import (
    MERGED_SENTINEL,
    BoundedCache,
    Vocabulary,
    byte_alphabet,
    broadcast_vocabulary,
)

# Vectorized merging needs one iteration per merge, so longer fragments use a heap instead.
_LONG_FRAGMENT_THRESHOLD = 48
# Byte alphabet characters are below this code point; special token placeholders start at it.
_FIRST_SPECIAL_ID = 0x200


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `token_ids` by encoding each full `text` with a `tokenizer.json` vocabulary.

    No BOS or EOS tokens are added. Special token strings are encoded as those tokens. A null or
    empty text yields no ids. Rows are encoded independently, without deduplication or a shuffle.
    """
    spark = documents.sparkSession
    vocab_broadcast = _broadcast_reversible_tokenizer(spark, tokenizer_file)
    token_ids = apply_batch_udf(
        spark,
        text_or_empty(),
        "array<int>",
        lambda: FragmentEncoder(Vocabulary(vocab_broadcast)),
    )
    return documents.withColumn("token_ids", token_ids)


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `decoded`, the text decoded from `token_ids`, including special tokens.

    Null arrays, null ids and unknown ids decode to an empty string. Invalid UTF-8, such as a
    sequence truncated mid-character, is replaced with U+FFFD.
    """
    spark = encoded_df.sparkSession
    vocab_broadcast = _broadcast_reversible_tokenizer(spark, tokenizer_file)
    texts = apply_batch_udf(
        spark, col("token_ids"), "string", lambda: _make_decoder(vocab_broadcast.value)
    )
    return encoded_df.withColumn("decoded", texts)


class FragmentEncoder:
    """Encodes batches of texts within one task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        special_ids = vocabulary.special_ids.values()
        self._stand_ins = {
            token_id: chr(code)
            for code, token_id in enumerate(special_ids, _FIRST_SPECIAL_ID)
        }
        alphabet_ids = [
            vocabulary.ids.get(chr(code), MERGED_SENTINEL)
            for code in range(_FIRST_SPECIAL_ID)
        ]
        self._id_of = np.array([*alphabet_ids, *special_ids])
        self._joinable = np.zeros((len(self._id_of),) * 2, bool)
        for left_char, right_char in {
            pair for token in vocabulary.ids for pair in pairwise(token)
        }:
            self._joinable[ord(left_char), ord(right_char)] = True
        left, right, self._merged = np.array(vocabulary.merges).T
        self._pairs = pa.array(left << 32 | right)
        self._spellings = BoundedCache(self._spell)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        unique_chunks, chunk_indices, text_offsets = self._vocabulary.cut(texts)
        ids = self._encode([self._spellings[chunk] for chunk in unique_chunks]).take(
            chunk_indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def fragment_starts(self, code_points: np.ndarray) -> np.ndarray:
        """Return the start index of each fragment in an array of byte alphabet `code_points`."""
        is_start = np.ones(len(code_points), bool)
        is_start[1:] = ~self._joinable[code_points[:-1], code_points[1:]]
        return np.flatnonzero(is_start)

    def _spell(self, chunk: str) -> str:
        """Pre-tokenize `chunk` into space-delimited words in the byte alphabet.

        A plain space is not in the alphabet, so it forces a boundary and has no token id.
        """
        pieces = self._vocabulary.pieces(chunk)
        return " ".join([self._stand_ins.get(piece, piece) for piece in pieces]) + " "

    def _encode(self, pretokenized: list[str]) -> pa.ListArray:
        code_points = np.frombuffer("".join(pretokenized).encode("utf-32-le"), "<u4")
        symbols = self._id_of[code_points]
        starts = self.fragment_starts(code_points)
        lengths = np.diff(starts, append=len(symbols))
        is_long = lengths > _LONG_FRAGMENT_THRESHOLD
        for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
            self._vocabulary.merge(fragment := symbols[start:end].tolist())
            symbols[start:end] = fragment
        fragment_ids = np.repeat(np.arange(len(starts)), lengths)
        self._merge_side_by_side(
            symbols, fragment_ids, np.flatnonzero(~is_long[fragment_ids])
        )
        is_token = symbols != MERGED_SENTINEL
        chunk_offsets = np.cumsum([0, *map(len, pretokenized)])
        token_counts = np.diff(np.r_[0, np.cumsum(is_token)][chunk_offsets])
        return to_list_array(symbols[is_token].astype(np.int32), token_counts)

    def _merge_side_by_side(
        self, symbols: np.ndarray, fragment_ids: np.ndarray, active: np.ndarray
    ) -> None:
        """Merge `symbols` in place, taking each fragment's leftmost lowest-rank pair per step."""
        while len(active):
            pair_starts = np.flatnonzero(np.diff(fragment_ids[active]) == 0)
            left = active[pair_starts]
            right = active[pair_starts + 1]
            pair_ranks = pc.index_in(symbols[left] << 32 | symbols[right], self._pairs)
            candidates = np.flatnonzero(pair_ranks.is_valid())
            sort_keys = (
                pair_ranks.drop_null().to_numpy().astype(np.int64) << 32 | candidates
            )
            group_starts = np.flatnonzero(
                np.diff(fragment_ids[left[candidates]], prepend=-1)
            )
            ranks, best = np.divmod(
                np.minimum.reduceat(sort_keys, group_starts), 1 << 32
            )
            symbols[left[best]], symbols[right[best]] = (
                self._merged[ranks],
                MERGED_SENTINEL,
            )
            has_merged = np.isin(
                fragment_ids[active], fragment_ids[left[best]], kind="table"
            )
            active = active[has_merged & (symbols[active] != MERGED_SENTINEL)]


def _broadcast_reversible_tokenizer(
    spark: SparkSession, tokenizer_file: str
) -> Broadcast:
    vocab_broadcast = broadcast_vocabulary(spark, tokenizer_file)
    if vocab_broadcast.value["word_end"]:
        raise ValueError(
            f"{tokenizer_file} marks word ends instead of keeping white space"
        )
    return vocab_broadcast


def _make_decoder(vocab_data: dict) -> BatchFunction:
    symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_alphabet())}
    id_to_bytes = {
        token_id: bytes(map(symbol_to_byte.get, token))
        for token, token_id in vocab_data["ids"].items()
    }
    id_to_bytes |= {
        token_id: token.encode()
        for token, token_id in vocab_data["special_ids"].items()
    }
    unknown_id = max(id_to_bytes) + 1
    token_bytes = pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(unknown_id + 1)]
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = token_bytes.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = pc.binary_join(to_list_array(tokens, lengths), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return decode_batch
