"""Load byte-pair encoding (BPE) vocabularies from `tokenizer.json` files and apply their merges.

The `tokenizers` library is used only for the normalisation and pre-tokenization configured in the
file, since those steps depend on its Unicode tables. All merging is implemented here.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import product
from string import ascii_letters
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wiretally.storage.filesystem import FileSystem

MERGED_SENTINEL = -1

# Possible leading bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_CACHE_MAX_ENTRIES = 600_000
_CACHE_MAX_KEY_LENGTH = 64


def tokenizer_path(file_name: str) -> str:
    """Resolve `file_name` against the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read and validate a tokenizer file, and broadcast the few megabytes that `Vocabulary` needs.

    A path without a scheme is a local file on the submitting machine. Raises `ValueError` if the
    tokenizer is not a byte-level BPE or uses unsupported options.
    """
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    config = json.loads(FileSystem(spark, uri).read_text(uri))
    _check_supported(config, path)
    model = config["model"]
    ids = model["vocab"]
    merge_pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    splitter_config = {**config, "model": {**model, "vocab": {}, "merges": []}}
    payload = {
        "ids": ids,
        "merges": [
            (ids[left], ids[right], ids[left + right]) for left, right in merge_pairs
        ],
        "special_ids": {
            token["content"]: token["id"] for token in config["added_tokens"]
        },
        "word_end": model.get("end_of_word_suffix") or "",
        "splitter": json.dumps(splitter_config),
    }
    vocab_broadcast = spark.sparkContext.broadcast(payload)
    _check_chunking(Vocabulary(vocab_broadcast), path)
    return vocab_broadcast


class Vocabulary:
    """Per-task tokenizer state for splitting text into words and applying BPE merges."""

    def __init__(self, vocab_broadcast: Broadcast):
        self.ids: dict[str, int] = vocab_broadcast.value["ids"]
        self.special_ids: dict[str, int] = vocab_broadcast.value["special_ids"]
        self.word_end: str = vocab_broadcast.value["word_end"]
        # (left, right, merged) symbol ids, indexed by merge rank.
        self.merges: list[tuple[int, int, int]] = vocab_broadcast.value["merges"]
        # Merge ranks by left, then right symbol. `MERGED_SENTINEL` indexes the empty last entry.
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(self.ids.values()) + 2)
        ]
        for rank, (left, right, _) in enumerate(self.merges):
            self._ranks[left][right] = rank
        splitter = Tokenizer.from_str(vocab_broadcast.value["splitter"])
        self._normalize = (
            splitter.normalizer.normalize_str if splitter.normalizer else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def cut(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Split a batch of texts into chunks at word boundaries detectable from the raw bytes.

        Splits occur before the last whitespace preceding a word, and between a letter and
        punctuation. Returns the distinct chunks, each chunk's index into that list, and the offsets
        of each text in the chunk sequence.
        """
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        data = np.frombuffer(data_buffer, np.uint8)[: offsets[-1]]
        unsafe_bytes = _WHITESPACE_LEAD_BYTES + b"".join(
            token.encode()[:1] for token in self.special_ids
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _is_in(data[:-1], ascii_letters.encode()) & _is_in(
            data[1:], b".,:;!?"
        )
        is_boundary[:-2] |= _is_in(data[:-1], b" \n") & ~_is_in(data[1:], unsafe_bytes)
        # Never split before a text's last byte: its lookahead byte belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), data_buffer]
        chunks = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        encoded = chunks.dictionary_encode()
        return (
            encoded.dictionary.to_pylist(),
            encoded.indices.to_numpy(),
            boundaries.searchsorted(offsets),
        )

    def pieces(self, chunk: str) -> list[str | int]:
        """Split `chunk` into special token ids and the pre-tokenized words between them."""
        pieces = []
        for position, part in enumerate(self._special.split(chunk)):
            pieces += [self.special_ids[part]] if position % 2 else self.words(part)
        return pieces

    def words(self, text: str) -> list[str]:
        """Pre-tokenize `text` into words, one character per byte. Merges never cross words."""
        return [word for word, _ in self._split(self._normalize(text))]

    def merge(self, symbols: list[int]) -> int:
        """Merge `symbols` in place, lowest rank and then leftmost first; return the merge count.

        A heap holds the adjacent pairs and a linked list tracks the remaining symbols, so a word of
        n bytes takes O(n log n). Heap entries made stale by a merge are skipped when popped.
        """
        ranks = self._ranks
        size = len(symbols)
        merge_count = 0
        # The sentinel pads both ends: after the last symbol and, via index -1, before the first.
        symbols.append(MERGED_SENTINEL)
        prev_links = [*range(-1, size)]
        next_links = [*range(1, size + 1)]
        heap = [
            rank * size + left
            for left in range(size)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, left = divmod(heappop(heap), size)
            right = next_links[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            merge_count += 1
            merged = symbols[left] = self.merges[rank][2]
            symbols[right] = MERGED_SENTINEL
            prev_index = prev_links[left]
            next_index = next_links[right]
            next_links[left], prev_links[next_index] = next_index, left
            if (rank := ranks[symbols[prev_index]].get(merged)) is not None:
                heappush(heap, rank * size + prev_index)
            if (rank := ranks[merged].get(symbols[next_index])) is not None:
                heappush(heap, rank * size + left)
        symbols.pop()
        return merge_count


class BoundedCache(dict):
    """Memoize `compute` for short keys, clearing the cache when it is full to bound memory use."""

    def __init__(self, compute: Callable[[str], Any]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> Any:
        value = self._compute(key)
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            if len(self) >= _CACHE_MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value


def _is_in(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(values))[data]


def _check_chunking(vocabulary: Vocabulary, path: str) -> None:
    """Check that no word spans a chunk boundary, using all short sequences of sample characters."""
    alphabet = [*"s1 \n.'\xe9\xa0", *list(vocabulary.special_ids)[:1]]
    probe = "".join(
        [*map("".join, product(alphabet, repeat=4)), *vocabulary.special_ids]
    )
    distinct_chunks, chunk_indices, _ = vocabulary.cut(pa.array([probe]))
    pieces = [vocabulary.pieces(chunk) for chunk in distinct_chunks]
    if [
        piece for index in chunk_indices for piece in pieces[index]
    ] != vocabulary.pieces(probe):
        raise ValueError(
            f"{path} has words that reach across white space or into punctuation"
        )


def _check_supported(config: dict, path: str) -> None:
    model = config["model"]
    steps = [
        *_flatten_steps(config["normalizer"]),
        *_flatten_steps(config["pre_tokenizer"]),
    ]
    step_types = {step["type"] for step in steps}
    if model.get("type") != "BPE" or "ByteLevel" not in step_types:
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    checks = [
        ([model], ("dropout", "continuing_subword_prefix", "ignore_merges")),
        (config["added_tokens"], ("single_word", "lstrip", "rstrip", "normalized")),
        (steps, ("add_prefix_space",)),
    ]
    unsupported = {
        name
        for sections, names in checks
        for section in sections
        for name in names
        if section.get(name)
    }
    unsupported |= step_types - {
        "NFC",
        "NFD",
        "Lowercase",
        "Replace",
        "Split",
        "ByteLevel",
    }
    if unsupported:
        raise ValueError(
            f"{path} uses unsupported options: {', '.join(sorted(unsupported))}"
        )


def _flatten_steps(step: dict | None) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in step.get("normalizers") or step.get("pretokenizers") or []:
            yield from _flatten_steps(child)
    elif step:
        yield step
