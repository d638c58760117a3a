"""Mix possibly overlapping sources to target weights by upsampling and downsampling documents.

Spark aggregates corpus size by source membership pattern, and `quotas` allocates words from
patterns to sources. Spark then finds each pattern's cutoff on a seeded hash, which selects the
documents for the final, partial pass. The plan has one row per pattern, so applying it does not
shuffle any text.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    coalesce,
    col,
    explode,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from wiretally.functions.columns import sum_columns
from wiretally.llm.quotas import (
    SourcePattern,
    Source,
    capped_targets,
    solve_min_cost_flow,
)
from wiretally.llm.tables import create_small_table, with_lookup_value
from wiretally.storage.scratch import materialize, scratch_scope

# Weights by source, or a function that builds them from all sources (in code point order, null last).
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

MAX_PATTERNS = 100_000

_DRAW_BITS, _DIGIT_BITS = 56, 8


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return zeroifnull(regexp_count(text, lit(r"\S+"))).cast("long")


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan produced by `plan_mix`."""

    # Columns: `source`, `source_size`, `target` and `routed` (the words allocated to the source).
    # `routed` falls short of the target only when overlapping sources compete for the same documents.
    sources: DataFrame
    # For each pattern, the number of full passes and the hash cutoff below which a document gets
    # one extra copy.
    rules: DataFrame
    seed: int

    def with_copies(
        self, documents: DataFrame, output_col: str = "copies"
    ) -> DataFrame:
        """Add a column with the number of times each document appears in the mix, possibly 0."""
        rule = col(output_col)
        copies = rule["passes"] + (_sampling_hash(self.seed) < rule["cutoff"]).cast(
            "int"
        )
        with_rules = with_lookup_value(
            documents, output_col, _source_pattern(documents), self.rules
        )
        return with_rules.withColumn(output_col, zeroifnull(copies))

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed dataset, with one row for each planned copy of a document."""
        packed = documents.select("doc_id", "source", struct("*").alias("row"))
        repeats = explode(array_repeat(lit(True), col("copies")))
        return self.with_copies(packed).select("row", repeats).select("row.*")


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_repeats: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `scale` times the corpus size, using each document at most `max_repeats` times.

    `source` is a name, or an array of names if sources overlap; each sampled word counts towards
    one of them. `size` defaults to the word count of `text`. Documents are never split, so each
    pattern is within half a document of its quota. Sampling depends only on `doc_id` and `seed`.

    Null is treated as a regular source, and sources without a weight contribute nothing. A null
    size counts as 0. Rows with the same id, or a null id, are sampled together. Raises `ValueError`
    if there are more than `MAX_PATTERNS` combinations of sources.
    """
    spark = documents.sparkSession
    size = word_count() if size is None else zeroifnull(size)
    with scratch_scope(spark):
        projected = documents.select(
            _source_pattern(documents), _sampling_hash(seed), size.cast("long")
        )
        hashed = materialize(projected.toDF("pattern", "draw", "size"))
        totals = hashed.groupBy("pattern").sum("size").limit(MAX_PATTERNS + 1).collect()
        if len(totals) > MAX_PATTERNS:
            raise ValueError(
                f"More than {MAX_PATTERNS} combinations of sources; group them first"
            )
        patterns: dict[str, SourcePattern] = {
            key: tuple(json.loads(key)) for key, _ in totals
        }
        sizes = {patterns[key]: words for key, words in sorted(totals)}
        source_rows, allocated = _allocate_quotas(sizes, weights, scale, max_repeats)
        passes = {
            key: divmod(allocated[pattern], sizes[pattern] or 1)
            for key, pattern in patterns.items()
        }
        cutoffs = _find_cutoffs(
            hashed,
            {key: remainder for key, (_, remainder) in passes.items() if remainder},
        )
    rules = [
        (key, (full_passes, cutoffs.get(key, 0)))
        for key, (full_passes, _) in passes.items()
    ]
    return MixPlan(
        create_small_table(
            spark,
            source_rows,
            "source string, source_size long, target double, routed long",
        ),
        create_small_table(
            spark, rules, "key string, value struct<passes: int, cutoff: long>"
        ),
        seed,
    )


def _source_pattern(documents: DataFrame) -> Column:
    is_array = dict(documents.dtypes)["source"].startswith("array")
    names = (col("source") if is_array else array("source")).cast("array<string>")
    return coalesce(to_json(array_sort(array_distinct(names))), lit("[null]"))


def _sampling_hash(seed: int) -> Column:
    id_hash = xxhash64(lit(seed), col("doc_id").cast("long"))
    return shiftrightunsigned(id_hash, 64 - _DRAW_BITS)


def _allocate_quotas(
    sizes: Mapping[SourcePattern, int], weights: Weights, scale: float, max_repeats: int
) -> tuple[list[tuple], Counter[SourcePattern]]:
    """Return the rows of `MixPlan.sources` and the number of words to sample from each pattern."""
    source_sizes: Counter[Source] = Counter()
    for pattern, words in sizes.items():
        source_sizes.update(dict.fromkeys(pattern, words))
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = weights(names) if callable(weights) else weights
    targets = capped_targets(
        source_sizes, weights, scale * sum(sizes.values()), max_repeats
    )
    flows = solve_min_cost_flow(
        sizes, {name: round(targets[name]) for name in names}, max_repeats
    )
    allocated: Counter[SourcePattern] = Counter()
    for words_by_pattern in flows.values():
        allocated.update(words_by_pattern)
    rows = [
        (name, source_sizes[name], targets[name], sum(flows[name].values()))
        for name in names
    ]
    return rows, allocated


def _find_cutoffs(hashed: DataFrame, target_words: Mapping[str, int]) -> dict[str, int]:
    """Find each pattern's hash cutoff, such that the documents below it best match `target_words`.

    Uses weighted radix selection: each iteration sums sizes in the remaining hash range by the next
    digit, then narrows the range to the digit where the running total exceeds the target. This
    avoids sorting the documents, and each task shuffles at most 256 partial sums per pattern.
    """
    cutoffs = {}
    pending = [(pattern, 0, words) for pattern, words in target_words.items()]
    digit_window = Window.partitionBy("pattern").orderBy("digits")
    remaining_bits = _DRAW_BITS
    while pending:
        targets = create_small_table(
            hashed.sparkSession, pending, "pattern string, known long, goal long"
        )
        matches_prefix = shiftright("draw", remaining_bits) == col("known")
        remaining_bits -= _DIGIT_BITS
        boundary_buckets = (
            hashed.join(targets, "pattern")
            .filter(matches_prefix)
            .groupBy(
                "pattern", "goal", shiftright("draw", remaining_bits).alias("digits")
            )
            .agg(
                *sum_columns("size"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn(
                "goal", col("goal") - F.sum("size").over(digit_window) + col("size")
            )
            .filter("goal >= 0 and goal < size")
            .collect()
        )
        pending = [
            (row.pattern, row.digits, row.goal)
            for row in boundary_buckets
            if row.low < row.high
        ]
        cutoffs |= {
            row.pattern: row.low + (2 * row.goal >= row.size)
            for row in boundary_buckets
        }
    return cutoffs
