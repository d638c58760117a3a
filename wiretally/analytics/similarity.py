"""Jaccard similarity self-join to find sources that contact nearly the same destinations.

Most pairs are pruned without being compared:

1. Identical destination sets, such as those of a fleet of devices, are deduplicated before joining.
2. With destinations sorted by ascending frequency, two similar sets must overlap in their prefixes
   (prefix filtering; Xiao et al., 2008). Very common destinations thus generate no candidates.
3. If a set contains only common destinations, even its prefix consists of hot keys. Sets join on
   a hot destination only if they also match in a MinHash LSH band (Broder, 1997).
4. Candidates are filtered by set size and a small bitmap signature (Sandes et al., 2020).
5. Exact intersection sizes are computed only for the remaining candidates.

Only step 3 can produce false negatives: 1 in 200 at the threshold, and far fewer above it. A set is
never collected into a single row or task, so scanners with millions of destinations are supported.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from wiretally.functions import ipv4
from wiretally.functions.columns import bitmap_agg
from wiretally.operators.flows import with_numbered_ends
from wiretally.operators.skew import tiled_join
from wiretally.storage.scratch import ScratchTable, materialize

_BITMAP_WORDS = 2
_TIERS_PER_DOUBLING = 4
_TIER_SPLITS = 32
_HASHES_PER_BAND = 3
_LSH_FALSE_NEGATIVE_RATE = 1 / 200
# A destination is a hot key if it appears in the short prefix of more than this many sets.
_CROWD = 200


def find_similar_sources(
    flows: DataFrame, min_jaccard: Fraction = Fraction(1, 2), min_destinations: int = 10
) -> DataFrame:
    """Return source pairs whose destination sets have Jaccard similarity >= `min_jaccard`."""
    edges = materialize(with_numbered_ends(flows.select("src", "dst").distinct()))
    sources = materialize(
        _summarize_sets(edges).filter(col("size") >= min_destinations)
    )
    sets = materialize(
        sources.groupBy("set_id", "size", "bitmap").agg(
            F.min("src").alias("src"), count("*").alias("sources")
        )
    )
    elements = edges.join(sets.select("src"), "src")
    keyed_prefixes = _with_join_keys(
        _build_prefixes(elements, sets, min_jaccard), edges, min_jaccard
    )
    candidates = _generate_candidate_pairs(keyed_prefixes, min_jaccard)
    similar_pairs = _count_intersections(candidates, edges, sets).filter(
        _meets_threshold(col("shared"), col("union"), min_jaccard)
    )
    identical_pairs = sets.filter("sources > 1").select(
        "set_id", "set_id", "size", "size"
    )
    return _expand_to_source_pairs(
        materialize(similar_pairs.union(identical_pairs)), sources
    )


def _summarize_sets(edges: DataFrame) -> DataFrame:
    """Compute the `size`, 128-bit hash and `bitmap` signature of each source's destination set."""
    bit_position = pmod(F.hash("dst"), lit(64 * _BITMAP_WORDS))
    return edges.groupBy("src").agg(
        count("*").alias("size"),
        array(*(bit_xor(xxhash64(lit(seed), "dst")) for seed in (1, 2))).alias(
            "set_id"
        ),
        array(*bitmap_agg(bit_position, _BITMAP_WORDS)).alias("bitmap"),
    )


def _build_prefixes(
    elements: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return each set's least frequent destinations, flagging those in its `short` prefix.

    The long prefix finds all smaller matching sets, and the short prefix all larger ones.
    Destinations are bucketed into a bounded number of frequency tiers, and a prefix includes its
    last tier in full.
    """
    frequency_bucket = floor(log2(count("*")) * _TIERS_PER_DOUBLING)
    tiers = elements.groupBy("dst").agg(
        (
            frequency_bucket * _TIER_SPLITS + pmod(F.hash("dst"), lit(_TIER_SPLITS))
        ).alias("tier")
    )
    tiered_elements = materialize(elements.join(materialize(tiers), "dst"))
    suffix_window = Window.partitionBy("src").orderBy(desc("tier"))
    suffix_size, size = col("rest"), col("size")
    prefix_tiers = (
        tiered_elements.groupBy("src", "tier")
        .count()
        .withColumn("rest", F.sum("count").over(suffix_window))
        .join(sets, "src")
        .filter(_meets_threshold(suffix_size, size, min_jaccard))
        .withColumn(
            "short",
            _meets_threshold(suffix_size, size, 2 * min_jaccard / (1 + min_jaccard)),
        )
    )
    prefixes = tiered_elements.join(prefix_tiers, ["src", "tier"])
    return materialize(prefixes.select("dst", "src", "size", "bitmap", "short"))


def _with_join_keys(
    prefixes: DataFrame, edges: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Add the join `key`: the destination, or one key per LSH band for hot destinations."""
    set_counts = prefixes.filter("short").groupBy("dst").count()
    hot_keys = ScratchTable(
        set_counts.filter(col("count") > _CROWD), destinations=count("*")
    )
    keyed_by_dst = prefixes.withColumn("key", col("dst"))
    if not hot_keys.metrics["destinations"]:
        return keyed_by_dst
    hot_prefixes = prefixes.join(hot_keys.rows, "dst", "left_semi")
    bands = _compute_lsh_bands(
        edges.join(hot_prefixes, "src", "left_semi"), min_jaccard
    )
    band_key = explode(transform("bands", lambda band: xxhash64("dst", band)))
    keyed_by_band = (
        materialize(hot_prefixes.join(bands, "src"))
        .withColumn("key", band_key)
        .drop("bands")
    )
    return keyed_by_dst.join(hot_keys.rows, "dst", "left_anti").unionByName(
        keyed_by_band
    )


def _compute_lsh_bands(edges: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Compute enough MinHash `bands` per source to stay within `_LSH_FALSE_NEGATIVE_RATE`."""
    band_mismatch_prob = max(
        1 - min_jaccard**_HASHES_PER_BAND, _LSH_FALSE_NEGATIVE_RATE
    )
    num_bands = math.ceil(
        math.log(_LSH_FALSE_NEGATIVE_RATE) / math.log(band_mismatch_prob)
    )
    min_hashes = [
        F.min(xxhash64("band", lit(n), "dst")) for n in range(_HASHES_PER_BAND)
    ]
    return (
        edges.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("src", "band")
        .agg(xxhash64(*min_hashes).alias("value"))
        .groupBy("src")
        .agg(collect_list("value").alias("bands"))
    )


def _meetings(keyed_prefixes: DataFrame) -> DataFrame:
    """Join short prefixes (`small`) to long prefixes (`large`), with one row per shared key."""
    summary = struct("size", "src", "bitmap")
    short_prefixes = keyed_prefixes.filter("short").select(
        "key", summary.alias("small")
    )
    return tiled_join(
        short_prefixes, keyed_prefixes.select("key", summary.alias("large")), ["key"]
    )


def _generate_candidate_pairs(
    keyed_prefixes: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    small, large = col("small"), col("large")
    # The Hamming distance between the bitmaps is a lower bound on the symmetric difference size.
    xor_words = (
        small.bitmap[i].bitwiseXOR(large.bitmap[i]) for i in range(_BITMAP_WORDS)
    )
    min_diff = greatest(sum(map(bit_count, xor_words)), large["size"] - small["size"])
    size_sum = small["size"] + large["size"]
    return (
        _meetings(keyed_prefixes)
        .filter(
            (small < large)
            & _meets_threshold(size_sum - min_diff, size_sum + min_diff, min_jaccard)
        )
        .select(
            small.src.alias("small"), large.src.alias("large"), size_sum.alias("both")
        )
        .distinct()
    )


def _count_intersections(
    candidates: DataFrame, edges: DataFrame, sets: DataFrame
) -> DataFrame:
    set_ids = sets.select("src", "set_id")
    return (
        candidates.join(edges.toDF("small", "dst"), "small")
        .join(edges.toDF("large", "dst"), ["large", "dst"])
        .groupBy("small", "large", "both")
        .agg(count("*").alias("shared"))
        .join(set_ids.toDF("small", "set_a"), "small")
        .join(set_ids.toDF("large", "set_b"), "large")
        .select(
            "set_a", "set_b", "shared", (col("both") - col("shared")).alias("union")
        )
    )


def _expand_to_source_pairs(set_pairs: DataFrame, sources: DataFrame) -> DataFrame:
    members = sources.select("set_id", "src")
    pairs_with_src_a = tiled_join(members.toDF("set_a", "a"), set_pairs, ["set_a"])
    return (
        tiled_join(members.toDF("set_b", "b"), pairs_with_src_a, ["set_b"])
        .filter((col("set_a") != col("set_b")) | (col("a") < col("b")))
        .select(
            ipv4.to_dotted_quad(least("a", "b")).alias("src_a"),
            ipv4.to_dotted_quad(greatest("a", "b")).alias("src_b"),
            col("shared").alias("shared_destinations"),
            (col("shared") / col("union")).alias("jaccard"),
        )
    )


def _meets_threshold(part: Column, total: Column, threshold: Fraction) -> Column:
    return part * threshold.denominator >= total * threshold.numerator
