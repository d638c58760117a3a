"""Ordinal regression model of toxicity severity, trained on labelled documents.

Features are words and their stems (proper prefixes), which generalise to word forms not seen in
training. Feature counts are capped but not normalised by text length, so padding a text cannot
lower its score. Sampling and feature selection run in Spark; the model is then fitted on the
driver using the resulting small matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    lit,
    log,
    xxhash64,
    zeroifnull,
)

from wiretally.functions.columns import sum_columns
from wiretally.llm.batches import (
    to_list_array,
    apply_batch_udf,
    limit_arrow_batch_size,
    list_parent_indices,
    text_or_empty,
)
from wiretally.llm.ordinal import fit_cumulative_logit, sigmoid
from wiretally.storage.scratch import ScratchTable, scratch_scope

_STEM_LENGTHS = range(3, 9)
_MIN_TOXIC_EXAMPLES = 2
_MAX_OCCURRENCES = 4
# Multiples of the toxicity threshold at which a text's score reaches grades 2 and 3.
_EVIDENCE_PER_GRADE = np.array([2, 4])
_SEVERITY_SCHEMA = "struct<expected_severity: double, p_toxic: double, grade: int>"


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights and the thresholds between ascending `grades`. Grade 0 is non-toxic."""

    weights: dict[str, float]
    thresholds: list[float]
    grades: list[int]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's expected grade, probability of a grade above 0, and median grade."""
        scores = _linear_scores(
            _feature_indices(list(self.weights), texts), list(self.weights.values())
        )
        p_at_least = sigmoid(scores[:, None] - np.r_[-np.inf, self.thresholds, np.inf])
        probabilities = p_at_least[:, :-1] - p_at_least[:, 1:]
        grades = np.array(self.grades, np.int32)
        median = grades[(p_at_least[:, 1:] >= 0.5).sum(axis=1)]
        columns = [probabilities @ grades, probabilities @ (grades > 0), median]
        return pa.StructArray.from_arrays(
            columns, ["expected_severity", "p_toxic", "grade"]
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 2_000,
    penalty: float = 0.3,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a seeded sample of at most `max_examples` labelled documents.

    `labels` has `doc_id` and either a non-negative integer `grade` or a binary `toxic` (0 or 1).
    With binary labels, an initial fit scores the examples. Toxic examples then get grade 1 if they
    score below twice the toxicity threshold, grade 2 if below four times, and grade 3 otherwise.

    Null labels and ids are ignored. Duplicate ids and texts are deduplicated, keeping the highest
    grade. With no examples, the model predicts non-toxic for every text.
    """
    is_graded = "grade" in labels.columns
    grade = col("grade" if is_graded else "toxic").cast("int")
    grades_df = labels.groupBy("doc_id").agg(F.max(grade).alias("grade")).dropna()
    sample_df = grades_df.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        max_examples
    )
    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    deduplicated_df = (
        texts_df.join(broadcast(sample_df), "doc_id").groupBy("text").max("grade")
    )
    with scratch_scope(documents.sparkSession):
        examples = ScratchTable(
            deduplicated_df.toDF("text", "grade"),
            all=F.count("*"),
            toxic=count_if(col("grade") > 0),
        )
        features = _select_features(examples, max_features)
        feature_indices, grades = _collect_training_matrix(
            examples.rows, features, max_examples
        )
    model = _fit_model(features, feature_indices, grades, penalty)
    if is_graded or not model.weights:
        return model
    scores = _linear_scores(
        feature_indices, [model.weights.get(feature, 0) for feature in features]
    )
    severity = 1 + np.digitize(
        scores, max(model.thresholds[0], 1) * _EVIDENCE_PER_GRADE
    )
    return _fit_model(
        features, feature_indices, np.where(grades > 0, severity, 0), penalty
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `expected_severity`, `p_toxic`, the median `grade`, and `toxic` (p_toxic >= `threshold`).

    Full texts are scored row by row, without a shuffle. Null texts are treated as empty.
    """
    scored_df = documents.withColumn(
        "toxic", _predict_severity(documents.sparkSession, model)
    )
    fields = {
        name: col("toxic")[name] for name in scored_df.schema["toxic"].dataType.names
    }
    return scored_df.withColumns({**fields, "toxic": fields["p_toxic"] >= threshold})


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would flag as toxic, leaving the rest unchanged."""
    return documents.filter(
        _predict_severity(documents.sparkSession, model)["p_toxic"] < threshold
    )


def _predict_severity(spark: SparkSession, model: ToxicityModel) -> Column:
    return apply_batch_udf(
        spark, text_or_empty(), _SEVERITY_SCHEMA, lambda: model.predict
    )


def _extract_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's row index and vocabulary index, and the vocabulary's features by type.

    Whole-word features have a trailing space. A stem is null if the word is too short for it.
    """
    word_lists = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+")
    words = word_lists.flatten().cast(pa.string()).dictionary_encode()
    vocabulary = words.dictionary
    whole_words = pc.binary_join_element_wise(vocabulary, "", " ")
    lengths = pc.utf8_length(vocabulary)
    stems = [
        pc.if_else(
            pc.greater(lengths, n), pc.utf8_slice_codeunits(vocabulary, 0, n), None
        )
        for n in _STEM_LENGTHS
    ]
    return (
        list_parent_indices(word_lists),
        words.indices.to_numpy(),
        pa.concat_arrays([whole_words, *stems]),
    )


def _row_feature_pairs(
    rows: np.ndarray, word_ids: np.ndarray, feature_ids: pa.Array, repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, feature) pairs, each at most `repeats` times. Null feature ids are skipped."""
    ids_by_word = (
        feature_ids.fill_null(-1).to_numpy().reshape(1 + len(_STEM_LENGTHS), -1)
    )
    has_feature = (ids_by_word >= 0).any(axis=0)[word_ids]
    matched_ids = ids_by_word[:, word_ids[has_feature]]
    pairs = np.sort((rows[has_feature] << 32 | matched_ids)[matched_ids >= 0])
    exceeds_limit = pairs == np.r_[[-1] * repeats, pairs][: len(pairs)]
    return np.divmod(pairs[~exceeds_limit], 1 << 32)


def _feature_indices(known: list[str], texts: pa.Array) -> pa.ListArray:
    """Return the indices in `known` of each text's features, up to `_MAX_OCCURRENCES` times each."""
    rows, word_ids, features = _extract_word_features(texts)
    feature_ids = pc.index_in(features, pa.array(known, pa.string()))
    rows, matched_ids = _row_feature_pairs(
        rows, word_ids, feature_ids, _MAX_OCCURRENCES
    )
    return to_list_array(
        matched_ids.astype(np.int32), np.bincount(rows, minlength=len(texts))
    )


def _linear_scores(feature_indices: pa.ListArray, weights: list[float]) -> np.ndarray:
    matched_weights = np.array(weights, float)[feature_indices.flatten().to_numpy()]
    return np.bincount(
        list_parent_indices(feature_indices), matched_weights, len(feature_indices)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, word_ids, features = _extract_word_features(batch["text"])
        features = features.dictionary_encode()
        rows, matched_ids = _row_feature_pairs(
            rows, word_ids, features.indices, repeats=1
        )
        toxic_ids = matched_ids[batch["grade"].to_numpy()[rows] > 0]
        names = features.dictionary
        counts = [
            np.bincount(ids, minlength=len(names)) for ids in (matched_ids, toxic_ids)
        ]
        yield pa.record_batch([names, *counts], ["feature", "texts", "toxic"])


def _select_features(examples: ScratchTable, limit: int) -> list[str]:
    """Select the features most associated with toxic texts, ranked by log-likelihood ratio."""
    prior = (examples.metrics["toxic"] + 0.5) / (examples.metrics["all"] + 1)
    text_count = col("texts")
    toxic_count = col("toxic")

    def llr_term(count: Column, probability: float) -> Column:
        return zeroifnull(count * log(count / text_count / probability))

    limit_arrow_batch_size(examples.rows.sparkSession)
    top_features_df = (
        examples.rows.mapInArrow(
            _count_features, "feature string, texts long, toxic long"
        )
        .groupBy("feature")
        .agg(*sum_columns("texts", "toxic"))
        .filter(
            (toxic_count >= _MIN_TOXIC_EXAMPLES) & (toxic_count > prior * text_count)
        )
        .orderBy(
            desc(
                llr_term(toxic_count, prior)
                + llr_term(text_count - toxic_count, 1 - prior)
            ),
            "feature",
        )
        .limit(limit)
    )
    return _drop_redundant_stems(
        {row.feature: row.texts for row in top_features_df.collect()}
    )


def _drop_redundant_stems(doc_frequencies: dict[str, int]) -> list[str]:
    """Drop stems that have the same document frequency as a longer feature with that prefix."""
    redundant_stems = {
        feature[:length]
        for feature, frequency in doc_frequencies.items()
        for length in _STEM_LENGTHS
        if length < len(feature.rstrip())
        and doc_frequencies.get(feature[:length]) == frequency
    }
    return [feature for feature in doc_frequencies if feature not in redundant_stems]


def _collect_training_matrix(
    examples: DataFrame, features: list[str], max_examples: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Collect each example's feature indices and grade to the driver, in a deterministic order."""
    feature_indices = apply_batch_udf(
        examples.sparkSession,
        col("text"),
        "array<int>",
        lambda: partial(_feature_indices, features),
    )
    training_df = examples.select(
        xxhash64("text").alias("order"), feature_indices.alias("present"), "grade"
    )
    table = training_df.orderBy("order").limit(max_examples).toArrow()
    return table["present"].combine_chunks(), table["grade"].to_numpy()


def _fit_model(
    features: list[str],
    feature_indices: pa.ListArray,
    grades: np.ndarray,
    penalty: float,
) -> ToxicityModel:
    distinct_grades, levels = np.unique(grades, return_inverse=True)
    if len(distinct_grades) < 2:
        return ToxicityModel({}, [], distinct_grades.tolist() or [0])
    weights, thresholds = fit_cumulative_logit(
        feature_indices, levels, len(features), penalty
    )
    nonzero_weights = {
        feature: weight for feature, weight in zip(features, weights.tolist()) if weight
    }
    return ToxicityModel(nonzero_weights, thresholds.tolist(), distinct_grades.tolist())
