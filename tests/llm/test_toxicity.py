"""Tests for ordinal toxicity grading on held-out data. The insults used here are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    data_dir,
    make_documents_df,
    random_words,
    table,
)
from tests.support import collect_multiset
from wiretally.llm import queries
from wiretally.llm.ordinal import fit_cumulative_logit
from wiretally.llm.toxicity import drop_toxic, score_toxicity, train_toxicity


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(9)
    weights = [2.0, 0.0, 1.0, 3.0]
    thresholds = [1.0, 2.5, 4.0]
    feature_matrix = rng.random((20_000, 4)) < 0.3
    levels = np.digitize(
        feature_matrix @ weights + rng.logistic(size=len(feature_matrix)), thresholds
    )
    feature_indices = pa.array([np.flatnonzero(row) for row in feature_matrix])
    fitted = fit_cumulative_logit(feature_indices, levels, features=4, penalty=0.1)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.1)


def test_classifies_held_out_documents_accurately(spark):
    folder = data_dir("sf0.1")
    documents_df, labels_df = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    is_held_out = pmod(F.hash("doc_id"), lit(4)) == 0
    model = train_toxicity(documents_df, labels_df.filter(~is_held_out))
    assert model.grades == [0, 1, 2, 3] and model.thresholds == sorted(model.thresholds)
    truth_df = labels_df.filter(is_held_out).select(
        "doc_id", col("toxic").alias("truth")
    )
    confusion = collect_multiset(
        score_toxicity(documents_df.join(truth_df, "doc_id"), model), "truth", "toxic"
    )
    # About 5% of documents labelled toxic are junk text with no toxic words left, limiting recall.
    assert confusion[1, True] >= 0.85 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, True] <= 0.01 * confusion[0, False]


def test_custom_grades_generalize_to_unseen_word_forms_and_long_texts(spark):
    insults = {0: "", 2: "grumpkin", 5: "snarkbag"}
    grades = [0, 0, 2, 5] * 60
    texts = [
        " ".join([*random_words(20, i), insults[grade] + "abcdefg"[i % 7]])
        for i, grade in enumerate(grades)
    ]
    label_rows = [*enumerate(grades), (None, 5), (0, None), (3, 0)]
    labels_df = table(spark, label_rows, "doc_id long, grade int")
    model = train_toxicity(make_documents_df(spark, texts), labels_df)
    test_texts = [*EDGE_CASE_TEXTS, "Grumpkins!", EDGE_CASE_TEXTS[-1] + "(snarkbagz)"]
    actual = collect_by_id(
        score_toxicity(make_documents_df(spark, test_texts), model),
        "grade",
        "expected_severity",
    )
    expected = [*[0] * len(EDGE_CASE_TEXTS), 2, 5]
    assert actual == {
        i: (grade, pytest.approx(grade, abs=0.3)) for i, grade in enumerate(expected)
    }
    filtered_df = drop_toxic(
        make_documents_df(spark, ["fine", "fine", "snarkbags", None], [1, 1, 2, None]),
        model,
    )
    assert collect_multiset(filtered_df, "text", "toxic") == {
        ("fine", "mine"): 2,
        (None, "mine"): 1,
    }


@pytest.mark.parametrize("labelled", [[], [(0, 0), (1, 0)], [(0, 0), (1, 0), (2, 1)]])
def test_predicts_non_toxic_without_usable_positive_examples(spark, labelled):
    documents_df = make_documents_df(spark, ["a", "b", None])
    model = train_toxicity(
        documents_df, table(spark, labelled, "doc_id long, toxic int")
    )
    assert collect_multiset(score_toxicity(documents_df, model), "toxic", "grade") == {
        (False, 0): 3
    }
