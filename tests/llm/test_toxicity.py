import random

import numpy as np
import pytest

from gustline.llm import toxicity
from gustline.llm.jobs import toxicity_scores
from gustline.sources.tables import create_local_dataframe
from tests.llm.support import (
    create_documents_df,
    random_text,
    read_rows,
    with_conflicting_columns,
)

# Synthetic test insults, mapped to misspellings that are absent from the training data.
INSULTS = {
    "blockhead": "bl0ckheadd",
    "nincompoop": "NINCOMPOOOPS",
    "tölpelhaft": "tölpelig",
}


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(0)
    labels = [int(n % 4 == 0) for n in range(400)]
    texts = [
        f"{random_text(rng, 20)} {rng.choice([*INSULTS]) * label} {random_text(rng, 9)}"
        for label in labels
    ]
    doc_labels = [
        *enumerate(labels),
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (400, 0),
        (3, 7),
        (999, 1),
    ]
    doc_labels = with_conflicting_columns(
        create_local_dataframe(spark, doc_labels, "doc_id long, toxic int")
    )
    return create_documents_df(spark, [*texts, None]), doc_labels


@pytest.fixture(scope="module")
def model(tables):
    return toxicity.train_toxicity_model(*tables)


def score_texts(spark, model, texts):
    rows = (
        toxicity.score_toxicity(create_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    return [row.score for row in rows]


def test_ngram_embeddings_generalise_to_unseen_misspellings(spark, model):
    rng = random.Random(1)
    assert (
        min(
            score_texts(
                spark, model, [f"{random_text(rng, 10)} {w}!" for w in INSULTS.values()]
            )
        )
        > 0.5
    )
    assert (
        max(score_texts(spark, model, [random_text(rng, 30) for _ in range(50)])) < 0.3
    )


def test_score_uses_full_text_and_falls_back_to_bias_without_words(spark, model):
    long_text = random_text(random.Random(2), 150_000)
    texts = [None, "", "?!", long_text, long_text + " blockhead" * 8000]
    null_score, empty_score, punctuation_score, clean_score, toxic_suffix_score = (
        score_texts(spark, model, texts)
    )
    assert 0 < null_score == empty_score == punctuation_score < 0.3
    assert clean_score < 0.3 < toxic_suffix_score
    assert score_texts(spark, model, []) == []


def test_weighted_sample_respects_size_limits_and_label_distribution(
    tables, monkeypatch
):
    monkeypatch.setattr(toxicity, "fit", lambda *sample, seed: sample)
    texts, labels, weights = toxicity.train_toxicity_model(*tables, max_rows=40)
    assert 38 <= len(texts) <= 40
    assert weights @ labels / weights.sum() == pytest.approx(0.25, abs=0.01)
    texts, _, _ = toxicity.train_toxicity_model(*tables, max_bytes=3000)
    assert 2500 < sum(len(text.encode()) for text in texts.to_pylist()) <= 3000


def test_model_is_independent_of_partitioning_and_duplicate_rows(tables, model):
    docs_df, labels_df = tables
    retrained = toxicity.train_toxicity_model(
        docs_df.union(docs_df).repartition(5), labels_df.union(labels_df)
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_model_trained_without_labels_predicts_non_toxic(spark, tables):
    model = toxicity.train_toxicity_model(tables[0], tables[1].limit(0))
    assert score_texts(spark, model, ["blockhead"])[0] < 0.01


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    rows = toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in rows
    )
    held_out_pairs = [
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert np.mean([predicted for label, predicted in held_out_pairs if label]) > 0.8
    assert (
        np.mean([predicted for label, predicted in held_out_pairs if not label]) < 0.03
    )
