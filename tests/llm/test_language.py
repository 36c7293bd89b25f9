import random
import zlib
from dataclasses import replace

import numpy as np
import pytest

from gustline.llm import language
from gustline.llm.jobs import language_id
from gustline.sources.tables import create_local_dataframe
from tests.llm.support import (
    create_documents_df,
    get_physical_plan,
    random_text,
    read_rows,
)

# Alphabets for three synthetic languages.
ALPHABETS = {"front": "abcdefgh", "back": "ghstuvwx", "greek": "αβγδεζηθ"}


def create_labelled_df(spark, extra_rows=()):
    rng = random.Random(0)
    rows = [
        (random_text(rng, 30, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for _ in range(40)
    ]
    return create_local_dataframe(
        spark, [*rows, *extra_rows], "text string, lang string"
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "front"), ("abc", None), ("123", "digits"), ("", "empty")]
    return language.train_language_model(
        create_labelled_df(spark, invalid_rows), n_steps=150
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = language.LanguageModel.random(("a", "b", "c"), 2, rng)
    model = language.LanguageModel(
        model.languages, *(p.astype(float) for p in model.parameters)
    )
    windows = rng.integers(0, 40, (5, language.WINDOW_BYTES))
    labels = np.array([0, 1, 2, 0, 1])
    param_names = ["embeddings", "filters", "filter_bias", "output", "output_bias"]
    for name, gradient in zip(
        param_names, model.gradients(windows, labels), strict=True
    ):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        perturbed = (
            replace(model, **{name: getattr(model, name) + sign * step})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            -np.log(m.probabilities(windows)[range(5), labels]).mean()
            for m in perturbed
        )
        assert (loss_plus - loss_minus) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.02
        )


def test_training_preserves_filter_widths(model):
    widths = np.count_nonzero(model.filters, axis=0) // language.EMBEDDING_DIM
    assert sorted(set(widths)) == list(language.FILTER_WIDTHS)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    rng = random.Random(1)
    long_text = random_text(rng, 20_000, ALPHABETS["front"]) + random_text(
        rng, 80_000, ALPHABETS["back"]
    )
    texts = [long_text, "αβγ", "αβγ", None, "", "12 + 3 = ½ €"]
    docs_df = create_documents_df(spark, texts, [None, 1, 1, 2, 3, 4])
    rows = language.identify_language(docs_df, model).orderBy("doc_id").collect()
    assert model.languages == ("back", "front", "greek")
    assert [row.lang_pred for row in rows] == [
        "back",
        "greek",
        "greek",
        "und",
        "und",
        "und",
    ]
    assert [row.score for row in rows] == pytest.approx([0.8, 1, 1, 0, 0, 0], abs=0.03)
    assert {row.result for row in rows} == {"mine"}

    filtered_df = language.filter_by_language(docs_df, model, min_score=0.9)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [(row.doc_id, row.score) for row in filtered_df.collect()] == [
        (1, "mine")
    ] * 2
    assert (
        get_physical_plan(filtered_df).split("Initial Plan")[0].count("ArrowEvalPython")
        == 1
    )


def test_window_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        language._sample_windows(create_labelled_df(spark).repartition(n), 30, 0)
        for n in (1, 7)
    ]
    assert samples[0] == samples[1]
    assert 15 < len(samples[0]) <= 30


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = language.train_language_model(create_labelled_df(spark).limit(0))
    assert (
        language.identify_language(create_documents_df(spark, ["abc"]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        language.identify_language(create_documents_df(spark, []), model).count() == 0
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    rows = language_id(spark, sample_dir).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
