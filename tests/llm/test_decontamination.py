import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gustline.llm import latent
from gustline.llm.jobs import benchmark_contamination
from gustline.llm.word_index import WeightIndex
from gustline.llm.words import Words
from gustline.sources.tables import create_local_dataframe
from tests.llm.support import (
    create_documents_df,
    random_words,
    read_rows,
    read_document_texts,
    with_conflicting_columns,
)


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "item_id long, text string, answer string")
    )


def test_distributed_svd_matches_dense_svd(spark):
    rng = random.Random(0)
    vocabulary = random_words(rng, 30)
    texts = [" ".join(rng.choices(vocabulary[: 5 + n % 26], k=32)) for n in range(200)]
    query = Words.normalised(pa.array([" ".join(vocabulary[10:20])]))
    space = latent.fit_latent_space(
        create_documents_df(spark, texts), query.hashes(), query.counts, rank=30
    )

    def count_terms(words):
        return np.bincount(
            space.terms[latent.hashes_to_slots(words.hashes())],
            minlength=len(space.idf),
        )

    term_counts = np.array(
        [count_terms(Words.normalised(pa.array([text]))) for text in texts]
    )
    doc_frequencies = np.count_nonzero(term_counts, axis=0)
    assert space.idf[1:] == pytest.approx(
        np.log(201 / (doc_frequencies[1:] + 1)) + 1, rel=1e-5
    )
    corpus_tfidf = term_counts * space.idf
    query_tfidf = count_terms(query) * space.idf
    matrix = [
        *corpus_tfidf / np.sqrt(doc_frequencies @ space.idf**2),
        query_tfidf / np.linalg.norm(query_tfidf),
    ]
    _, singular_values, basis = np.linalg.svd(matrix, full_matrices=False)
    assert space.singular_values == pytest.approx(singular_values[:30], rel=1e-2)
    assert abs(space.vectors[:, 0]) == pytest.approx(
        abs(basis[0]) * space.idf, abs=1e-3
    )


@given(
    st.lists(
        st.lists(st.integers(1, 29), min_size=1, max_size=9), min_size=1, max_size=5
    ),
    st.lists(st.integers(0, 29), max_size=80),
    st.sampled_from([0.2, 0.5, 1.0]),
)
def test_index_finds_all_windows_meeting_weight_threshold(
    queries, doc_terms, min_fraction
):
    idf = np.arange(30, dtype=np.float32)
    starts = np.arange(0, len(doc_terms), 2)
    index = WeightIndex.of(
        np.concatenate(queries), np.array([*map(len, queries)]), idf, min_fraction
    )
    candidates = set(zip(*index.windows(np.array(doc_terms, int), starts, 4)))
    for query_idx, query in enumerate(queries):
        for window_idx, start in enumerate(starts):
            window = doc_terms[max(start - len(query), 0) : start + 4 + len(query)]
            if sum(term for term in query if term in window) >= min_fraction * sum(
                query
            ):
                assert (window_idx, query_idx) in candidates


def test_job_flags_only_documents_quoting_benchmark_items(spark, sample_dir):
    items = read_rows(sample_dir, "benchmark")
    texts = read_document_texts(sample_dir)
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item["text"] in text for item in items)
    }
    rows = benchmark_contamination(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert len(rows) == len(texts)
    assert exact_match_ids and exact_match_ids <= flagged_ids
    snippets = [
        item["text"][offset : offset + 40] for item in items for offset in (0, 40)
    ]
    assert all(
        any(snippet in texts[doc_id] for snippet in snippets) for doc_id in flagged_ids
    )
