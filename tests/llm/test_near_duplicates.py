import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gustline.llm.dart_minhash import Shingles, compute_signatures
from gustline.llm.jobs import near_duplicates
from gustline.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    create_documents_df,
    random_text,
    random_words,
    split_on_whitespace,
    read_document_texts,
)


def cluster_by_brute_force(texts: dict[int, str | None]) -> dict[int, int]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_on_whitespace((text or "").lower())
        shingles[doc_id] = Counter(
            tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))
        )
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if cluster_ids[a] != cluster_ids[b] and not shingles[a].keys().isdisjoint(
            shingles[b]
        ):
            if (
                5 * (shingles[a] & shingles[b]).total()
                >= 4 * (shingles[a] | shingles[b]).total()
            ):
                low, high = sorted([cluster_ids[a], cluster_ids[b]])
                cluster_ids = {
                    member: low if root == high else root
                    for member, root in cluster_ids.items()
                }
    return cluster_ids


def replace_random_words(rng, words, n_edits):
    positions = rng.sample(range(len(words)), n_edits)
    return [
        random_text(rng, 1) if pos in positions else word
        for pos, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    ("first", "second", "similarity"),
    [
        ("a", "a b", 1 / 2),
        ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90, 1 / 9),
        ("a " * 1000, "a " * 800, 0.8),
        (
            " ".join(map(str, range(30_000))),
            " ".join(map(str, range(10_000, 40_000))),
            1 / 2,
        ),
        ("a", "b", 0),
    ],
    ids=["tiny", "weights", "heavy", "long", "disjoint"],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(
    first, second, similarity
):
    shingles = [Shingles.of(pa.array([text]), 1) for text in (first, second)]
    assert shingles[0].similarity(shingles[1]) == pytest.approx([similarity])
    match_rate = np.mean(
        compute_signatures(shingles[0], 2048) == compute_signatures(shingles[1], 2048)
    )
    assert match_rate == pytest.approx(similarity, abs=0.035)


def test_parity_hamming_distance_is_bounded_by_symmetric_difference():
    rng = random.Random(0)
    original = random_words(rng, 100) * 2
    texts = [" ".join(replace_random_words(rng, original, n % 20)) for n in range(200)]
    a = Shingles.of(pa.array(texts), 5)
    b = Shingles.of(pa.array(texts[::-1]), 5)
    symmetric_diff = (a.sizes + b.sizes) * (1 - a.similarity(b)) / (1 + a.similarity(b))
    hamming_distance = np.bitwise_count(
        (a.parities(16) ^ b.parities(16)).view(np.uint64)
    ).sum(axis=1)
    assert (
        np.all(hamming_distance <= symmetric_diff + 1e-6)
        and hamming_distance.sum() > 0.6 * symmetric_diff.sum()
    )


def test_signatures_are_independent_of_batching():
    texts = [random_text(random.Random(n), 3**n) for n in range(8)]
    unbatched = [
        compute_signatures(Shingles.of(pa.array([text]), 5), 128)[0] for text in texts
    ]
    assert np.array_equal(
        compute_signatures(Shingles.of(pa.array(texts), 5), 128), unbatched
    )


def test_clustering_matches_brute_force_on_edit_chains_variants_and_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr("gustline.llm.near_duplicates.TILE_SIDE", 10)
    rng = random.Random(0)
    edit_chain = [random_words(rng, 100)]
    for _ in range(15):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    unseen_original = random_words(rng, 150)
    boilerplate = random_words(rng, 100)
    variants = [
        replace_random_words(rng, unseen_original, rng.randint(2, 4)) for _ in range(80)
    ]
    suffixes = [random_words(rng, rng.randint(5, 60)) for _ in range(70)]
    pages = [
        boilerplate + rng.choice(suffixes) + random_words(rng, n % 25)
        for n in range(120)
    ]
    boundary_doc = random_words(rng, 104)
    texts = [
        *edit_chain,
        *variants,
        *pages,
        *[edit_chain[3]] * 60,
        boundary_doc,
        boundary_doc[:84],
        boundary_doc[21:],
    ]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]

    clusters_df = cluster_near_duplicates(create_documents_df(spark, texts)).select(
        "doc_id", "class_id"
    )
    assert dict(clusters_df.collect()) == cluster_by_brute_force(dict(enumerate(texts)))


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    long_text = random_text(random.Random(1), 100_000)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (6, None),
        (7, ""),
        (8, " "),
        (9, "Too short"),
    ]
    rows += [
        (10, "too  SHORT"),
        (11, "twice"),
        (11, "twice"),
        (None, "twice"),
        (12, "too"),
    ]
    docs_df = create_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        3,
        6,
        9,
        11,
        12,
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample_data(spark, tiny_dir):
    expected = cluster_by_brute_force(read_document_texts(tiny_dir))
    actual = sorted(map(tuple, near_duplicates(spark, tiny_dir).collect()))
    assert actual == sorted(
        (doc_id, root, doc_id != root) for doc_id, root in expected.items()
    )
