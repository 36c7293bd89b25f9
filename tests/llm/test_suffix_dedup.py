import math
import random
import re

import pytest

from gustline.llm import prefix_doubling, suffix_dedup
from gustline.llm.jobs import suffix_dedup as suffix_dedup_job
from gustline.sources.scratch import Workspace
from gustline.sources.tables import create_local_dataframe
from tests.llm.support import (
    create_documents_df,
    random_text,
    sha256,
    read_document_texts,
)


def find_duplicate_spans_by_brute_force(rows, min_length):
    """For each (doc_id, bytes) row, yield the maximal spans covered by substrings seen in a lower doc_id."""
    rows, first_doc_ids = [
        (math.inf if doc_id is None else doc_id, data) for doc_id, data in rows
    ], {}
    for doc_id, data in sorted(rows):
        for pos in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[pos : pos + min_length], doc_id)
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - min_length + 1):
            if first_doc_ids[data[pos : pos + min_length]] < doc_id:
                duplicate_mask[pos : pos + min_length] = b"x" * min_length
        yield [run.span() for run in re.finditer(b"x+", duplicate_mask)]


def remove_spans(data, spans):
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def assert_matches_brute_force(spark, texts, ids, min_length, **options):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in zip(ids, texts)]
    expected = [
        (
            doc_id,
            len(data),
            sum(end - start for start, end in spans),
            spans,
            remove_spans(data, spans),
        )
        for (doc_id, data), spans in zip(
            rows, find_duplicate_spans_by_brute_force(rows, min_length)
        )
    ]
    result_df = suffix_dedup.remove_repeated_bytes(
        create_documents_df(spark, texts, ids), min_length, **options
    )
    actual = [
        (*row[:3], list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_offsets_double_until_min_length_is_covered():
    assert prefix_doubling.doubling_offsets(50) == (8, [8, 16, 18])
    assert prefix_doubling.doubling_offsets(64) == (8, [8, 16, 32])
    assert prefix_doubling.doubling_offsets(3) == (3, [0])


def test_prefix_doubling_handles_skewed_pair_spanning_tasks_and_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_doubling, "PAIRS_PER_TASK", 5_000)
    monkeypatch.setattr(prefix_doubling, "MAX_TASKS", 4)
    rng = random.Random(0)
    rows = [
        (rng.randrange(200), bytes(rng.choices(b"ab", [30, 1], k=400)))
        for _ in range(300)
    ]
    pieces = [(piece_id, *row) for piece_id, row in enumerate(rows)]
    with Workspace(spark, "test") as workspace:
        pieces_df = create_local_dataframe(
            spark, pieces, "piece_id long, doc_id long, bytes binary"
        )
        actual = prefix_doubling.find_duplicate_spans(
            pieces_df, 50, workspace
        ).collect()
    expected = enumerate(find_duplicate_spans_by_brute_force(rows, 50))
    assert sorted(map(tuple, actual)) == [
        (piece_id, *span) for piece_id, spans in expected for span in spans
    ]


@pytest.mark.parametrize("length", [5, 19])
def test_removes_dense_repeats_across_shards(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("a\x00é", [5, 1, 3], k=rng.randint(0, 150)))
        for _ in range(80)
    ]
    assert_matches_brute_force(spark, texts, range(-40, 40), length, shard_bytes=4000)


def test_handles_duplicates_edits_long_texts_and_edge_cases(spark):
    rng = random.Random(1)
    page = random_text(rng, 900)
    at_threshold = random_text(rng, 20)[:50]
    below_threshold = random_text(rng, 20)[:49]
    texts = [
        f"{random_text(rng, 2)}{page[n : n + 300]}{random_text(rng, 2)}"
        for n in range(200)
    ]
    texts += [
        page,
        page,
        page[:2000] + "€" + page[2001:],
        random_text(rng, 50_000) + page,
    ]
    texts += [
        at_threshold,
        f"<{at_threshold}>",
        below_threshold,
        below_threshold,
        f"<{below_threshold}>",
    ]
    texts += ["z" * 20_000, "z" * 60, random_text(rng, 30) * 3, None, ""]
    duplicate = random_text(rng, 40)
    ids = [*range(len(texts)), 900, 900, None, None]
    assert_matches_brute_force(
        spark, [*texts, duplicate, duplicate, duplicate, random_text(rng, 40)], ids, 50
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        suffix_dedup.remove_repeated_bytes(create_documents_df(spark, [])).count() == 0
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (doc_id, text.encode())
        for doc_id, text in read_document_texts(sample_dir).items()
    ]
    expected = [
        (
            doc_id,
            len(data),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(remove_spans(data, spans)),
        )
        for (doc_id, data), spans in zip(
            rows, find_duplicate_spans_by_brute_force(rows, 50)
        )
    ]
    assert sorted(map(tuple, suffix_dedup_job(spark, sample_dir).collect())) == sorted(
        expected
    )
