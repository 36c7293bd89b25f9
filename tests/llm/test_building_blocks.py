import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gustline.llm.arrays import merge_spans
from gustline.llm.batches import iter_text_slices
from gustline.llm.components import connected_components
from gustline.llm.hashing import mix64, rolling_hashes
from gustline.llm.lookup import FingerprintLookup
from gustline.llm.words import Words
from gustline.sources.scratch import Workspace
from gustline.sources.tables import create_local_dataframe
from tests.llm.support import split_on_whitespace

TEXTS = st.lists(st.none() | st.text("ab\x00é \t\n\x1c\xa0", max_size=40), max_size=6)


def decode_words(words: Words) -> list[str]:
    return [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]


@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_text_boundaries(texts):
    words = Words.between_blanks(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_on_whitespace(text) for text in texts]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    assert decode_words(words) == sum(expected, [])
    pairs = set(zip(decode_words(words), words.hashes().tolist()))
    assert (
        len(pairs) == len(set(decode_words(words))) == len(set(words.hashes().tolist()))
    )


def test_normalization_lowercases_and_strips_punctuation():
    words = Words.normalised(pa.array(["«Ça» va—“BIEN”, 2x?\xa0Ñ", None]))
    assert decode_words(words) == ["ça", "va", "bien", "2x", "ñ"]


@given(st.lists(st.integers(1, 2), min_size=1, max_size=80), st.integers(1, 37))
def test_rolling_hashes_match_iff_windows_match(values, width):
    hashes = rolling_hashes(mix64(np.array(values, np.uint64)), width).tolist()
    windows = [tuple(values[start : start + width]) for start in range(len(values))]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_merges_adjacent_and_overlapping_spans_within_each_group():
    spans = np.array([(1, 5, 7), (0, 4, 9), (0, 0, 4), (0, 10, 11), (1, 0, 9)])
    assert np.column_stack(merge_spans(*spans.T)).tolist() == [
        [0, 0, 9],
        [0, 10, 11],
        [1, 0, 9],
    ]


@given(TEXTS)
def test_text_slices_contain_each_text_exactly_once(texts):
    slices = list(iter_text_slices(pa.array(texts, pa.string()), 50))
    assert [
        text for _, text_slice in slices for text in text_slice.to_pylist()
    ] == texts


def test_composite_fingerprints_sharing_one_hash_are_counted_separately():
    lookup = FingerprintLookup("test", 1, n_hashes=2)
    shard = pa.table({"shard": pa.array([0], pa.int32())})
    entries = np.random.default_rng(0).integers(0, 3, (2, 200)).astype(np.uint64)
    counts = lookup.counts(lookup._reply(lookup.request(shard, entries)), entries)
    pairs = list(zip(*entries.tolist()))
    assert counts.tolist() == [Counter(pairs)[pair] for pair in pairs]


@pytest.mark.parametrize("share", [10, 1000])
def test_connected_components_handles_shuffled_path_star_and_self_loop(
    spark, monkeypatch, share
):
    monkeypatch.setattr("gustline.llm.components.LINKS_PER_TASK", share)
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(100, 150)),
        (7000, 7000),
        (999, 100),
    ]
    with Workspace(spark, "test") as workspace:
        edges_df = create_local_dataframe(spark, edges, "a long, b long").repartition(9)
        roots = dict(connected_components(edges_df, len(edges), workspace).collect())
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 150), 999], 100
    )
