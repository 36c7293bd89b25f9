import os
import random
import re
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.errors import SettingsError
from gustline.llm import chunked_bpe
from gustline.llm.byte_bpe import (
    STABLE_UNICODE_BLOCKS,
    Decoder,
    Encoder,
    load_vocabulary,
)
from gustline.llm.jobs import bpe_round_trip
from tests.llm.support import (
    create_documents_df,
    random_text,
    sha256,
    read_document_texts,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0　᠎'slé1.😀漢\x00",
    " ",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def joiner(vocabulary):
    return chunked_bpe.ChunkJoiner(vocabulary)


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40),
    st.sets(st.integers(0, 80), max_size=8),
)
def test_chunked_encoding_matches_reference_for_any_boundaries(
    tokenizer, encoder, joiner, fragments, boundaries
):
    text = "".join(fragments)
    data, boundaries = text.encode(), sorted(
        {len(text[:offset].encode()) for offset in boundaries}
    )
    chunks = [
        {
            "start": start,
            "end": end,
            "ids": encoder.encode(data[start:end].decode()).tobytes(),
        }
        for start, end in pairwise(boundaries)
    ]
    assert joiner.encode(data, chunks).tolist() == encode_with_reference(
        tokenizer, text
    )


def test_encoder_matches_reference_on_stable_unicode_blocks(
    tokenizer, vocabulary, encoder
):
    assert vocabulary.n_ranked == 50_256
    characters = re.findall(
        f"[{STABLE_UNICODE_BLOCKS}]", "".join(map(chr, range(0x10000)))
    )
    text = "".join(f" a{c}'s 1{c}1  {c}." for c in characters)
    assert encoder.encode(text).tolist() == encode_with_reference(tokenizer, text)
    merges_only_encoder = Encoder(replace(vocabulary, n_ranked=0))
    assert merges_only_encoder.encode(text[:50_000]).tolist() == encode_with_reference(
        tokenizer, text[:50_000]
    )


@pytest.mark.parametrize("unit", [" ", "a", "ab  \n", "漢", "\U00031350 x"])
def test_encoder_matches_reference_on_long_repeated_text(tokenizer, encoder, unit):
    for text in (unit * 6_000, unit * 30_000 + "x y", unit * 200_000):
        assert encoder.encode(text).tolist() == encode_with_reference(tokenizer, text)


def test_decoder_matches_reference_on_arbitrary_token_ids(tokenizer, vocabulary):
    rng = random.Random(0)
    sequences = [
        rng.choices(range(limit), k=n) for n in range(60) for limit in (256, 50_257)
    ]
    sequences.append([50_256])
    expected = tokenizer.decode_batch(sequences, skip_special_tokens=False)
    assert Decoder(vocabulary).decode(pa.array([[1], *sequences, None])[1:]) == [
        *expected,
        "",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(SettingsError, match="no byte-level BPE"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_preserves_shared_passages_and_edge_cases(
    spark, tokenizer, vocabulary
):
    rng = random.Random(1)
    passage = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=3000))
    texts = [random_text(rng, n) + passage[n:] for n in range(40)] + [passage] * 40
    texts += [
        None,
        "",
        random_text(rng, 100_000) + passage,
        "same id",
        "same id",
        "other text",
        "no id",
    ]
    ids = [*range(len(texts) - 4), 900, 900, 900, None]
    encoded_df = chunked_bpe.encode_documents(
        create_documents_df(spark, texts, ids), vocabulary, chunk_bytes=32
    )
    actual = map(tuple, chunked_bpe.decode_documents(encoded_df, vocabulary).collect())
    expected = [
        (doc_id, encode_with_reference(tokenizer, text), text or "")
        for doc_id, text in zip(ids, texts)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_shared_passage_is_encoded_once(spark, vocabulary, monkeypatch):
    n_encoded_chars = spark.sparkContext.accumulator(0)

    class CountingEncoder(Encoder):
        def encode(self, text):
            n_encoded_chars.add(len(text))
            return super().encode(text)

    monkeypatch.setattr(chunked_bpe, "Encoder", CountingEncoder)
    rng = random.Random(2)
    passage = random_text(rng, 5000)
    texts = [f"{random_text(rng, n)} {passage}" for n in range(50)]
    chunked_bpe.encode_documents(
        create_documents_df(spark, texts), vocabulary
    ).collect()
    assert len(passage) < n_encoded_chars.value < 0.2 * sum(map(len, texts))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        chunked_bpe.encode_documents(create_documents_df(spark, []), vocabulary).count()
        == 0
    )


def test_round_trip_job_matches_reference_on_sample_data(spark, tokenizer, sample_dir):
    expected = []
    for doc_id, text in read_document_texts(sample_dir).items():
        ids = np.array(encode_with_reference(tokenizer, text), "<u4")
        expected.append((doc_id, len(ids), sha256(ids.tobytes()), sha256(text)))
    assert sorted(map(tuple, bpe_round_trip(spark, sample_dir).collect())) == sorted(
        expected
    )
