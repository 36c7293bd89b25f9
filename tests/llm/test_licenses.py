import random
import re

import pytest

from gustline.llm.jobs import license_scan
from gustline.llm.license_templates import BASE_PHRASES, NOTICES
from gustline.llm.licenses import scan_licenses
from tests.llm.support import (
    create_documents_df,
    get_physical_plan,
    random_text,
    random_words,
    read_document_texts,
)


def tokenize_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def build_expected_report(doc_id, text):
    words = tokenize_words(text)
    matches = [
        (pos, label)
        for label, phrase in (
            (label, tokenize_words(phrase)) for label, phrase in BASE_PHRASES
        )
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(starts), first, last, labels


def spans(spark, texts, **options):
    rows = (
        scan_licenses(create_documents_df(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(s.label, s.first_word, s.last_word, s.coverage) for s in row.spans]
        for row in rows
    ]


def test_counts_every_phrase_occurrence(spark, tmp_path):
    texts = [
        "MIT license mit\x00LICENSE_mit-license",
        "mit mit license license, the GNU General\nPublic 'License'; Apache\\License",
        "MİT license, mit\xa0license, submit license, mit licensed, general license public, mit",
        "license",
        f"{random_text(random.Random(0), 200_000)} apache license",
        "mit license " * 3000,
        "...",
        "",
        None,
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(license_scan(spark, str(tmp_path)).collect())
    assert [row[:6] for row in rows] == [
        build_expected_report(*row) for row in enumerate(texts)
    ]
    assert [row.n_base for row in rows] == [3, 3, 0, 0, 1, 3000, 0, 0, 0]
    assert [row.score for row in rows] == [1, 1, 0, 0, 1, 1, 0, 0, 0]


def test_merges_neighbouring_diagonals_and_verifies_spans(spark):
    rng = random.Random(1)
    notice = random_words(rng, 40)
    cases = [
        ["before", *notice],
        [*notice[:12], "three", "more", "words", *notice[12:25], *notice[27:]],
        [*notice, *notice],
        [*notice[:20], *random_words(rng, 9), *notice[20:]],
        [
            word
            for pos in range(0, 40, 8)
            for word in notice[pos + 4 : pos + 8] + notice[pos : pos + 4]
        ],
        notice[:23],
    ]
    actual = spans(
        spark, [" ".join(words) for words in cases], templates=[("x", " ".join(notice))]
    )
    assert actual == [
        [("x", 1, 40, 1.0)],
        [("x", 0, 40, pytest.approx(0.95))],
        [("x", 0, 39, 1.0), ("x", 40, 79, 1.0)],
        [],
        [],
        [],
    ]


def test_each_notice_matches_only_its_own_label(spark):
    actual = spans(spark, [text.replace("\n", "\n * ") for _, text in NOTICES])
    assert [{span[0] for span in doc_spans} for doc_spans in actual] == [
        {label} for label, _ in NOTICES
    ]


def test_handles_duplicate_ids_null_ids_and_empty_inputs(spark):
    docs_df = create_documents_df(
        spark, ["MIT License", "MIT License", "none", "CC BY-NC"], [1, 1, 1, None]
    )
    rows = scan_licenses(docs_df).orderBy("doc_id", "n_words").collect()
    actual = [(row.doc_id, [span.label for span in row.spans]) for row in rows]
    assert actual == [(None, ["cc-by-nc"]), (1, []), (1, ["mit"])]
    assert scan_licenses(docs_df.limit(0)).count() == 0
    assert spans(spark, ["MIT License"], templates=[("blank", " ")]) == [[]]


def test_job_scans_sample_data_without_python_udfs(spark, sample_dir):
    report_df = license_scan(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(report_df)
    )
    rows = sorted(report_df.collect())
    expected = sorted(
        build_expected_report(*row) for row in read_document_texts(sample_dir).items()
    )
    assert [row[:6] for row in rows] == expected
    assert all(
        {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")} for row in rows
    )
