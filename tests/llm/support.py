"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from gustline.sources.tables import create_local_dataframe

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "shard row result others score ids bands words matches start class_id found".split()
)


def create_documents_df(spark, texts, ids=None):
    """Create a three-partition DataFrame of `texts`, with extra columns to test name collisions."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    ).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def random_words(rng: random.Random, count: int, letters: str = string.ascii_lowercase):
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, letters: str = string.ascii_lowercase
) -> str:
    return " ".join(random_words(rng, count, letters))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_document_texts(data_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
