"""Compute digests of formatted conversations to verify that formatting preserves their content."""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.llm.chat import parse_turns, unescape

DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_tokens long, n_attachments long"
)


def digest_conversations(segments_df: DataFrame) -> DataFrame:
    """Compute counts and digests of each conversation's turns and of the text in its loss spans.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. Digests use only
    the formatted text and its spans. SHA-256 is sequential, so a single task reads all segments of
    a conversation, but it holds only one batch in memory at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(DIGESTS_SCHEMA))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(rows, lambda r: r["conv_id"])
        )
        for digest_batch in batched(digests, 4096):
            yield pa.RecordBatch.from_pylist(list(digest_batch), schema)

    sorted_df = segments_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("block"), "piece"
    )
    return sorted_df.mapInArrow(digest_partition, DIGESTS_SCHEMA)


def _digest_conversation(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = Counter(loss_chars=0)
    for segment in segments:
        for turn in parse_turns(segment["text"]):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            counts["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(segment["text"])
        counts["n_tokens"] += segment["n_tokens"]
        counts["n_attachments"] += len(segment["attachments"])
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **digests, **counts}
