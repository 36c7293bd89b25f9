"""Format multimodal conversations (text, images, audio and documents) as training text.

A turn is a list of typed content parts. A visitor flattens them in order: text is escaped, and
every other part is replaced with a placeholder. Each placeholder's URI and expanded token count are
recorded as attachment metadata.

    <turn role="user">Is 1 &lt; 2 here? <image/></turn>
    <turn role="assistant">Yes.</turn>

All control strings contain angle brackets and escaped text never does, so content cannot inject a
turn or a placeholder, and the text round-trips exactly through `parse_turns`.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.llm.byte_bpe import Encoder, Vocabulary

# Fields that do not apply to a part's `kind` may be null or missing.
PARTS_SCHEMA = (
    "array<struct<kind: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>>"
)
SEGMENTS_SCHEMA = (
    "conv_id long, block long, piece int, n_turns long, text string, n_tokens long, "
    "loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<turn: long, kind: string, uri: string, start: long, n_tokens: long>>"
)

_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
_TURN_RE = re.compile(r'<turn role="([^>]*)">(.*?)</turn>\n', re.DOTALL)
_PLACEHOLDER_RE = re.compile(r"<(\w+)/>")


@dataclass(frozen=True)
class ChatTemplate:
    """Settings for the roles included in the loss and the token count of each placeholder."""

    loss_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    longest_image_side: int = 1568
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    unknown_size_tokens: int = 256


class Turn(NamedTuple):
    """A parsed turn. `parts` holds (kind, text) pairs, with empty text for non-text parts."""

    role: str
    parts: list[tuple[str, str]]

    @property
    def text(self) -> str:
        return "".join(text for _, text in self.parts)


def escape(text: str) -> str:
    for character, entity in _ESCAPES.items():
        text = text.replace(character, entity)
    return text


def unescape(text: str) -> str:
    for character, entity in reversed(_ESCAPES.items()):
        text = text.replace(entity, character)
    return text


def parse_turns(formatted_text: str) -> Iterator[Turn]:
    """Parse formatted text into turns. Adjacent text parts are merged."""
    for role, content in _TURN_RE.findall(formatted_text):
        splits = enumerate(_PLACEHOLDER_RE.split(content))
        parts = [
            (part, "") if i % 2 else ("text", unescape(part))
            for i, part in splits
            if part
        ]
        yield Turn(unescape(role), parts)


def with_text_parts(turns_df: DataFrame) -> DataFrame:
    """Add a `parts` column that wraps each turn's `text` in a single text part."""
    return turns_df.withColumn(
        "parts", expr("array(struct('text' AS kind, string(text) AS text))")
    )


def format_conversations(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = 1024,
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Convert (conv_id, turn, role, parts) rows into segments of formatted `text`.

    Each segment has `n_turns`, `loss_spans` as code point offsets, ordered `attachments`, and
    `n_tokens` with every placeholder expanded. The loss mask covers the text parts of `loss_roles`.

    Only very large conversations span multiple segments. Turns are partitioned into blocks of
    `block_turns` turn numbers, and a piece ends after the turn in which it reaches `segment_chars`.
    Sort the segments by `block` (nulls last) and `piece` to reconstruct the conversation.

    Null turn numbers sort last, ties are broken by role and then content, and duplicate rows are
    kept. A null role or text is treated as empty, null parts are skipped, and rows with a null id
    form one conversation. Parts of unknown kind become generic attachments. Extra columns are
    ignored. Empty input returns an empty DataFrame.
    """
    schema = to_arrow_schema(StructType.fromDDL(SEGMENTS_SCHEMA))

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        buffer, n_chars = [], 0
        for segment in _build_segments(rows, vocabulary, template, segment_chars):
            buffer.append(segment)
            n_chars += len(segment["text"])
            if n_chars >= segment_chars:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, n_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    normalized_df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"bigint(turn) div {block_turns} AS block",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "parts",
    )
    sorted_df = normalized_df.repartition("conv_id", "block").sortWithinPartitions(
        *map(asc_nulls_last, normalized_df.columns)
    )
    return sorted_df.mapInArrow(format_partition, SEGMENTS_SCHEMA)


def _build_segments(
    rows: Iterable[dict],
    vocabulary: Vocabulary,
    template: ChatTemplate,
    segment_chars: int,
) -> Iterator[dict]:
    encoder = Encoder(vocabulary)
    for (conv_id, block), turns in groupby(
        rows, lambda row: (row["conv_id"], row["block"])
    ):
        builder = _SegmentBuilder(template, encoder)
        piece = 0
        for turn in turns:
            if builder.n_chars >= segment_chars:
                yield {
                    "conv_id": conv_id,
                    "block": block,
                    "piece": piece,
                    **builder.result(),
                }
                builder = _SegmentBuilder(template, encoder)
                piece = piece + 1
            builder.visit_turn(turn)
        yield {"conv_id": conv_id, "block": block, "piece": piece, **builder.result()}


class _SegmentBuilder:
    """Visitor that builds one segment from ordered turns and their parts."""

    def __init__(self, template: ChatTemplate, encoder: Encoder):
        self._template, self._encoder = template, encoder
        self._pieces = []
        self._loss_spans = []
        self._attachments = []
        self._turn = None
        self._n_turns = 0
        self.n_chars = 0
        self._visits = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }

    def visit_turn(self, turn: dict) -> None:
        self._turn = turn
        self._n_turns += 1
        self._write(f'<turn role="{escape(turn["role"])}">')
        for part in filter(None, turn["parts"] or []):
            self._visits.get(part["kind"], self.visit_other)(part)
        self._write("</turn>\n")

    def visit_text(self, part: dict) -> None:
        start = self.n_chars
        self._write(escape(part.get("text") or ""))
        if self._turn["role"] in self._template.loss_roles and self.n_chars > start:
            self._loss_spans.append({"start": start, "end": self.n_chars})

    def visit_image(self, part: dict) -> None:
        """Attach an image, counting one token per patch after downscaling to the size limit."""
        sides = [_get_part_size(part, "width"), _get_part_size(part, "height")]
        n_tokens = 0
        if all(sides):
            target_side = min(self._template.longest_image_side, max(sides))
            divisor = self._template.patch_pixels * max(sides)
            n_tokens = math.prod(
                math.ceil(side * target_side / divisor) for side in sides
            )
        self._attach("image", part, n_tokens)

    def visit_audio(self, part: dict) -> None:
        rate = self._template.audio_tokens_per_second
        self._attach("audio", part, math.ceil(_get_part_size(part, "seconds") * rate))

    def visit_document(self, part: dict) -> None:
        """Attach a document, counting tokens for its page images and any extracted text."""
        page_tokens = _get_part_size(part, "pages") * self._template.tokens_per_page
        self._attach(
            "document",
            part,
            page_tokens + len(self._encoder.encode(part.get("text") or "")),
        )

    def visit_other(self, part: dict) -> None:
        self._attach("attachment", part, 0)

    def result(self) -> dict:
        text = "".join(self._pieces)
        n_tokens = sum(
            len(self._encoder.encode(part)) for part in _PLACEHOLDER_RE.split(text)[::2]
        )
        return {
            "n_turns": self._n_turns,
            "text": text,
            "n_tokens": n_tokens
            + sum(attachment["n_tokens"] for attachment in self._attachments),
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
        }

    def _attach(self, kind: str, part: dict, n_tokens: int) -> None:
        self._attachments.append(
            {
                "turn": self._turn["turn"],
                "kind": kind,
                "uri": part.get("uri"),
                "start": self.n_chars,
                "n_tokens": n_tokens or self._template.unknown_size_tokens,
            }
        )
        self._write(f"<{kind}/>")

    def _write(self, text: str) -> None:
        self._pieces.append(text)
        self.n_chars += len(text)


def _get_part_size(part: dict, field: str) -> float:
    """Return the given size field, or 0 if it is missing or out of range."""
    value = part.get(field)
    return value if value is not None and 0 < value < 2**31 else 0
