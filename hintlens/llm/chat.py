"""Chat formatting for training, with a loss mask over the assistant's messages.

Formatting is vectorized per batch. NumPy computes the length and offset of every marker, role and
text, and each of those columns is scattered into one preallocated Arrow buffer.

Very long conversations are split into parts that are formatted by different tasks. Concatenating
their texts in ``part`` order gives the full formatted conversation.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    replace,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hintlens.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    readable,
    slice_by_size,
    struct_array,
)
from hintlens.operators.skew import LookupTable

# A part spans at most 2**10 turn numbers and is split further at roughly PART_BYTES bytes.
PART_TURN_BITS = 10
PART_BYTES = 4 << 20

_PART = (
    "n_turns BIGINT, text STRING, loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)
_DIGEST = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``separator``, text, ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each marker and each ``reserved`` special token. This prevents content from being interpreted
    as a control string. Removing each escaping backslash restores the original content.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        for control in self.controls:
            if len(control) < 2 or "\\" in control:
                raise ValueError(
                    f"{control!r} needs two characters or more, and no backslash"
                )
            if any(other[0] in control[1:] for other in self.controls):
                raise ValueError(
                    f"another control string could begin inside {control!r}"
                )
            if sum(other.startswith(control) for other in self.controls) > 1:
                raise ValueError(
                    f"{control!r} is the beginning of another control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, content: Column) -> Column:
        replacements = [
            ("\\", "\\\\"),
            *((control, f"{control[0]}\\{control[1:]}") for control in self.controls),
        ]
        return reduce(
            lambda text, pair: replace(text, *map(lit, pair)), replacements, content
        )

    @staticmethod
    def unescape(content: str) -> str:
        return re.sub(r"\\(.)", r"\1", content, flags=re.DOTALL)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn."""
        for turn in formatted.split(self.closing)[:-1]:
            role, text = turn.removeprefix(self.opening).split(self.separator)
            yield self.unescape(role), self.unescape(text)


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans`` using one shuffle.

    Loss spans are half-open code point ranges, relative to the start of the part, that cover the
    trained role's escaped text. Turns are sorted by ``turn`` (nulls last), role and text, and are
    not deduplicated. Null roles and texts become empty strings, rows with a null ``conv_id`` form
    one conversation, and text is never split or truncated. Empty input yields empty output.
    """
    bucketed = _bucket_turns(turns)
    window = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn_size = (
        octet_length("role")
        + octet_length("text")
        + len("".join(template.controls[:3]))
    )
    bucketed = bucketed.withColumn(
        "position", F.sum(turn_size).over(window) - turn_size
    )

    turn = struct(
        "position",
        template.escape(col("role")).alias("role"),
        template.escape(col("text")).alias("text"),
        (col("role") == template.trained_role).alias("trained"),
    )
    chunk_index = floor(col("position") / PART_BYTES).alias("piece")
    parts = bucketed.groupBy("conv_id", "stretch", chunk_index).agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def render_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            byte_offsets = lengths_to_offsets(
                pc.binary_length(batch.flatten().field("text")).to_numpy()
            )
            for row_slice in slice_by_size(
                np.diff(
                    byte_offsets[lengths_to_offsets(batch.value_lengths().to_numpy())]
                )
            ):
                yield _render_parts(batch[row_slice], template)

    formatted = arrow_udf(render_batches, _PART)("turns").alias("formatted")
    part = struct("stretch", "piece").alias("part")
    return parts.select("conv_id", part, formatted).select(
        "conv_id", "part", "formatted.*"
    )


def _bucket_turns(turns: DataFrame) -> DataFrame:
    turn_number = coalesce(col("turn").cast("bigint"), lit(np.iinfo(np.int64).max))
    return turns.select(
        col("conv_id").cast("bigint"),
        shiftright(turn_number, PART_TURN_BITS).alias("stretch"),
        turn_number.alias("turn"),
        readable("role").alias("role"),
        readable("text").alias("text"),
    )


def _render_parts(parts: pa.ListArray, template: ChatTemplate) -> pa.StructArray:
    turns = parts.flatten()
    n_turns = parts.value_lengths().to_numpy().astype(np.int64)
    opening, separator, closing = (
        pa.repeat(marker, len(turns)) for marker in template.controls[:3]
    )
    segments = [opening, turns.field("role"), separator, turns.field("text"), closing]
    turn_offsets = lengths_to_offsets(n_turns)
    segment_offsets = turn_offsets * len(segments)

    byte_lengths = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for column, segment in enumerate(segments):
        starts = byte_offsets[column : -1 : len(segments)]
        output[concat_ranges(starts, byte_lengths[:, column])] = get_bytes_and_offsets(
            segment
        )[0]
    offsets_buffer = pa.py_buffer(byte_offsets[segment_offsets])
    text = pa.LargeStringArray.from_buffers(len(parts), offsets_buffer, buffer)

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    char_starts = char_offsets[:-1].reshape(-1, len(segments))
    char_starts = (
        char_starts - np.repeat(char_offsets[segment_offsets[:-1]], n_turns)[:, None]
    )
    loss_mask = turns.field("trained").to_numpy(zero_copy_only=False)
    spans = struct_array(
        start=char_starts[loss_mask, -2], end=char_starts[loss_mask, -1]
    )
    spans = pa.ListArray.from_arrays(
        lengths_to_offsets(loss_mask)[turn_offsets].astype(np.int32), spans
    )
    return struct_array(n_turns=n_turns, text=text.cast(pa.string()), loss_spans=spans)


def digest_chats(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash each formatted conversation so that it can be audited against its source.

    ``turns_sha256`` covers each turn's role and text, both newline-terminated. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text under the loss mask. SHA-256 must be computed
    sequentially, so a single task streams all parts of a conversation, one batch at a time.
    """
    return _digest_within_partitions(parts.repartition("conv_id"), template)


def format_and_digest_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute the same result as :func:`format_chats` then :func:`digest_chats`, edge cases included.

    Most conversations are formatted and hashed within a single task. Only those that span multiple
    turn buckets are shuffled a second time.
    """
    bucketed = _bucket_turns(turns).withColumn("conversation", struct("conv_id"))
    bucket_flags = bucketed.groupBy("conv_id").agg(
        (F.min("stretch") < F.max("stretch")).alias("spread")
    )
    multi_bucket_keys = bucket_flags.where("spread").select(
        struct("conv_id").alias("conversation")
    )
    multi_bucket_keys = LookupTable(multi_bucket_keys, ["conversation"])
    single_bucket_parts, multi_bucket_parts = (
        format_chats(multi_bucket_keys.join_to(bucketed, how), template)
        for how in ("left_anti", "left_semi")
    )
    return _digest_within_partitions(single_bucket_parts, template).unionByName(
        digest_chats(multi_bucket_parts, template)
    )


def _digest_within_partitions(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute conversation digests. All ``parts`` of a conversation must be in one partition."""

    def digest_conversation(conv_id: int | None, conv_parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in conv_parts:
            formatted_chars += len(part["text"])
            for role, text in template.parse(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                text = template.unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(_DIGEST.names, values))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            digest_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        for digest_batch in batched(digests, 4096):
            yield pa.RecordBatch.from_pylist(list(digest_batch), _DIGEST)

    sorted_parts = parts.sortWithinPartitions("conv_id", "part").select(
        "conv_id", "text", "loss_spans"
    )
    return sorted_parts.mapInArrow(digest_partition, from_arrow_schema(_DIGEST))
