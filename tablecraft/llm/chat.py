"""Format conversations as training text with a loss mask, using vectorized byte operations.

Each turn has five segments: header start, role, header end, text and end-of-turn marker. Cumulative
offsets are computed from the segment lengths for a whole batch, and each column of segments is then
scattered into one preallocated Arrow buffer. This avoids string concatenation.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablecraft.llm.batches import (
    byte_buffer,
    from_byte_buffer,
    map_in_slices,
    build_list_array,
    lengths_to_offsets,
)
from tablecraft.llm.documents import filter_by_keys
from tablecraft.operators.ordering import with_positions
from tablecraft.scratch import checkpoint

# Larger conversations exceed any model's context window and are split into parts of this size.
PART_BYTES = 4 << 20

_TURN_BYTES = 64
_SLICE_BYTES = 2 << 20
_ESCAPE = "\\"
_FORMATTED_SCHEMA = (
    "struct<text: string, loss_spans: array<struct<start: long, end: long>>>"
)
_SUMMARY_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``header_start``, role, ``header_end``, text, ``turn_end``.

    The control strings are these markers, stripped of surrounding whitespace, and the ``reserved``
    strings. Roles and texts are escaped by doubling backslashes and inserting a backslash after the
    first character of each control string. This prevents turn injection and is reversible.
    """

    header_start: str = "<|"
    header_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in self.controls:
            overlaps = any(
                control.endswith(control[:size]) for size in range(1, len(control))
            )
            if len(control) < 2 or _ESCAPE in control or overlaps:
                raise ValueError(
                    f"{control!r} cannot be escaped, so it cannot be a control string"
                )

    @property
    def controls(self) -> list[str]:
        """The control strings, which never occur in escaped text."""
        markers = [self.header_start, self.header_end, self.turn_end, *self.reserved]
        return [marker.strip() for marker in markers]

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes and control strings, treating nulls as empty strings."""
        texts = pc.replace_substring(texts.fill_null(""), _ESCAPE, 2 * _ESCAPE)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + _ESCAPE + control[1:]
            )
        return texts

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` for a single string."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        markers = map(re.escape, [self.header_start, self.header_end, self.turn_end])
        turns = re.findall("(.*?)".join(markers), formatted, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    def assemble(self, conversations: pa.ListArray) -> pa.StructArray:
        """Build the formatted ``text`` and its ``loss_spans`` for each list of turns."""
        turns = conversations.flatten()
        roles = self.escape(turns.field("role"))
        texts = self.escape(turns.field("text"))
        markers = (self.header_start, self.header_end, self.turn_end)
        header_start, header_end, turn_end = (
            pa.repeat(marker, len(turns)) for marker in markers
        )
        segments = [header_start, roles, header_end, texts, turn_end]

        sources = list(map(byte_buffer, segments))
        output_offsets = lengths_to_offsets(
            np.column_stack([np.diff(offsets) for _, offsets in sources])
        )
        buffer = pa.allocate_buffer(output_offsets[-1])
        output = np.frombuffer(buffer, np.uint8)
        for column, (data, offsets) in enumerate(sources):
            shifts = output_offsets[column : -1 : len(segments)] - offsets[:-1]
            output[np.repeat(shifts, np.diff(offsets)) + np.arange(len(data))] = data
        conv_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
        text = from_byte_buffer(
            buffer, output_offsets[conv_offsets * len(segments)], pa.large_string()
        )

        char_counts = np.column_stack([pc.utf8_length(segment) for segment in segments])
        turn_starts = lengths_to_offsets(char_counts.sum(axis=1))
        conv_starts = np.repeat(turn_starts[conv_offsets[:-1]], np.diff(conv_offsets))
        ends = turn_starts[1:] - conv_starts - len(self.turn_end)
        spans = pa.StructArray.from_arrays(
            [ends - char_counts[:, -2], ends], ["start", "end"]
        )
        is_trained = pc.is_in(
            turns.field("role"), pa.array(self.trained_roles, pa.string())
        )
        loss_spans = build_list_array(
            spans.filter(is_trained),
            lengths_to_offsets(np.array(is_trained))[conv_offsets],
        )
        return pa.StructArray.from_arrays(
            [text.cast(pa.string()), loss_spans], ["text", "loss_spans"]
        )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``text`` rows as one ``text`` per conversation.

    ``loss_spans`` are half-open code point ranges, one for each text of a trained role. A
    conversation larger than ``part_bytes`` is split at turn boundaries into rows flagged as
    ``divided`` and ordered by ``part``, so no task holds all of it. Others have a single part 0.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Duplicate rows are kept. A
    null role or text is treated as empty, and rows with a null ID form one conversation. Other
    columns are ignored.
    """
    df = turns_df.select(
        "conv_id", isnull("turn").alias("unnumbered"), "turn", "role", "text"
    )
    sort_columns = df.columns[1:]
    turn_bytes = octet_length(concat_ws("", "role", "text")) + _TURN_BYTES
    sizes_df = df.groupBy("conv_id").agg(F.sum(turn_bytes).alias("size"))
    large_ids_df = checkpoint(
        sizes_df.where(col("size") > part_bytes).select("conv_id")
    )

    def collect_turns(subset_df: DataFrame, divided: bool) -> DataFrame:
        sorted_turns = sort_array(collect_list(struct(*sort_columns))).alias("turns")
        return (
            subset_df.groupBy("conv_id", "part")
            .agg(sorted_turns)
            .withColumn("divided", lit(divided))
        )

    unsplit_df = df.withColumn("part", lit(0).cast("long"))
    if large_ids_df.isEmpty():
        parts_df = collect_turns(unsplit_df, divided=False)
    else:
        # Checkpointed row IDs break ties, so even duplicate rows can be spread across tasks.
        helper_columns = {"size": turn_bytes, "number": monotonically_increasing_id()}
        large_df = checkpoint(
            filter_by_keys(df, col("conv_id"), large_ids_df).withColumns(helper_columns)
        )
        positions_df = with_positions(
            large_df, [*sort_columns, "number"], ["conv_id"], weight="size"
        )
        split_df = positions_df.withColumn(
            "part", floor(col("weight_before") / part_bytes)
        )
        unsplit_df = filter_by_keys(
            unsplit_df, col("conv_id"), large_ids_df, listed=False
        )
        parts_df = collect_turns(unsplit_df, divided=False).union(
            collect_turns(split_df, divided=True)
        )

    formatted = map_in_slices(
        "turns", lambda: template.assemble, _FORMATTED_SCHEMA, _SLICE_BYTES
    )
    parts_df = parts_df.withColumn("formatted", formatted)
    return parts_df.select("conv_id", "part", "divided", "formatted.*")


def summarize_formatted_conversations(
    formatted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute counts and checksums of formatted conversations for validation against the input.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is order-dependent, so
    all parts of a split conversation are streamed through a single task.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(_SUMMARY_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for batch in batches for row in batch.to_pylist())
        conversations = groupby(parts, key=lambda part: part["conv_id"])
        summaries = (
            {"conv_id": key} | _summarize_conversation(group, template)
            for key, group in conversations
        )
        while chunk := list(islice(summaries, 1000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    unsplit_df = formatted_df.where(~col("divided"))
    split_df = formatted_df.where("divided")
    sorted_df = split_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return unsplit_df.mapInArrow(summarize, schema).union(
        sorted_df.mapInArrow(summarize, schema)
    )


def _summarize_conversation(parts: Iterator[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
