"""Format conversations for training with a chat template, reversible escaping and a loss mask."""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lapwright.functions.sorting import asc_nulls_last
from lapwright.llm.chat_layouts import LAYOUTS, Layout, normalize_turns
from lapwright.operators.ordering import with_running_total
from lapwright.sources.scratch import stage

_DIGEST_SCHEMA = pa.schema(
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
    """Template that renders each turn as ``start``, role, ``message``, text and ``end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of any
    delimiter or ``reserved`` token. This is reversible and prevents content from opening or closing a turn.
    """

    start: str = "<|start|>"
    message: str = "<|message|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        special_tokens = (self.start, self.message, self.end, *self.reserved)
        token_start_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        )
        return F.regexp_replace(text, rf"\\|{token_start_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted string back into its turns (role and text)."""

        def parse_turn(segment: Column) -> Column:
            role = F.substring_index(segment, self.message, 1)
            text = F.substring_index(
                F.substring_index(segment, self.message, -1), self.end, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.filter(
                F.split(formatted, re.escape(self.start)), lambda segment: segment != ""
            ),
            parse_turn,
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate and unescape the text covered by the loss spans."""
        span_texts = F.transform(
            loss_spans,
            lambda span: formatted.substr(
                span["start"] + 1, span["stop"] - span["start"]
            ),
        )
        return self.unescape(F.array_join(span_texts, ""))


def group_conversation_parts(
    turns_df: DataFrame, turns_per_part: int = 64
) -> DataFrame:
    """Group turns (``conv_id``, ``turn``, ``role``, ``text``) into a ``messages`` array per conversation ``part``.

    Rows are ordered by turn, role and text, nulls last, and duplicates are kept. Null roles and texts become empty
    strings, and a null ID forms its own group. Turns are numbered across tasks, so conversations of any length can be
    split into parts of ``turns_per_part`` turns. A part serialized as JSON is a valid record for ``format_chats``.
    Other columns are ignored.
    """
    staged_df = stage(
        turns_df.select(
            "conv_id",
            "turn",
            "role",
            "text",
            F.monotonically_increasing_id().alias("row"),
        )
    )
    numbered_df = with_running_total(
        staged_df, ["conv_id"], asc_nulls_last("turn", "role", "text", "row"), F.lit(1)
    )
    indexed_message = F.struct(
        "before", F.struct("role", F.col("text").alias("content")).alias("message")
    )
    grouped = numbered_df.fillna("", ["role", "text"]).groupBy(
        "conv_id", F.expr(f"before DIV {turns_per_part} AS part")
    )
    return grouped.agg(
        F.sort_array(F.collect_list(indexed_message))["message"].alias("messages")
    )


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> DataFrame:
    """Normalize each JSON ``record`` with ``normalize_turns`` and add ``formatted`` and ``loss_spans`` columns.

    Loss spans are zero-based code point ranges that cover the trained role's texts, excluding delimiters. Both
    columns are null for a record without turns and overwrite input columns of the same name. A conversation too long
    for one row can be split into several records, whose formatted strings concatenate to that of the full
    conversation. Empty input produces empty output.
    """

    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.start),
            template.escape(turn["role"]),
            F.lit(template.message),
        )
        is_trained = turn["role"] == template.trained_role
        return F.struct(
            header.alias("head"),
            template.escape(turn["text"]).alias("body"),
            is_trained.alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["head"])
        stop = start + F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct((stop + len(template.end)).alias("at"), spans.alias("spans"))

    initial_acc = F.struct(F.lit(0), F.array()).cast(
        "struct<at: long, spans: array<struct<start: long, stop: long>>>"
    )
    turn_strings = F.transform(
        "formatted",
        lambda turn: F.concat(turn["head"], turn["body"], F.lit(template.end)),
    )
    loss_spans = F.aggregate("formatted", initial_acc, accumulate_spans)["spans"]
    chats_df = normalize_turns(records.drop("formatted", "loss_spans"), layouts)
    chats_df = chats_df.withColumn("formatted", F.transform("turns", render_turn))
    return chats_df.withColumns(
        {"formatted": F.array_join(turn_strings, ""), "loss_spans": loss_spans}
    )


def audit_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted records (``conv_id``, ``part``) and compute counts and digests for each conversation.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated. ``loss_sha256`` hashes the unescaped
    text covered by the loss spans. Parts are hashed incrementally in order, so a full conversation is never collected.
    Ties on part number are broken by content, and records that matched no layout contribute nothing.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts_df = chats_df.fillna({"formatted": ""}).withColumn(
        "turns", template.parse(F.col("formatted"))
    )
    parsed_df = parts_df.select(
        F.col("conv_id").cast("long"),
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        F.coalesce(
            template.trained_text(F.col("formatted"), F.col("loss_spans")), F.lit("")
        ).alias("trained"),
        F.length("formatted").alias("chars"),
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "lines", "trained"
    )
    return sorted_df.mapInArrow(_compute_digests, from_arrow_schema(_DIGEST_SCHEMA))


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hash.update(part["lines"].encode())
            loss_hash.update(part["trained"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["trained"])
            formatted_chars += part["chars"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    parts = (row for batch in batches for row in batch.to_pylist())
    rows = (
        digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while chunk := list(islice(rows, 4096)):
        yield pa.record_batch(list(zip(*chunk)), schema=_DIGEST_SCHEMA)
