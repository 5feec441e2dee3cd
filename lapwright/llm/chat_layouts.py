"""Normalize JSON records in various prompt, instruction and message layouts into a common turn schema.

A record's fingerprint is the hash of its nested field paths. Each distinct fingerprint is matched once against
the declared layouts, and the matching layout is applied with Spark's built-in JSON functions.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwright.sources.scratch import stage, stage_lookup

TURNS_TYPE = "array<struct<role: string, text: string>>"
_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class TurnSpec:
    """Extracts one turn with a fixed role from ``path``. Any text at ``more`` is appended after a blank line."""

    role: str
    path: str
    more: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        extra_texts = (
            [F.nullif(_get_at_path(record, self.more), F.lit(""))] if self.more else []
        )
        turns = F.array(
            _make_turn(
                F.lit(self.role),
                F.concat_ws("\n\n", _get_at_path(record, self.path), *extra_texts),
            )
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessagesSpec:
    """Extracts one turn per object in the array at ``path``. Roles in ``aliases`` are renamed; others are unchanged.

    A ``text`` path such as ``content[].text`` concatenates an array of content parts and also accepts a plain string.
    """

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        return [f"{self.path}[].{name}" for name in (self.role, self.text)]

    def turns(self, record: Column) -> Column:
        alias_map = F.create_map(*map(F.lit, chain(*self.aliases.items()))).cast(
            "map<string, string>"
        )
        content_field, _, part_field = self.text.partition("[].")
        content_type = "variant" if part_field else "string"

        def parse_message(message: Column) -> Column:
            text = (
                _concat_text_parts(message[content_field], part_field)
                if part_field
                else message[content_field]
            )
            return _make_turn(
                F.coalesce(
                    F.try_element_at(alias_map, message[self.role]), message[self.role]
                ),
                text,
            )

        messages = _get_at_path(
            record,
            self.path,
            f"array<struct<`{self.role}`: string, `{content_field}`: {content_type}>>",
        )
        return F.transform(messages, parse_message)


@dataclass(frozen=True)
class HistorySpec:
    """Extracts prior turns from the optional array at ``path``, which holds (user, assistant) pairs or messages."""

    path: str

    def required_paths(self) -> list[str]:
        return []

    def turns(self, record: Column) -> Column:
        def parse_entry(entry: Column) -> Column:
            pair = F.try_variant_get(entry, "$", "array<string>")
            pair_turns = F.transform(
                pair,
                lambda text, index: _make_turn(
                    F.lit(["user", "assistant"])[index % 2], text
                ),
            )
            content = _concat_text_parts(
                F.coalesce(F.try_variant_get(entry, "$.content", "variant"), entry),
                "text",
            )
            return F.coalesce(
                pair_turns,
                F.array(
                    _make_turn(F.try_variant_get(entry, "$.role", "string"), content)
                ),
            )

        return F.coalesce(
            F.flatten(
                F.transform(
                    _get_at_path(record, self.path, "array<variant>"), parse_entry
                )
            ),
            F.array(),
        )


Layout = Sequence[TurnSpec | MessagesSpec | HistorySpec]

_SYSTEM_SPEC = TurnSpec("system", "system", optional=True)
_HISTORY_SPEC = HistorySpec("history")
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Common layouts in public instruction and chat datasets. A record uses the first one whose required paths it has.
LAYOUTS: Mapping[str, Layout] = {
    "message_parts": [_SYSTEM_SPEC, MessagesSpec("messages", "role", "content[].text")],
    "messages": [_SYSTEM_SPEC, MessagesSpec("messages", "role", "content")],
    "speakers": [
        _SYSTEM_SPEC,
        MessagesSpec("conversations", "from", "value", _ROLE_ALIASES),
    ],
    "dialogue": [
        _SYSTEM_SPEC,
        MessagesSpec("dialogue.turns", "speaker", "utterance", _ROLE_ALIASES),
    ],
    "instruction": [
        _SYSTEM_SPEC,
        _HISTORY_SPEC,
        TurnSpec("user", "instruction", more="input"),
        TurnSpec("assistant", "output"),
    ],
    "completion": [
        _SYSTEM_SPEC,
        _HISTORY_SPEC,
        TurnSpec("user", "prompt"),
        TurnSpec("assistant", "completion"),
    ],
    "question": [
        _SYSTEM_SPEC,
        TurnSpec("user", "question.text"),
        TurnSpec("assistant", "answer.text"),
    ],
}


def normalize_turns(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Replace the JSON ``record`` column with ``fingerprint``, ``layout`` and ``turns`` (role and text) columns.

    The fingerprint is independent of field order, values and array lengths. Fields that no layout uses are ignored.
    Null roles and texts become empty strings, and long texts are never truncated. Records that are null, are invalid
    JSON or match no layout are kept with a null layout and null turns, so they can be counted by fingerprint. Every
    input row, including duplicates, produces one output row. Other columns are preserved unless their names collide
    with the new ones.
    """
    staged_df = stage(
        records.drop("fingerprint", "layout", "turns")
        .select(
            F.struct("*").alias("row"),
            F.arrow_udf(_extract_field_paths_batch, "array<string>")("record").alias(
                "paths"
            ),
        )
        .withColumn("fingerprint", F.xxhash64("paths"))
    )
    required_paths = {
        name: [path for spec in specs for path in spec.required_paths()]
        for name, specs in layouts.items()
    }
    layout_matches = (
        F.when(F.size(F.array_except(F.lit(paths), "paths")) == 0, name)
        for name, paths in required_paths.items()
    )
    lookup_df = staged_df.select("fingerprint", "paths").dropDuplicates(["fingerprint"])
    lookup_df = stage_lookup(
        lookup_df.select("fingerprint", F.coalesce(*layout_matches).alias("layout"))
    )
    turn_exprs = (
        F.when(
            F.col("layout") == name,
            F.concat(*(spec.turns(F.col("row.record")) for spec in specs)),
        )
        for name, specs in layouts.items()
    )
    joined_df = staged_df.join(lookup_df, "fingerprint")
    return joined_df.select(
        "row.*", "fingerprint", "layout", F.coalesce(*turn_exprs).alias("turns")
    ).drop("record")


def extract_field_paths(record: str | None) -> list[str]:
    """Return a record's sorted leaf paths, such as ``messages[].role``, or an empty list for invalid JSON."""

    def walk(value: object, path: str) -> Iterator[str]:
        if isinstance(value, dict):
            for name, child in value.items():
                yield from walk(child, f"{path}.{name}" if path else name)
        elif isinstance(value, list):
            for child in value:
                yield from walk(child, f"{path}[]")
        else:
            yield path.encode(errors="replace").decode()

    try:
        return sorted(set(walk(json.loads(record or ""), "")))
    except (ValueError, RecursionError):
        return []


def _extract_field_paths_batch(records: pa.Array) -> pa.Array:
    return pa.array(
        [extract_field_paths(record.as_py()) for record in records],
        pa.list_(pa.string()),
    )


def _get_at_path(record: Column, path: str, data_type: str = "string") -> Column:
    for name in reversed(path.split(".")):
        data_type = f"struct<`{name}`: {data_type}>"
    value = F.from_json(record, data_type, _JSON_OPTIONS)
    for name in path.split("."):
        value = value[name]
    return value


def _concat_text_parts(content: Column, field_name: str) -> Column:
    """Extract the text of a variant holding a string or an array of parts. Parts without the field are kept as JSON."""

    def extract_text(part: Column) -> Column:
        return F.coalesce(
            F.try_variant_get(part, f"$.{field_name}", "variant"), part
        ).cast("string")

    parts = F.coalesce(
        F.try_variant_get(content, "$", "array<variant>"), F.array(content)
    )
    return F.array_join(F.transform(parts, extract_text), "")


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
