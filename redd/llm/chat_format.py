"""Bring chat records of different layouts into one marked-up text.

A record is JSON. Its nested field paths, hashed, are its fingerprint, which
selects a mapping from a declared list. Every mapping yields the same turns of
role and text. They are written with control strings around them; whatever
looks like a control string inside a text gets a backslash that reading takes out again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# First character, backslashes, rest: control strings of this template and of common others.
_CONTROL = r"([<\[])(\\*)(\||s>|/s>|INST\]|/INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||s>|/s>|INST\]|/INST\])"

TURNS = "array<struct<role:string,text:string>>"

# Longer records are read without a variant, which holds no text of more than 20 million characters.
VARIANT_BYTES = 20_000_000

# Reads a field of a record, given its name and type.
Fields = Callable[[str, str], Column]


@dataclass(frozen=True)
class Layout:
    """A mapping for records with exactly these field paths (see field_paths)."""

    name: str
    paths: tuple[str, ...]
    turns: Callable[[Fields], Column]


def _messages(field: str, role: str, text: str, roles: dict[str, str] | None = None) -> Callable[[Fields], Column]:
    def turns(read: Fields) -> Column:
        found = read(field, f"array<struct<`{role}`:string,`{text}`:string>>")
        return F.transform(found, lambda m: _turn(_renamed(m[role], roles or {}), m[text]))

    return turns


def _renamed(role: Column, roles: dict[str, str]) -> Column:
    for old, new in roles.items():
        role = F.when(role == old, new).otherwise(role)
    return role


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _exchange(*asked: str, answer: str) -> Callable[[Fields], Column]:
    """A user turn from the fields ``asked``, each on a line if it isn't empty, and an assistant turn."""

    def turns(read: Fields) -> Column:
        parts = [read(f, "string") for f in asked]
        question = F.concat_ws("\n", parts[0], *(F.when(p != "", p) for p in parts[1:]))
        return F.array(_turn(F.lit("user"), question), _turn(F.lit("assistant"), read(answer, "string")))

    return turns


_SHARED_ROLES = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    Layout("messages", ("OBJECT<messages: ARRAY<OBJECT<content, role>>>", "OBJECT<messages: ARRAY<VOID>>"), _messages("messages", "role", "content")),
    Layout(
        "conversations",
        ("OBJECT<conversations: ARRAY<OBJECT<from, value>>>", "OBJECT<conversations: ARRAY<VOID>>"),
        _messages("conversations", "from", "value", _SHARED_ROLES),
    ),
    Layout("prompt", ("OBJECT<prompt, response>",), _exchange("prompt", answer="response")),
    Layout("instruction", ("OBJECT<input, instruction, output>", "OBJECT<instruction, output>"), _exchange("instruction", "input", answer="output")),
)


def field_paths(record: Column) -> Column:
    """A variant's nested field names, sorted, without the types of their values: ``OBJECT<messages: ARRAY<OBJECT<content, role>>>``."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)[A-Z]+(\([^)]*\))?", "")


def _outline(record: Column) -> Column:
    """A JSON text with empty texts for values, and one of equal objects that follow each other; null if it isn't valid."""
    plain = F.regexp_replace(record, r"\\.", "_")
    named = F.regexp_replace(plain, r'"([^"]*+)"(?=\s*+:)|"[^"]*+"', '"$1"')
    return F.when(F.json_object_keys(record).isNotNull(), F.regexp_replace(named, r"(\{[^{}]*+\})\s*+,\s*+(?=\1)", ""))


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout`` (its name) and ``turns`` (role and text in order), replaced if they exist.

    ``record``: a column of JSON texts of any length. Records of an unknown layout, null ones
    and invalid JSON have a null layout and no turns. Null texts and roles become empty.
    """

    def short(field: str, kind: str) -> Column:
        return F.try_variant_get("_record", f"$.{field}", kind)

    def long(field: str, kind: str) -> Column:
        return F.from_json(record, f"struct<`{field}`:{kind}>", {"maxStringLen": str(2**31 - 1)})[field]

    is_long = F.octet_length(record) > VARIANT_BYTES
    parsed = records.drop("layout", "turns")
    parsed = parsed.withColumn("_record", F.try_parse_json(F.when(is_long, _outline(F.col(record))).otherwise(F.col(record))))
    parsed = parsed.withColumn("_print", F.xxhash64(field_paths(F.col("_record"))))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in layouts:
        known = F.col("_print").isin([F.xxhash64(F.lit(p)) for p in layout.paths])
        name = F.when(known, layout.name).otherwise(name)
        turns = F.when(known, F.when(is_long, layout.turns(long)).otherwise(layout.turns(short))).otherwise(turns)
    parsed = parsed.withColumns({"layout": name, "turns": turns}).drop("_record", "_print")
    # Without turns that could be read, the layout doesn't apply.
    return parsed.withColumns({"layout": F.when(F.col("turns").isNotNull(), F.col("layout")), "turns": F.coalesce("turns", F.array().cast(TURNS))})


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def segments(turns: Column, learned: str = "assistant") -> Column:
    """The formatted text in segments of ``text`` and ``loss``: true for texts of the role ``learned`` only.

    Joined, the segments are the whole formatted text; a trainer encodes them one by one and masks those without loss.
    """

    def write(turn: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        opening = F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(TEXT))
        return F.array(part(opening, F.lit(False)), part(escaped(turn["text"]), turn["role"] == learned), part(F.lit(END), F.lit(False)))

    return F.flatten(F.transform(turns, write))


def formatted(parts: Column) -> Column:
    """The whole formatted text of segments."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def learned_text(parts: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text."""
    pattern = r"(?s)^<\|turn\|>(.*?)<\|text\|>(.*)$"
    found = F.filter(F.split(text, r"<\|end\|>"), lambda t: t != "")
    return F.transform(
        found,
        lambda t: F.struct(
            unescaped(F.regexp_extract(t, pattern, 1)).alias("role"), unescaped(F.regexp_extract(t, pattern, 2)).alias("text")
        ),
    )


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``layout``, ``turns`` and ``segments``. The column ``record`` keeps only what no layout applies to."""
    turned = canonical_turns(records.drop("segments"), record)
    return turned.withColumns({"segments": segments(F.col("turns")), record: F.when(F.col("layout").isNull(), F.col(record))})


def chat_digests(records: DataFrame) -> DataFrame:
    """Digests of each ``conv_id``, read back from its formatted text and loss mask. Raises an error if no layout applies to a record."""
    chats = format_chats(records).select("conv_id", "record", "segments", formatted(F.col("segments")).alias("formatted"))
    unread = F.raise_error(F.concat(F.lit("No layout applies to the record of conversation "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
    turns = F.when(F.col("record").isNull(), read_turns(F.col("formatted"))).otherwise(unread)
    chats = chats.withColumns({"turns": turns, "learned": learned_text(F.col("segments"))})
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
