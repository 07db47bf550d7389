"""Conversations of any known layout as training text in one chat template, with a loss mask.

Chat data comes as prompt and response, as instruction, input and output, as a list of messages, or as one row per
turn.  The nested field paths of a table's schema are hashed, and that fingerprint selects a declarative mapping
to canonical turns ``(role, text)``.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END, TRAINED_ROLE = "<|im_start|>", "<|im_end|>", "assistant"

#: Layouts as the field paths that mark them and an SQL expression for their turns.
LAYOUTS = {
    ("prompt", "response"): "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))",
    ("instruction", "output"): "array(struct('user' AS role, instruction AS text), struct('assistant' AS role, output AS text))",
    ("input", "instruction", "output"): """array(
        struct('user' AS role, concat_ws('\\n', nullif(instruction, ''), nullif(input, '')) AS text),
        struct('assistant' AS role, output AS text))""",
    ("messages[].content", "messages[].role"): "transform(messages, m -> struct(m.role AS role, m.content AS text))",
    ("conversations[].from", "conversations[].value"): """transform(conversations, m -> struct(
        CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))""",
    ("role", "text", "turn"): "array_sort(collect_list(struct(turn, role, text)))",
}


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """The paths of all leaf fields; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path]


def fingerprint(paths: tuple[str, ...] | list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(paths): (paths, turns) for paths, turns in LAYOUTS.items()}
KNOWN_PATHS = {path for paths in LAYOUTS for path in paths}


def canonical_turns(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """``(key, turns)`` with ``turns`` an array of ``(role, text)``, from a table in any of the ``LAYOUTS``.

    Fields that belong to no layout are ignored; a table that fits none, or mixes two, raises ``ValueError``.
    A null role or text is empty, a null message list has no turns.  Turns of a table with one row per turn are
    ordered by ``turn``, then role and text; repeated rows stay, and rows with a null key form one conversation.
    """
    found = [p for p in field_paths(rows.schema) if p in KNOWN_PATHS]
    if fingerprint(found) not in MAPPINGS:
        raise ValueError(f"no chat layout has exactly the fields {sorted(found)}")
    paths, turns = MAPPINGS[fingerprint(found)]
    if "turn" in paths:
        rows = rows.groupBy(key).agg(F.expr(turns).alias("turns"))
    else:
        rows = rows.select(key, F.expr(turns).alias("turns"))
    clean = lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    return rows.select(key, F.coalesce(F.transform("turns", clean), F.array().cast("array<struct<role:string,text:string>>")).alias("turns"))


def escaped(text: Column) -> Column:
    """Text in which no control string can begin: one more backslash between each ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_chats(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """``(key, formatted, loss_mask)`` from canonical turns.

    A turn is the start mark, its role, a line break, its text, the end mark and a line break.  ``loss_mask`` has
    start and length, in code points, of each assistant text.  Control strings inside texts are escaped, other
    characters than letters, digits and ``.-*_`` inside roles are URL-encoded; ``read_turns`` undoes both.
    """
    ready = chats.select(
        key, F.transform("turns", lambda t: F.struct(F.url_encode(t["role"]).alias("role"), escaped(t["text"]).alias("text"))).alias("turns")
    )
    head = lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"))
    tail = f"{END}\n"
    start = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("mask")),
        lambda done, t: F.struct(
            (done["at"] + F.length(head(t)) + F.length(t["text"]) + len(tail)).alias("at"),
            F.when(
                t["role"] == TRAINED_ROLE,
                F.array_append(done["mask"], F.struct((done["at"] + F.length(head(t))).alias("start"), F.length(t["text"]).alias("length"))),
            ).otherwise(done["mask"]).alias("mask"),
        ),
        lambda done: done["mask"],
    )
    text = F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit(tail))), "")
    return ready.select(key, text.alias("formatted"), start.alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The canonical turns of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    head = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(
        parts,
        lambda p: F.struct(
            F.url_decode(F.substr(head(p), F.lit(len(START) + 1))).alias("role"),
            unescaped(F.substr(p, F.length(head(p)) + 2)).alias("text"),
        ),
    )


def read_trained_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_mask, lambda m: unescaped(F.substr(formatted, m["start"] + 1, m["length"]))), "")


def chat_digests(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """What can be read back from the formatted conversations: turns and trained text, as counts and digests."""
    chats = format_chats(canonical_turns(rows, key), key)
    turns, trained = read_turns(F.col("formatted")), read_trained_text(F.col("formatted"), F.col("loss_mask"))
    read = chats.select(key, F.length("formatted").cast("long").alias("formatted_chars"), turns.alias("turns"), trained.alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        key, F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
    )
