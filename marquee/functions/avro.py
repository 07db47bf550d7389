"""Framed Avro messages as column expressions.

A message value is a 5-byte frame header (a magic byte, then the schema id as a
4-byte big-endian integer) followed by an Avro binary body.  The event records
are flat records of strings, ints and longs with no unions, so a body needs
only two primitives: zigzag varints and length-prefixed UTF-8 strings.

Decoding works on the hex text of the body: a varint is a run of bytes with the
high bit set followed by one without, which a regular expression finds, and
its 7-bit groups are folded with ``aggregate``.  Each field's byte offset is
carried into the next field.  Everything stays inside Catalyst, so the same
expressions serve batch and streaming reads.  Any other Avro schema is out of
scope by design.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_BYTES = 5

# A varint in upper-case hex: up to nine continuation bytes (high bit set), then a final byte.
_VARINT_HEX = r"^((?:[89A-F][0-9A-F]){0,9}[0-7][0-9A-F])"


def strip_frame(value: Column | str) -> Column:
    """The Avro body of a framed value: everything after the 5-byte header, unchecked."""
    v = F.col(value) if isinstance(value, str) else value
    return F.substring(v, HEADER_BYTES + 1, 2**31 - 1)


def frame_magic(value: Column | str) -> Column:
    """First byte of a framed value (0-255), NULL for a NULL or empty value."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.length(v) >= 1, F.conv(F.hex(F.substring(v, 1, 1)), 16, 10).cast("int"))


def frame_schema_id(value: Column | str) -> Column:
    """Bytes 2-5 as an unsigned big-endian integer, NULL when the value is shorter than 5 bytes."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.length(v) >= HEADER_BYTES, F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long"))


_KIND = {"string": "s", "long": "l", "int": "i"}


def _kinds_sql(kinds: Sequence[str]) -> str:
    return "array(" + ", ".join(f"'{k}'" for k in kinds) + ")"


def _decode_sql(value: str, kinds_sql: str) -> str:
    """SQL folding a flat layout over the body of ``value`` into ``struct(pos, ok, vals)``.

    One ``aggregate`` walks the fields; ``transform(array(x), name -> ...)[0]``
    binds an intermediate value to a name, so every sub-expression appears
    once and the expression grows linearly with the layout (chained columns
    would let the optimizer inline them into each other).  Decoded values are
    kept as text in ``vals`` and cast by the caller.
    """
    raw = (
        "aggregate(sequence(0, int(length(vh) div 2) - 1), 0L, "
        "(r, i) -> r | shiftleft(bigint(conv(substring(vh, i * 2 + 1, 2), 16, 10)) & 127L, i * 7))"
    )
    num = "shiftrightunsigned(raw, 1) ^ -(raw & 1L)"
    fail = "named_struct('pos', acc.pos, 'ok', false, 'vals', acc.vals)"
    after = "(acc.pos + length(vh) div 2)"
    string_ok = (
        f"named_struct('pos', {after} + num, 'ok', true, 'vals', "
        f"concat(acc.vals, array(cast(unhex(substring(e.h, {after} * 2 + 1, num * 2)) AS STRING))))"
    )
    number_ok = f"named_struct('pos', {after}, 'ok', true, 'vals', concat(acc.vals, array(cast(num AS STRING))))"
    step = (
        f"CASE WHEN NOT acc.ok OR length(vh) = 0 THEN {fail} "
        f"WHEN k = 's' THEN (CASE WHEN num >= 0 AND {after} + num <= e.nb THEN {string_ok} ELSE {fail} END) "
        f"WHEN k = 'i' AND (num < -2147483648L OR num > 2147483647L) THEN {fail} "
        f"ELSE {number_ok} END"
    )
    with_num = f"transform(array({raw}), raw -> transform(array({num}), num -> {step})[0])[0]"
    with_vh = f"transform(array(regexp_extract(substring(e.h, acc.pos * 2 + 1), '{_VARINT_HEX}', 1)), vh -> {with_num})[0]"
    init = (
        f"named_struct('pos', 0L, 'ok', coalesce(length({value}) >= {HEADER_BYTES}, false), "
        "'vals', cast(array() AS ARRAY<STRING>))"
    )
    frame = f"named_struct('h', hex(substring({value}, {HEADER_BYTES + 1})), 'nb', bigint(length({value}) - {HEADER_BYTES}))"
    return f"transform(array({frame}), e -> aggregate({kinds_sql}, {init}, (acc, k) -> {with_vh}))[0]"


def decode_frame(df: DataFrame, value: str, layout: Sequence[tuple[str, str]], prefix: str = "_avro") -> DataFrame:
    """Decode the Avro body of ``value`` (after the 5-byte header) with a flat ``layout``.

    Adds one column per field of the layout plus ``{prefix}_ok``: true when the
    value has a header and every field could be read from the bytes present.
    Trailing bytes are ignored; the magic byte and schema id are not checked.
    Field values of a message that is not ok are NULL.
    """
    for _, avro_type in layout:
        if avro_type not in _KIND:
            raise ValueError(f"unsupported Avro type {avro_type!r}; only flat string/int/long records are decoded")
    state = f"{prefix}_state"
    # Materialise the decoded state through a one-element generator: a filter on ``ok`` placed later
    # then reads the generated column instead of having the optimizer inline and re-run the decode.
    decoded = df.select("*", F.explode(F.array(F.expr(_decode_sql(f"`{value}`", _kinds_sql([_KIND[t] for _, t in layout]))))).alias(state))
    ok = F.col(f"{state}.ok")
    spark_type = {"string": "string", "long": "bigint", "int": "int"}
    fields = [name for name, _ in layout]
    return decoded.select(
        *[c for c in df.columns if c not in fields],
        *[
            F.when(ok, F.col(f"{state}.vals")[i].cast(spark_type[t])).alias(name)
            for i, (name, t) in enumerate(layout)
        ],
        ok.alias(f"{prefix}_ok"),
    )


def decode_frames_by_topic(
    df: DataFrame, value: str, topic: str, layouts: dict[str, Sequence[tuple[str, str]]], prefix: str = "_avro"
) -> DataFrame:
    """Decode messages of several topics in one pass, each with its own flat layout.

    The layout is chosen per row from ``topic``; the result has one column per
    field of any layout (NULL where the row's topic lacks it) and
    ``{prefix}_ok``.  Rows of topics without a layout are not ok.  One scan and
    one decode per message serve all topics.
    """
    for layout in layouts.values():
        for _, avro_type in layout:
            if avro_type not in _KIND:
                raise ValueError(f"unsupported Avro type {avro_type!r}")
    cases = " ".join(
        f"WHEN '{t}' THEN {_kinds_sql([_KIND[k] for _, k in layout])}" for t, layout in layouts.items()
    )
    kinds = f"CASE `{topic}` {cases} ELSE cast(NULL AS ARRAY<STRING>) END"
    state = f"{prefix}_state"
    decoded = df.select("*", F.explode(F.array(F.expr(_decode_sql(f"`{value}`", kinds)))).alias(state))
    ok = F.coalesce(F.col(f"{state}.ok") & F.col(topic).isin(*layouts), F.lit(False))
    spark_type = {"string": "string", "long": "bigint", "int": "int"}
    fields: dict[str, str] = {}
    for layout in layouts.values():
        for name, t in layout:
            fields.setdefault(name, t)
    columns = []
    for name, t in fields.items():
        expr = None
        for topic_name, layout in layouts.items():
            names = [n for n, _ in layout]
            if name in names:
                cond = F.col(topic) == topic_name
                val = F.col(f"{state}.vals")[names.index(name)]
                expr = F.when(cond, val) if expr is None else expr.when(cond, val)
        columns.append(F.when(ok, expr.cast(spark_type[t])).alias(name))
    return decoded.select(*[c for c in df.columns if c not in fields], *columns, ok.alias(f"{prefix}_ok"))


def _varint_sql(number: str) -> str:
    """SQL for the zigzag varint encoding (binary) of the long SQL expression ``number``."""
    z = f"(shiftleft(bigint({number}), 1) ^ shiftright(bigint({number}), 63))"
    count = f"int(ceil(length(bin({z})) / 7))"
    byte = f"lpad(hex((shiftrightunsigned({z}, i * 7) & 127L) | if(i < {count} - 1, 128L, 0L)), 2, '0')"
    return f"unhex(array_join(transform(sequence(0, {count} - 1), i -> {byte}), ''))"


def encode_record(layout: Sequence[tuple[str, str]]) -> Column:
    """Avro binary body of a flat record whose fields are columns named as in ``layout``."""
    parts = []
    for name, avro_type in layout:
        if avro_type == "string":
            utf8 = f"encode(`{name}`, 'UTF-8')"
            parts += [_varint_sql(f"octet_length({utf8})"), utf8]
        elif avro_type in ("long", "int"):
            parts.append(_varint_sql(f"`{name}`"))
        else:
            raise ValueError(f"unsupported Avro type {avro_type!r}")
    return F.expr(f"concat({', '.join(parts)})")


def encode_frame(schema_id: int, body: Column) -> Column:
    """Prefix an Avro body with the frame header for ``schema_id``."""
    header = F.unhex(F.lit("00" + format(schema_id, "08X")))
    return F.concat(header, body)
