"""Vectorised decoding of framed Avro messages on Arrow batches.

The column-expression decoder in ``marquee.functions.avro`` walks each message
with regular expressions on hex text, which costs tens of microseconds per
message.  Here each Arrow batch of messages is decoded with numpy array
operations: a field is read for all messages of the batch at once (varint
bytes are gathered by position, strings are cut out of the batch's data
buffer with one gather), so a message costs well under a microsecond.  Spark
still partitions the input and runs one decoder per task through
``mapInArrow``, on batch and streaming DataFrames alike.  Only flat records
of strings, ints and longs are supported, the layouts of the shop's events.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER_BYTES = 5
_SPARK = {"string": T.BinaryType(), "long": T.LongType(), "int": T.IntegerType()}
_ARROW = {"string": pa.binary(), "long": pa.int64(), "int": pa.int32()}


def _read_varints(data: np.ndarray, pos: np.ndarray, end: np.ndarray, ok: np.ndarray):
    """Zigzag varints at ``pos`` for rows where ``ok``; returns (values, byte counts, ok)."""
    raw = np.zeros(len(pos), dtype=np.uint64)
    count = np.zeros(len(pos), dtype=np.int64)
    done = ~ok
    ok = ok.copy()
    for i in range(10):
        active = ~done
        if not active.any():
            break
        idx = pos + i
        short = active & (idx >= end)
        ok[short] = False
        done[short] = True
        active &= ~short
        rows = np.nonzero(active)[0]
        b = data[idx[rows]].astype(np.uint64)
        raw[rows] |= (b & np.uint64(0x7F)) << np.uint64(7 * i)
        count[rows] = i + 1
        finished = rows[b < 0x80]
        done[finished] = True
    ok &= done
    ok[~done] = False
    values = (raw >> np.uint64(1)).astype(np.int64) ^ -(raw & np.uint64(1)).astype(np.int64)
    return values, count, ok


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``data[starts[i]:starts[i]+lengths[i]]`` for all i; returns (offsets, bytes)."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    total = int(offsets[-1])
    if total == 0:
        return offsets, np.zeros(0, dtype=np.uint8)
    index = np.repeat(starts - offsets[:-1], lengths) + np.arange(total, dtype=np.int64)
    return offsets, data[index]


def decode_values(values: pa.Array, layout: Sequence[tuple[str, str]]) -> tuple[list[pa.Array], np.ndarray]:
    """Decode a binary array of framed messages with ``layout``; returns field arrays and an ok mask."""
    values = values.cast(pa.binary())
    n = len(values)
    valid = np.asarray(values.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    buffers = values.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int32, count=n + 1, offset=values.offset * 4) if n else np.zeros(1, np.int32)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    begin = offsets[:-1].astype(np.int64)
    end = offsets[1:].astype(np.int64)
    ok = valid & (end - begin >= HEADER_BYTES)
    pos = begin + HEADER_BYTES
    decoded: list[tuple[str, np.ndarray, np.ndarray | None]] = []
    for name, kind in layout:
        number, count, ok = _read_varints(data, pos, end, ok)
        pos = pos + count
        if kind == "string":
            ok &= (number >= 0) & (number <= end - pos)
            lengths = np.where(ok, number, 0)
            decoded.append((kind, pos.copy(), lengths))
            pos = pos + lengths
        else:
            if kind == "int":
                ok &= (number >= -(2**31)) & (number < 2**31)
            decoded.append((kind, number, None))
    arrays = []
    for kind, first, second in decoded:
        mask = pa.array(~ok)
        if kind == "string":
            lengths = np.where(ok, second, 0)
            offs, chunk = _gather(data, first, lengths)
            arr = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offs), pa.py_buffer(chunk)])
            arrays.append(pc.if_else(mask, pa.nulls(n, pa.binary()), arr))
        else:
            typ = pa.int32() if kind == "int" else pa.int64()
            arrays.append(pa.array(np.where(ok, first, 0).astype(typ.to_pandas_dtype()), type=typ, mask=~ok))
    return arrays, ok


def decode_frames_arrow(
    df: DataFrame, value: str, layouts: dict[str, Sequence[tuple[str, str]]], topic: str | None = None
) -> DataFrame:
    """Add decoded fields and ``_avro_ok`` to each message row, picking the layout by ``topic``.

    With a single layout and ``topic=None`` every row is decoded with it.
    Field columns are the union of the layouts' fields (strings as text);
    fields a row's layout lacks, and all fields of an undecodable row, are NULL.
    """
    fields: dict[str, str] = {}
    for layout in layouts.values():
        for name, kind in layout:
            fields.setdefault(name, kind)
    kept = [f for f in df.schema.fields if f.name not in fields and f.name != "_avro_ok"]
    schema = T.StructType(kept + [T.StructField(n, _SPARK[k], True) for n, k in fields.items()]
                          + [T.StructField("_avro_ok", T.BooleanType(), False)])
    names = [f.name for f in kept]

    arrow_types = {f: _ARROW[k] for f, k in fields.items()}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if topic is None:
                groups = [(next(iter(layouts.values())), np.arange(n))]
            else:
                topics = batch.column(topic)
                groups = [
                    (layout, np.nonzero(pc.fill_null(pc.equal(topics, t), False).to_numpy(zero_copy_only=False))[0])
                    for t, layout in layouts.items()
                ]
            pieces: dict[str, list[pa.Array]] = {f: [] for f in fields}
            slot = np.full(n, -1, dtype=np.int64)
            ok_all = np.zeros(n, dtype=bool)
            filled = 0
            for layout, rows in groups:
                arrays, ok = decode_values(batch.column(value).take(pa.array(rows, type=pa.int64())), layout)
                present = dict(zip([name for name, _ in layout], arrays))
                for f in fields:
                    pieces[f].append(present.get(f, pa.nulls(len(rows), arrow_types[f])))
                slot[rows] = filled + np.arange(len(rows))
                ok_all[rows] = ok
                filled += len(rows)
            # Rows of topics without a layout point at one trailing NULL.
            index = pa.array(np.where(slot >= 0, slot, filled))
            outs = [batch.column(c) for c in names]
            for f in fields:
                outs.append(pa.concat_arrays(pieces[f] + [pa.nulls(1, arrow_types[f])]).take(index))
            outs.append(pa.array(ok_all))
            yield pa.RecordBatch.from_arrays(
                outs, names=names + list(fields) + ["_avro_ok"]
            )

    decoded = df.mapInArrow(decode, schema)
    return decoded.select(
        *names,
        *[(F.col(f).cast("string") if k == "string" else F.col(f)).alias(f) for f, k in fields.items()],
        "_avro_ok",
    )


def _varint_bytes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zigzag varint encodings of int64 ``numbers``: (byte counts, the bytes of all rows in row order)."""
    n64 = numbers.astype(np.int64)
    z = (n64.astype(np.uint64) << np.uint64(1)) ^ (n64 >> np.int64(63)).astype(np.uint64)
    counts = np.ones(len(z), dtype=np.int64)
    for k in range(1, 10):
        counts += z >= np.uint64(1 << (7 * k))
    k = np.arange(10, dtype=np.uint64)
    groups = (z[:, None] >> (np.uint64(7) * k[None, :])) & np.uint64(0x7F)
    more = k[None, :].astype(np.int64) < (counts[:, None] - 1)
    matrix = (groups | np.where(more, np.uint64(0x80), np.uint64(0))).astype(np.uint8)
    keep = k[None, :].astype(np.int64) < counts[:, None]
    return counts, matrix[keep]


def encode_values(columns: dict[str, pa.Array], layout: Sequence[tuple[str, str]], schema_id: int) -> pa.Array:
    """Framed Avro messages for rows whose layout fields are all non-NULL (callers filter NULLs first)."""
    n = len(next(iter(columns.values()))) if columns else 0
    pieces: list[tuple[np.ndarray, np.ndarray]] = [
        (np.full(n, HEADER_BYTES, dtype=np.int64), np.tile(np.frombuffer(bytes([0]) + schema_id.to_bytes(4, "big"), np.uint8), n))
    ]
    for name, kind in layout:
        col = columns[name]
        if kind == "string":
            col = col.cast(pa.binary())
            buffers = col.buffers()
            offs = np.frombuffer(buffers[1], dtype=np.int32, count=n + 1, offset=col.offset * 4).astype(np.int64)
            data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
            lengths = np.diff(offs)
            pieces.append(_varint_bytes(lengths))
            pieces.append((lengths, _gather(data, offs[:-1], lengths)[1]))
        else:
            pieces.append(_varint_bytes(col.to_numpy(zero_copy_only=False)))
    row_lengths = sum(p[0] for p in pieces)
    out_offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(row_lengths, out=out_offsets[1:])
    out = np.zeros(int(out_offsets[-1]), dtype=np.uint8)
    cursor = out_offsets[:-1].copy()
    for lengths, payload in pieces:
        total = int(lengths.sum())
        if total:
            starts = np.repeat(cursor - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
            out[starts + np.arange(total)] = payload
        cursor += lengths
    return pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(out_offsets), pa.py_buffer(out)]).cast(pa.binary())


def encode_frames_arrow(df: DataFrame, layout: Sequence[tuple[str, str]], schema_id: int, out: str = "value") -> DataFrame:
    """Add the framed Avro message of each row (all layout fields must be non-NULL) as column ``out``."""
    names = [f.name for f in df.schema.fields]
    schema = T.StructType(list(df.schema.fields) + [T.StructField(out, T.BinaryType(), True)])
    wanted = [name for name, _ in layout]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in wanted}
            value = encode_values(columns, layout, schema_id)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + [value], names=names + [out])

    return df.mapInArrow(encode, schema)
