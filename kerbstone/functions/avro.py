"""Avro binary encoding and decoding for clusters without the spark-avro package.

Both are vectorized: they process one field of an entire Arrow batch at a time, never row by row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from kerbstone.functions.columns import ColumnOrName
from kerbstone.model.avro_schemas import (
    AvroSchema,
    null_branch_index,
    to_spark_type,
    type_name,
)

_FIXED_WIDTH_DTYPES = {
    "boolean": np.dtype("u1"),
    "float": np.dtype("<f4"),
    "double": np.dtype("<f8"),
}
_UNION_BRANCH_TAGS = (b"\x00", b"\x02")


def encode_avro(datum: ColumnOrName, schema: AvroSchema) -> Column:
    """Encode a ``to_spark_type(schema)`` value as Avro, or return null if it is incomplete.

    Only optional fields that declare a default may be null.
    """

    def encode(values: pa.Array) -> pa.Array:
        if not values.null_count:
            return _encode(values, schema)
        not_null = values.is_valid().to_numpy(zero_copy_only=False)
        if not not_null.any():
            return pa.nulls(len(values), pa.binary())
        indices = pa.array(not_null.cumsum() - 1, mask=~not_null)
        return _encode(values.filter(not_null), schema).take(indices)

    return arrow_udf(encode, "binary")(datum)


def decode_avro(body: ColumnOrName, schema: AvroSchema) -> Column:
    """Decode an Avro ``body``, or return null unless it holds exactly one ``schema`` value."""

    def decode(bodies: pa.Array) -> pa.Array:
        return _BatchReader(bodies).read_all(schema)

    return arrow_udf(decode, to_spark_type(schema))(body)


def _encode(
    values: pa.Array, schema: AvroSchema, has_default: bool = False
) -> pa.Array:
    if (null_index := null_branch_index(schema)) is not None:
        tagged = _concat_binary(
            _UNION_BRANCH_TAGS[1 - null_index], _encode(values, schema[1 - null_index])
        )
        return (
            pc.if_else(values.is_valid(), tagged, _UNION_BRANCH_TAGS[null_index])
            if has_default
            else tagged
        )
    avro_type = type_name(schema)
    if avro_type == "record":
        fields = zip(values.flatten(), schema["fields"], strict=True)
        parts = (
            _encode(column, field["type"], "default" in field)
            for column, field in fields
        )
        return _propagate_nulls(values, _concat_binary(*parts))
    if avro_type == "array":
        counts = pc.list_value_length(values)
        items = _encode(values.flatten(), schema["items"])
        block = pc.binary_join(
            pa.ListArray.from_arrays(
                _lengths_to_offsets(_to_numpy_zero_filled(counts)), items
            ),
            b"",
        )
        return _concat_binary(
            _encode_varints(counts),
            block,
            pc.if_else(pc.greater(counts, 0), b"\0", b""),
        )
    if avro_type == "string":
        return _concat_binary(
            _encode_varints(pc.binary_length(values)), values.cast(pa.binary())
        )
    if avro_type in _FIXED_WIDTH_DTYPES:
        numbers = _to_numpy_zero_filled(
            values.cast(pa.from_numpy_dtype(_FIXED_WIDTH_DTYPES[avro_type]))
        )
        if avro_type != "boolean":
            numbers = np.where(np.isnan(numbers), numbers.dtype.type("nan"), numbers)
        encoded = _build_binary_array(
            numbers.view(np.uint8), np.full(len(numbers), numbers.itemsize)
        )
        return _propagate_nulls(values, encoded)
    return _encode_varints(values)


def _encode_varints(values: pa.Array) -> pa.Array:
    """Encode integers as zigzag varints: seven data bits per byte plus a high continuation bit."""
    signed = _to_numpy_zero_filled(values).astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    shifts = np.arange(0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    shifted = zigzag[:, None] >> shifts
    byte_mask = (shifted > 0) | (shifts == 0)
    varint_bytes = (
        shifted.astype(np.uint8) & 0x7F | (shifted > 0x7F).view(np.uint8) << 7
    )
    return _propagate_nulls(
        values, _build_binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))
    )


def _to_numpy_zero_filled(numbers: pa.Array) -> np.ndarray:
    return pc.fill_null(numbers, 0).to_numpy()


def _propagate_nulls(values: pa.Array, encoded: pa.Array) -> pa.Array:
    return (
        pc.if_else(values.is_valid(), encoded, None) if values.null_count else encoded
    )


def _concat_binary(*parts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(_lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


class _BatchReader:
    """Vectorized Avro decoder that tracks one read offset per message body.

    Malformed bodies are flagged in ``broken``, and further reads from them return zeros.
    """

    def __init__(self, bodies: pa.Array) -> None:
        self.present = bodies.is_valid().to_numpy(zero_copy_only=False)
        non_null_bodies = bodies.drop_null()
        offsets = _lengths_to_offsets(
            pc.binary_length(non_null_bodies).to_numpy()
        ).astype(np.int64)
        self.data = np.frombuffer(
            b"".join([*non_null_bodies.to_pylist(), bytes(8)]), np.uint8
        )
        self.zeros_at = offsets[-1]
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]
        self.broken = np.zeros(len(non_null_bodies), bool)

    def read_all(self, schema: AvroSchema) -> pa.Array:
        values = self._read(schema, np.arange(len(self.at)))
        is_valid = self.present.copy()
        is_valid[self.present] = ~self.broken & (self.at == self.end)
        return values.take(pa.array(self.present.cumsum() - 1, mask=~is_valid))

    def _read(self, schema: AvroSchema, rows: np.ndarray) -> pa.Array:
        if (null_index := null_branch_index(schema)) is not None:
            branches = self._longs(rows)
            has_value = branches == 1 - null_index
            self.broken[rows] |= ~has_value & (branches != null_index)
            values = self._read(schema[1 - null_index], rows[has_value])
            return values.take(pa.array(has_value.cumsum() - 1, mask=~has_value))
        avro_type = type_name(schema)
        if avro_type == "record":
            columns = {
                field["name"]: self._read(field["type"], rows)
                for field in schema["fields"]
            }
            return pa.StructArray.from_arrays(
                list(columns.values()), names=list(columns)
            )
        if avro_type == "array":
            return self._arrays(schema["items"], rows)
        if avro_type == "string":
            return self._strings(rows)
        if avro_type in _FIXED_WIDTH_DTYPES:
            width = _FIXED_WIDTH_DTYPES[avro_type].itemsize
            raw = self.data[self._advance(rows, width)[:, None] + np.arange(width)]
            numbers = raw.ravel().view(_FIXED_WIDTH_DTYPES[avro_type])
            return pa.array(numbers != 0 if avro_type == "boolean" else numbers)
        longs = self._longs(rows)
        if avro_type == "int":
            self.broken[rows] |= longs != longs.astype(np.int32)
        return pa.array(longs.astype(np.int32 if avro_type == "int" else np.int64))

    def _fitting(self, rows: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Flag out-of-bounds reads as broken and return ``sizes``, with 0 for all broken bodies."""
        self.broken[rows] |= (sizes < 0) | (sizes > self.end[rows] - self.at[rows])
        return np.where(self.broken[rows], 0, sizes)

    def _advance(self, rows: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Advance each read offset by ``sizes`` bytes and return the start offsets."""
        starts = self.at[rows]
        self.at[rows] += self._fitting(rows, sizes)
        return np.where(self.broken[rows], self.zeros_at, starts)

    def _longs(self, rows: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for shift in range(0, 64, 7):
            byte = self.data[self._advance(rows[pending], 1)]
            zigzag[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            pending = pending[byte > 0x7F]
            if not pending.size:
                break
        self.broken[rows[pending]] = True
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag.view(np.int64) & 1)

    def _strings(self, rows: np.ndarray) -> pa.Array:
        sizes = self._fitting(rows, self._longs(rows))
        shifts = self._advance(rows, sizes) - _lengths_to_offsets(sizes)[:-1]
        raw = _build_binary_array(
            self.data[np.repeat(shifts, sizes) + np.arange(sizes.sum())], sizes
        )
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            strings = pa.array(
                [data.decode(errors="replace") for data in raw.to_pylist()]
            )
            self.broken[rows] |= np.asarray(
                pc.not_equal(strings.cast(pa.binary()), raw)
            )
            return strings

    def _arrays(self, item_schema: AvroSchema, rows: np.ndarray) -> pa.Array:
        """Read array blocks until an empty one; a negative count is followed by a byte size."""
        pending = np.arange(len(rows))
        parent_chunks = [pending[:0]]
        items = [self._read(item_schema, rows[:0])]
        while pending.size:
            counts = self._longs(rows[pending])
            self._longs(rows[pending[counts < 0]])
            counts = self._fitting(rows[pending], np.abs(counts))
            for item_index in range(counts.max()):
                parent_chunks.append(pending[counts > item_index])
                items.append(self._read(item_schema, rows[parent_chunks[-1]]))
            pending = pending[counts > 0]
        parent_indices = np.concatenate(parent_chunks)
        sorted_items = pa.concat_arrays(items).take(
            np.argsort(parent_indices, kind="stable")
        )
        return pa.ListArray.from_arrays(
            _lengths_to_offsets(np.bincount(parent_indices, minlength=len(rows))),
            sorted_items,
        )
