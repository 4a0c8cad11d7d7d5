"""Decoding of raw memory pages."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    conv,
    shiftleft,
    shiftright,
    substring,
)
from pyspark.sql.types import StructField, StructType

from kerbstone.functions.columns import ColumnOrName
from kerbstone.model.pages import PageField, PageKind

_NUMPY_TYPES = {"i": "<i4", "f": "<f4", "u": "<u2"}


def packet_id(page: ColumnOrName) -> Column:
    """Extract the signed counter at the start of a physics or graphics page, without a UDF."""
    big_endian = concat(*(substring(page, position, 1) for position in (4, 3, 2, 1)))
    unsigned = conv(F.hex(big_endian), 16, 10).cast("bigint")
    return shiftright(shiftleft(unsigned, 32), 32).cast("int")


def decode_page(
    page: ColumnOrName, kind: PageKind, field_names: Sequence[str] | None = None
) -> Column:
    """Decode a page into a payload struct, or return null if its size does not match ``kind``.

    Spark SQL cannot reinterpret bytes as floats, so each Arrow batch is read with a NumPy
    structured dtype. Spark cannot prune fields inside the UDF; pass ``field_names`` to decode only
    a subset.
    """
    fields = [
        field
        for field in kind.fields
        if field_names is None or field.name in field_names
    ]
    payload_type = StructType(
        [StructField(field.name, field.data_type) for field in fields]
    )

    def decode(pages: pa.Array) -> pa.Array:
        return _decode_batch(pages, kind.size, fields)

    return arrow_udf(decode, payload_type)(page)


def _decode_batch(
    pages: pa.Array, page_size: int, fields: Sequence[PageField]
) -> pa.StructArray:
    page_dtype = np.dtype(
        {
            "names": [field.name for field in fields],
            "formats": [(_NUMPY_TYPES[field.code], field.shape) for field in fields],
            "offsets": [field.offset for field in fields],
            "itemsize": page_size,
        }
    )
    is_valid = pc.fill_null(pc.binary_length(pages), 0).to_numpy() == page_size
    records = np.frombuffer(
        b"".join(pages.filter(is_valid).to_numpy(zero_copy_only=False)), page_dtype
    )
    columns = [
        (_texts if field.is_text else _to_arrow_array)(records[field.name])
        for field in fields
    ]
    payloads = pa.StructArray.from_arrays(columns, names=page_dtype.names)
    return (
        payloads
        if is_valid.all()
        else payloads.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))
    )


def _to_arrow_array(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow array with one scalar, list or nested list per row."""
    column = pa.array(values.ravel())
    for length in reversed(values.shape[1:]):
        offsets = np.arange(0, len(column) + 1, length, dtype=np.int32)
        column = pa.ListArray.from_arrays(offsets, column)
    return column


def _texts(units: np.ndarray) -> pa.Array:
    """Decode rows of null-terminated UTF-16 code units, replacing lone surrogates with U+FFFD.

    Strings rarely change between pages, so only the distinct values are decoded.
    """
    terminated = units * np.logical_and.accumulate(units != 0, axis=1)
    raw = pa.Array.from_buffers(
        pa.binary(2 * units.shape[1]),
        len(units),
        [None, pa.py_buffer(terminated.tobytes())],
    ).dictionary_encode()
    strings = [
        data.decode("utf-16-le", "replace").rstrip("\0")
        for data in raw.dictionary.tolist()
    ]
    return pa.array(strings, pa.string()).take(raw.indices)
