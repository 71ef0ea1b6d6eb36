"""Between Arrow batches and Python tuples, without the losses of pandas: integers, decimals and nulls stay exact."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 4_096
# As Python objects, values take many times the room that they do in Arrow.
_CONVERSION_SLICE_BYTES = 256 << 10


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """Call this on the driver, which alone can parse a schema."""
    return to_arrow_schema(
        (StructType.fromDDL(schema) if isinstance(schema, str) else schema).toNullable()
    )


def batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """A struct becomes a tuple, an array a list and a map a dict. A batch is converted a small slice at a time."""
    for batch in batches:
        step = max(1, batch.num_rows * _CONVERSION_SLICE_BYTES // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            yield from zip(*map(_values, batch.slice(start, step).columns))


def iter_chunks(items: Iterable, size: int = _BATCH_ROWS) -> Iterator[list]:
    items = iter(items)
    while chunk := list(islice(items, size)):
        yield chunk


def tuples_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Only one batch of the rows is held at a time."""
    for chunk in iter_chunks(rows):
        columns = [
            pa.array(values, field.type)
            for values, field in zip(zip(*chunk), schema, strict=True)
        ]
        yield pa.record_batch(columns, schema=schema)


def _values(column: pa.Array) -> list:
    """Structs and arrays are converted by column, which spares a dict for every struct."""
    kind = column.type
    if pa.types.is_struct(kind) and kind.num_fields:
        values = zip(*map(_values, column.flatten()))
    elif pa.types.is_list(kind):
        items = iter(_values(pc.list_flatten(column)))
        values = (
            list(islice(items, length or 0))
            for length in pc.list_value_length(column).to_pylist()
        )
    else:
        values = column.to_pylist()
        return (
            [_convert_nested_value(value, kind) for value in values]
            if pa.types.is_nested(kind)
            else values
        )
    return [
        value if is_valid else None
        for value, is_valid in zip(values, column.is_valid().to_numpy(False))
    ]


def _convert_nested_value(value: Any, kind: pa.DataType) -> Any:
    if value is None or not pa.types.is_nested(kind):
        return value
    if pa.types.is_struct(kind):
        return tuple(
            _convert_nested_value(value[field.name], field.type) for field in kind
        )
    if pa.types.is_map(kind):
        return {
            _convert_nested_value(key, kind.key_type): _convert_nested_value(
                item, kind.item_type
            )
            for key, item in value
        }
    return [_convert_nested_value(item, kind.value_type) for item in value]
