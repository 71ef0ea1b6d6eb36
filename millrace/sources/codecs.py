"""Avro and Protobuf codecs for payload columns, for clusters without Spark's optional JARs for those formats.

A payload that is not exactly one valid message decodes to null.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Maps Avro primitive types to Spark SQL types.
_AVRO_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "bytes": "binary",
    "string": "string",
}
# Maps Spark SQL scalar types to Protobuf field types.
_PROTOBUF_TYPES = {
    "boolean": "TYPE_BOOL",
    "int": "TYPE_INT32",
    "bigint": "TYPE_INT64",
    "float": "TYPE_FLOAT",
    "double": "TYPE_DOUBLE",
    "binary": "TYPE_BYTES",
    "string": "TYPE_STRING",
}
_STRING_MAP = "map<string,string>"

# A proto3 message definition: field number -> (field name, Spark SQL type).
MessageFields = Mapping[int, tuple[str, str]]


def from_avro(payload: Column | str, schema: Any) -> Column:
    """Decode headerless Avro values using the writer `schema`, given as parsed JSON."""
    return _make_converter_udf(
        lambda: partial(decode_avro, schema), _avro_to_spark_type(schema)
    )(payload)


def from_protobuf(payload: Column | str, fields: MessageFields) -> Column:
    columns = ", ".join(f"{name} {data_type}" for name, data_type in fields.values())
    return _make_converter_udf(
        lambda: ProtobufCodec(fields).decode, f"struct<{columns}>"
    )(payload)


def to_protobuf(struct_col: Column | str, fields: MessageFields) -> Column:
    return _make_converter_udf(lambda: ProtobufCodec(fields).encode, "binary")(
        struct_col
    )


def _make_converter_udf(
    make_converter: Callable[[], Callable], return_type: str
) -> Callable[[Column | str], Column]:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def convert_batch(values: pa.Array) -> pa.Array:
        convert = make_converter()
        return pa.array(
            [None if value is None else convert(value) for value in values.to_pylist()],
            arrow_type,
        )

    return arrow_udf(convert_batch, return_type)


def _avro_to_spark_type(schema: Any) -> str:
    match schema:
        case ["null", inner] | [inner, "null"]:
            return _avro_to_spark_type(inner)
        case {"type": "record", "fields": fields}:
            return (
                "struct<"
                + ", ".join(
                    f"`{field['name']}` {_avro_to_spark_type(field['type'])}"
                    for field in fields
                )
                + ">"
            )
        case {"type": "enum"}:
            return "string"
        case {"type": "array", "items": item_schema}:
            return f"array<{_avro_to_spark_type(item_schema)}>"
        case {"type": "map", "values": value_schema}:
            return f"map<string, {_avro_to_spark_type(value_schema)}>"
        case str() if schema in _AVRO_TYPES:
            return _AVRO_TYPES[schema]
    raise ValueError(f"unsupported Avro type: {schema}")


def decode_avro(schema: Any, payload: bytes) -> Any:
    buffer = io.BytesIO(payload)
    try:
        value = _read(buffer, schema)
    except ValueError:
        return None
    return None if buffer.read(1) else value


def _read_bytes(buffer: io.BytesIO, size: int) -> bytes:
    data = buffer.read(max(size, 0))
    if len(data) != size:
        raise ValueError("the payload ends too early")
    return data


def _read_zigzag_varint(buffer: io.BytesIO, bits: int = 64) -> int:
    zigzag = 0
    for shift in range(0, bits, 7):
        (byte,) = _read_bytes(buffer, 1)
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80:
            break
    if byte >= 0x80 or zigzag >> bits:
        raise ValueError("an integer is too long")
    return (zigzag >> 1) ^ -(zigzag & 1)


def _read_indexed_option(buffer: io.BytesIO, options: list) -> Any:
    index = _read_zigzag_varint(buffer)
    if not 0 <= index < len(options):
        raise ValueError("no such branch or symbol")
    return options[index]


def _read_block_items(buffer: io.BytesIO, read_item: Callable[[], Any]) -> list:
    items = []
    while count := _read_zigzag_varint(buffer):
        if count < 0:
            _read_zigzag_varint(buffer)
        items.extend(read_item() for _ in range(abs(count)))
    return items


def _read(buffer: io.BytesIO, schema: Any) -> Any:
    match schema:
        case "null":
            return None
        case "int" | "long":
            return _read_zigzag_varint(buffer, 32 if schema == "int" else 64)
        case "string":
            return _read_bytes(buffer, _read_zigzag_varint(buffer)).decode()
        case "bytes":
            return _read_bytes(buffer, _read_zigzag_varint(buffer))
        case "boolean" | "float" | "double":
            struct_format = {"boolean": "?", "float": "<f", "double": "<d"}[schema]
            return struct.unpack(
                struct_format, _read_bytes(buffer, struct.calcsize(struct_format))
            )[0]
        case list(branches):
            return _read(buffer, _read_indexed_option(buffer, branches))
        case {"type": "record", "fields": fields}:
            return {field["name"]: _read(buffer, field["type"]) for field in fields}
        case {"type": "enum", "symbols": symbols}:
            return _read_indexed_option(buffer, symbols)
        case {"type": "array", "items": item_schema}:
            return _read_block_items(buffer, lambda: _read(buffer, item_schema))
        case {"type": "map", "values": value_schema}:
            return dict(
                _read_block_items(
                    buffer,
                    lambda: (_read(buffer, "string"), _read(buffer, value_schema)),
                )
            )


class ProtobufCodec:
    """Converts between Protobuf payloads and dicts using a message type built from `fields`."""

    def __init__(self, fields: MessageFields):
        try:
            from google.protobuf import descriptor_pb2, message, message_factory
        except ImportError as error:
            raise ImportError(
                "Protobuf payloads need the package 'protobuf' on every executor"
            ) from error

        file_proto = descriptor_pb2.FileDescriptorProto(
            name="payload.proto", syntax="proto3"
        )
        payload_proto = file_proto.message_type.add(name="Payload")
        for number, (name, data_type) in fields.items():
            if data_type != _STRING_MAP:
                payload_proto.field.add(
                    name=name, number=number, type=_PROTOBUF_TYPES[data_type]
                )
                continue
            map_entry = payload_proto.nested_type.add(
                name=name.title().replace("_", "") + "Entry",
                options={"map_entry": True},
            )
            map_entry.field.add(name="key", number=1, type="TYPE_STRING")
            map_entry.field.add(name="value", number=2, type="TYPE_STRING")
            payload_proto.field.add(
                name=name,
                number=number,
                type="TYPE_MESSAGE",
                label="LABEL_REPEATED",
                type_name=map_entry.name,
            )
        self._message = message_factory.GetMessages([file_proto])["Payload"]
        self._errors = (message.DecodeError, UnicodeDecodeError)
        self._types = dict(fields.values())

    def decode(self, payload: bytes) -> dict | None:
        try:
            message = self._message.FromString(payload)
        except self._errors:
            return None
        return self._with_plain_maps(
            {name: getattr(message, name) for name in self._types}
        )

    def encode(self, row: dict) -> bytes:
        return self._message(**self._with_plain_maps(row)).SerializeToString(
            deterministic=True
        )

    def _with_plain_maps(self, row: dict) -> dict:
        return {
            name: dict(value or ()) if self._types[name] == _STRING_MAP else value
            for name, value in row.items()
        }
