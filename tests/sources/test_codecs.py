import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.jobs.connectors.ingest import AVRO_EVENT_SCHEMA, PROTOBUF_EVENT_SCHEMA
from millrace.sources.codecs import ProtobufCodec, decode_avro

PROTOBUF = ProtobufCodec(PROTOBUF_EVENT_SCHEMA)
LONGS = st.integers(-(2**63), 2**63 - 1)
PROPERTIES = st.dictionaries(st.text(), st.text(), max_size=3)


def long(value: int) -> bytes:
    remaining = (value << 1) ^ (value >> 63)
    encoded = b""
    while remaining > 0x7F:
        remaining, encoded = remaining >> 7, encoded + bytes([remaining & 0x7F | 0x80])
    return encoded + bytes([remaining])


def text(value: str) -> bytes:
    return long(len(value.encode())) + value.encode()


@settings(database=None)
@given(LONGS, st.integers(0, 2), LONGS, PROPERTIES, st.booleans())
def test_avro_decodes_events_and_rejects_truncated_or_padded_payloads(
    user_id, enum_index, timestamp, properties, sized_blocks
):
    entries = [text(key) + text(value) for key, value in properties.items()]
    blocks = [
        (long(-1) + long(len(entry)) if sized_blocks else long(1)) + entry
        for entry in entries
    ]
    payload = b"".join(
        [long(user_id), long(enum_index), long(timestamp), long(1), *blocks, long(0)]
    )
    event_type = ["CLICK", "VIEW", "PURCHASE"][enum_index]
    assert decode_avro(AVRO_EVENT_SCHEMA, payload) == {
        "userId": user_id,
        "eventType": event_type,
        "timestamp": timestamp,
        "properties": properties,
    }
    assert decode_avro(AVRO_EVENT_SCHEMA, payload[:-1]) is None
    assert decode_avro(AVRO_EVENT_SCHEMA, payload + b"\0") is None


# Synthetic corrupt payloads: empty, invalid enum and union indexes, overlong varint, invalid UTF-8, huge block count.
@pytest.mark.parametrize(
    "payload",
    [
        b"",
        b"\2\6\2\0",
        b"\2\1\2\0",
        b"\2\0\2\4",
        b"\xff" * 11 + b"\0\2\0",
        b"\2\0\2\2\2\2\xff\0\0",
        b"\2\0\2\2" + long(2**62),
    ],
)
def test_corrupt_avro_decodes_to_null(payload):
    assert decode_avro(AVRO_EVENT_SCHEMA, payload) is None


def test_avro_decodes_boolean_double_bytes_and_array():
    field_types = {
        "on": "boolean",
        "share": "double",
        "raw": "bytes",
        "sizes": {"type": "array", "items": "int"},
    }
    schema = {
        "type": "record",
        "fields": [
            {"name": name, "type": avro_type} for name, avro_type in field_types.items()
        ],
    }
    payload = (
        b"\1"
        + struct.pack("<d", 0.25)
        + long(1)
        + b"\xff"
        + long(2)
        + long(-3)
        + long(4)
        + long(0)
    )
    assert decode_avro(schema, payload) == {
        "on": True,
        "share": 0.25,
        "raw": b"\xff",
        "sizes": [-3, 4],
    }


@settings(database=None, deadline=None)
@given(
    st.fixed_dictionaries(
        {
            "user_id": LONGS,
            "event_type": st.text(),
            "timestamp_ms": LONGS,
            "properties": PROPERTIES,
        }
    )
)
def test_protobuf_round_trip(event):
    assert PROTOBUF.decode(PROTOBUF.encode(event)) == event


def test_protobuf_defaults_unknown_fields_and_corruption():
    defaults = {"user_id": 0, "event_type": "", "timestamp_ms": 0, "properties": {}}
    assert PROTOBUF.decode(b"") == defaults
    assert PROTOBUF.decode(b"\x08\x96\x01\x48\x01") == defaults | {"user_id": 150}
    # Synthetic corrupt messages: one truncated and one with invalid UTF-8.
    assert PROTOBUF.decode(b"\x12\x05ab") is PROTOBUF.decode(b"\x12\x01\xff") is None
