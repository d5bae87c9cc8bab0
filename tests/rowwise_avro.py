"""A deliberately plain, one-record-at-a-time Avro reader used as a test oracle.

It follows the Avro specification directly (zigzag varints, length-prefixed
strings, little-endian floats, union branch index) and is independent of the
vectorised decoder in the library.
"""

from __future__ import annotations

import json
import struct


class Truncated(Exception):
    pass


def _read_long(buf: bytes, pos: int, max_bytes: int = 10):
    acc = 0
    for k in range(max_bytes):
        if pos >= len(buf):
            raise Truncated("varint runs past the end")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << (7 * k)
        if b < 0x80:
            return (acc >> 1) ^ -(acc & 1), pos
    raise ValueError("varint too long")


def _read(buf: bytes, pos: int, t):
    if isinstance(t, list):
        idx, pos = _read_long(buf, pos)
        if idx < 0 or idx >= len(t):
            raise ValueError("bad union branch")
        return _read(buf, pos, t[idx])
    if isinstance(t, dict):
        if t["type"] == "enum":
            i, pos = _read_long(buf, pos, 5)
            if not 0 <= i < len(t["symbols"]):
                raise ValueError("bad enum index")
            return t["symbols"][i], pos
        t = t["type"]
    if t == "null":
        return None, pos
    if t in ("int", "long"):
        v, pos = _read_long(buf, pos, 5 if t == "int" else 10)
        if t == "int" and not -(2**31) <= v < 2**31:
            raise ValueError("int out of range")
        return v, pos
    if t == "boolean":
        if pos >= len(buf) or buf[pos] > 1:
            raise ValueError("bad boolean")
        return buf[pos] == 1, pos + 1
    if t in ("float", "double"):
        w = 4 if t == "float" else 8
        if pos + w > len(buf):
            raise Truncated("float runs past the end")
        return struct.unpack("<f" if w == 4 else "<d", buf[pos:pos + w])[0], pos + w
    if t in ("string", "bytes"):
        n, pos = _read_long(buf, pos)
        if n < 0 or pos + n > len(buf):
            raise Truncated("string runs past the end")
        raw = buf[pos:pos + n]
        return (raw.decode("utf-8") if t == "string" else raw), pos + n
    raise NotImplementedError(t)


def decode_frame(value: bytes | None, schemas: dict[int, str]):
    """Return ``(schema_id, record dict)`` or ``(reason, None)``."""
    if value is None:
        return "null_value", None
    if len(value) < 5 or value[0] != 0:
        return "bad_frame", None
    sid = struct.unpack(">i", value[1:5])[0]
    if sid not in schemas:
        return "unknown_schema", None
    doc = json.loads(schemas[sid])
    pos = 5
    out = {}
    try:
        for f in doc["fields"]:
            out[f["name"]], pos = _read(value, pos, f["type"])
    except (Truncated, ValueError, UnicodeDecodeError):
        return "bad_body", None
    if pos != len(value):
        return "bad_body", None
    return sid, out
