"""Plain-Python statement of the strict payload rule, used only as a test oracle."""

from __future__ import annotations

import json

WHITE = " \t\n\r\x0b\x0c"


class _Reject(Exception):
    pass


def _no_constants(name):
    raise _Reject(name)


class _Obj(list):
    """An object's (name, value) pairs in order, duplicates kept."""


_decoder = json.JSONDecoder(parse_float=lambda s: ("num", s), parse_int=lambda s: ("num", s),
                            parse_constant=_no_constants, object_pairs_hook=_Obj)


def _text(v):
    if v is None:
        return None
    if isinstance(v, tuple):
        return v[1]
    if v is True:
        return "true"
    if v is False:
        return "false"
    return v


def strict_decode(payload: bytes | None, fields) -> tuple[dict | None, str | None]:
    """(fields dict, None) for a valid payload, (None, reason) otherwise."""
    if payload is None:
        return None, "null_payload"
    try:
        s = payload.decode("utf-8")
    except UnicodeDecodeError:
        return None, "bad_utf8"
    if s.strip(WHITE) == "":
        return None, "empty"
    i = len(s) - len(s.lstrip(" \t\n\r"))
    try:
        value, _ = _decoder.raw_decode(s, i)
    except (ValueError, _Reject):
        return None, "not_json"
    if not isinstance(value, _Obj):
        return None, "not_object"
    if any(isinstance(v, (_Obj, list)) for _, v in value):
        return None, "nested_field"
    if any(k not in fields for k, _ in value):
        return None, "unknown_field"
    out = {f: None for f in fields}
    for k, v in value:
        out[k] = _text(v)
    return out, None
