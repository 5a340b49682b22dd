"""A plain-Python statement of the record decoding rules, used to check the Spark decoder."""

from __future__ import annotations

import datetime as dt
import json
import re

STRING_FIELDS = ("event", "namespace", "host", "path", "method", "site", "app", "code", "referer",
                 "origin", "source", "uuid")
INT_FIELDS = ("page", "adId", "placementId", "count")
FIELDS = ("event", "namespace", "host", "path", "method", "site", "app", "code", "referer", "origin",
          "page", "adId", "placementId", "count", "timestamp", "source", "uuid")
DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
INSTANT_RE = re.compile(
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$")
_WS = " \t\n\r\x0b\x0c"


class Bad(Exception):
    pass


class Decimal(float):
    """A decimal number that remembers how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Bad("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise Bad(name)


def event_day(text: str) -> dt.date | None:
    if DATE_RE.match(text):
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    m = INSTANT_RE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    try:
        local = dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None
    off = m.group(8)
    if off != "Z":
        sign = 1 if off[0] == "+" else -1
        local -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return local.date()


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, Decimal):
        return v.text
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def decode_element(obj) -> tuple:
    if not isinstance(obj, dict):
        raise Bad("element")
    out = {}
    for f in STRING_FIELDS:
        out[f] = _text(obj.get(f))
    for f in INT_FIELDS:
        v = obj.get(f)
        if v is None:
            out[f] = None
        elif isinstance(v, bool) or not isinstance(v, int) or not (-2**31 <= v < 2**31):
            raise Bad(f)
        else:
            out[f] = v
    t = obj.get("timestamp")
    if t is None:
        out["timestamp"] = None
    elif not isinstance(t, str):
        raise Bad("timestamp type")
    else:
        day = event_day(t)
        if day is None:
            raise Bad("timestamp text")
        out["timestamp"] = day
    return tuple(out[f] for f in FIELDS)


def parse(value: str | None):
    if value is None:
        raise Bad("null")
    text = value.strip(_WS)
    if not text:
        raise Bad("blank")
    try:
        doc = json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_reject_constant, parse_float=Decimal)
    except (ValueError, Bad) as e:
        raise Bad("json") from e
    if isinstance(doc, dict):
        return [doc]
    if isinstance(doc, list):
        return doc
    raise Bad("shape")


def decode(value: str | None) -> list[tuple] | None:
    """Events of a record, or None when the record is bad."""
    try:
        return [decode_element(e) for e in parse(value)]
    except Bad:
        return None


def timestamp_texts(value: str | None) -> list[tuple[int, str, dt.date | None]] | None:
    """(element index, timestamp text, event day) for object-shaped records."""
    try:
        elems = parse(value)
    except Bad:
        return None
    if not all(isinstance(e, dict) for e in elems):
        return None
    return [(i, e["timestamp"], event_day(e["timestamp"])) for i, e in enumerate(elems)
            if isinstance(e.get("timestamp"), str)]
