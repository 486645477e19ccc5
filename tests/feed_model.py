"""A straightforward line-by-line model of the feed rules, used as the
brute-force expectation for the Spark parser."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from taxilens.schema import TRIP_FIELDS
from pyspark.sql import types as T

NUMBER = re.compile(r"[+-]?(?:\d{1,3}(?:,\d{3})+|\d+)?(?:\.\d*)?")
TS = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)")


def split(text):
    """Returns (fields, closed)."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            if not closed:
                fields.append("".join(buf))
                return fields, False
            k = text.find(";", j)
            if k < 0:
                fields.append("".join(buf) + text[j:])
                return fields, True
            fields.append("".join(buf) + text[j:k])
            i = k + 1
        else:
            k = text.find(";", i)
            if k < 0:
                fields.append(text[i:])
                return fields, True
            fields.append(text[i:k])
            i = k + 1


def typed(raw, dtype):
    if raw == "" or raw is None:
        return None
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.TimestampNTZType):
        m = TS.fullmatch(raw)
        if not m:
            return None
        mo, d, y, h, mi, s, ap = m.groups()
        h = int(h)
        if not 1 <= h <= 12:
            return None
        h = h % 12 + (12 if ap == "PM" else 0)
        try:
            return datetime(int(y), int(mo), int(d), h, int(mi), int(s))
        except ValueError:
            return None
    if not NUMBER.fullmatch(raw) or not re.search(r"\d", raw):
        return None
    try:
        v = Decimal(raw.replace(",", ""))
    except InvalidOperation:
        return None
    if isinstance(dtype, T.DecimalType):
        q = v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if len(q.as_tuple().digits) - 2 > 16:
            return None
        return q
    return float(v)


def classify(line):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "blank", None
    fields, closed = split(text)
    if not closed:
        return "unclosed_quote", fields
    if fields[0] == "Trip ID":
        return "header", fields
    if len(fields) != 23:
        return "field_count", fields
    if fields[0] == "":
        return "missing_trip_id", fields
    return None, fields


def typed_row(fields):
    out = []
    for i, (_, dtype) in enumerate(TRIP_FIELDS):
        out.append(typed(fields[i] if i < len(fields) else None, dtype))
    return out
