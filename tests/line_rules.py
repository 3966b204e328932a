"""A plain-Python reading of the incoming-line rules, used as the oracle in tests."""

from __future__ import annotations

import datetime as dt
import re

SPECS = {
    "users": [("bigint", True, None), ("string", True, None), ("time", True, None)],
    "topics": [("bigint", True, None), ("string", False, None), ("string", True, None),
               ("bigint", True, None), ("boolean", True, None), ("time", True, None)],
    "messages": [("bigint", True, None), ("string", True, None), ("bigint", True, None),
                 ("bigint", False, None), ("time", True, None)],
    "logs": [("int", True, range(1, 9)), ("bigint", False, None), ("time", True, None),
             ("int", False, range(1, 3)), ("bigint", False, None), ("boolean", True, None)],
}

TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|\+\d{2}(?::\d{2})?)?")
STRICT_TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d+)?")


def split(line: str):
    """Fields as (text, quoted); None when quotes are malformed."""
    out, i, n = [], 0, len(line)
    while True:
        j = i
        while j < n and line[j] == " ":
            j += 1
        if j < n and line[j] == '"':
            k, buf = j + 1, []
            while True:
                if k >= n:
                    return None
                if line[k] == '"':
                    if k + 1 < n and line[k + 1] == '"':
                        buf.append('"')
                        k += 2
                        continue
                    break
                buf.append(line[k])
                k += 1
            k += 1
            while k < n and line[k] == " ":
                k += 1
            if k < n and line[k] != ",":
                return None
            out.append(("".join(buf), True))
            i = k
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            text = line[i:k].strip(" ")
            if '"' in text:
                return None
            out.append((text, False))
            i = k
        if i >= n:
            return out
        i += 1


def parse_time(text: str, lenient: bool):
    m = (TIME if lenient else STRICT_TIME).fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(k)) for k in range(1, 7))
    frac = (m.group(7) or ".")[1:7].ljust(6, "0")
    try:
        t = dt.datetime(y, mo, d, h, mi, s, int(frac))
    except ValueError:
        return None
    zone = m.group(8) if lenient else None
    if zone and zone != "Z":
        hours = int(zone[1:3])
        minutes = int(zone[4:6]) if len(zone) > 3 else 0
        t -= dt.timedelta(hours=hours, minutes=minutes)
    return t


def parse_value(text, kind, lenient):
    if kind in ("int", "bigint"):
        if not re.fullmatch(r"[0-9]+", text):
            return None
        v = int(text)
        limit = 2**31 if kind == "int" else 2**63
        return v if v < limit else None
    if kind == "time":
        return parse_time(text, lenient)
    if kind == "boolean":
        low = text.lower()
        if low in (("true", "t") if lenient else ("true",)):
            return True
        if low in (("false", "f") if lenient else ("false",)):
            return False
        return None
    return text


def judge(line: str, table: str, lenient: bool = True):
    """(reason or None, typed values)."""
    spec = SPECS[table]
    fields = split(line)
    if fields is None or len(fields) != len(spec):
        return "field_count", None
    values = [None if (not q and t == "") else t for t, q in fields]
    typed = [None if v is None else parse_value(v, kind, lenient)
             for v, (kind, _, _) in zip(values, spec)]
    if any(v is not None and p is None for v, p in zip(values, typed)):
        return "bad_value", typed
    if any(req and v is None for v, (_, req, _) in zip(values, spec)):
        return "missing_value", typed
    if any(codes and p is not None and p not in codes for p, (_, _, codes) in zip(typed, spec)):
        return "unknown_code", typed
    return None, typed
