"""A plain-Python statement of the log line rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt

FIELDS = ("ip_addr", "bar", "remote_user", "time", "timezone", "request", "status",
          "body_size", "http_referrer", "user_agent", "forwarded")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def split(line: str) -> list[str | None]:
    """Walk the line left to right, one field at a time."""
    out: list[str] = []
    i, n = 0, len(line)
    while len(out) < len(FIELDS):
        if i < n and line[i] == '"':
            j = i + 1
            end = -1
            while True:
                k = line.find('"', j)
                if k < 0:
                    break
                if k + 1 == n or line[k + 1] == " ":
                    end = k
                    break
                j = k + 1
            if end >= 0:
                out.append(line[i + 1:end])
                i = end + 1
            else:
                k = line.find(" ", i)
                k = n if k < 0 else k
                out.append(line[i:k])
                i = k
        else:
            k = line.find(" ", i)
            k = n if k < 0 else k
            out.append(line[i:k])
            i = k
        if i < n and line[i] == " ":
            i += 1
        elif i >= n:
            break
        else:
            break
    out += [""] * (len(FIELDS) - len(out))
    return [v if v != "" else None for v in out]


def parse_time(text: str | None) -> dt.datetime | None:
    if text is None or len(text) != 21 or text[0] != "[":
        return None
    try:
        day, mon, rest = text[1:3], text[4:7], text[8:]
        if text[3] != "/" or text[7] != "/" or mon not in MONTHS or not day.isdigit():
            return None
        year, hh, mm, ss = rest[0:4], rest[5:7], rest[8:10], rest[11:13]
        if rest[4] != ":" or rest[7] != ":" or rest[10] != ":":
            return None
        if not all(p.isdigit() for p in (year, hh, mm, ss)):
            return None
        return dt.datetime(int(year), MONTHS.index(mon) + 1, int(day), int(hh), int(mm), int(ss))
    except ValueError:
        return None


def is_blank(line: str) -> bool:
    return line.strip(" ") == ""
