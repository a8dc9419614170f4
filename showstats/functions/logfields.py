"""Column expressions over raw access log lines.

A line holds up to eleven fields separated by single spaces. A field that opens
with a double quote runs to the next double quote that is followed by a space
or by the end of the line; its value is the text between the quotes. Other
fields run to the next space. Empty values (including ``""``) are null, fields
past the eleventh are dropped and missing ones are null. Everything stays text.

The split is one regular expression pass per line, done on the JVM: the line is
rewritten into its field values joined by NUL characters and then split. A line
that already holds a NUL is escaped first (``\\x01`` becomes ``\\x01\\x03`` and
NUL becomes ``\\x01\\x02``), which changes no field boundary, and its fields are
unescaped after the split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from showstats.schemas import LOG_FIELDS
from showstats.spec import SHORT_TOKEN_BYTES

# One field: a quoted value up to a quote followed by a space or the line end,
# or else an unquoted run of non-space characters (possibly empty).
_FIELD = r'(?:"(.*?)"(?= |\z)|([^ ]*))'
# A whole line: the first field, up to ten more, then anything (dropped).
LINE_PATTERN = "(?s)^" + _FIELD + "".join("(?: " + _FIELD + ")?" for _ in LOG_FIELDS[1:]) + ".*"
_SEP = "\u0000"
_ESC = "\u0001"
_REPLACEMENT = _SEP.join(f"${2 * i + 1}${2 * i + 2}" for i in range(len(LOG_FIELDS)))

# The bracketed time field, for example [15/Jan/2024:08:00:00.
LOG_TIME_FORMAT = "'['dd/MMM/yyyy:HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_nul(line: Column | str) -> Column:
    """True for a line that holds a NUL character and needs escaping."""
    return F.instr(_col(line), _SEP) > 0


def split_fields(line: Column | str) -> Column:
    """Array of the field values of a raw line, eleven entries, empty string for none.

    Values of a line that held a NUL are still escaped; :func:`field_columns`
    undoes that.
    """
    line = _col(line)
    escaped = F.regexp_replace(F.regexp_replace(line, _ESC, _ESC + "\u0003"), _SEP, _ESC + "\u0002")
    safe = F.when(has_nul(line), escaped).otherwise(line)
    return F.split(F.regexp_replace(safe, F.lit(LINE_PATTERN), F.lit(_REPLACEMENT)), "\\x00")


def _unescape(value: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(value, _ESC + "\u0002", _SEP), _ESC + "\u0003", _ESC)


def field_columns(fields: Column, nul: Column, names=LOG_FIELDS) -> list[Column]:
    """The named field columns of an array from :func:`split_fields`, empty as null.

    ``nul`` tells whether the line was escaped (see :func:`has_nul`).
    """
    out = []
    for n in names:
        raw = F.nullif(F.get(fields, F.lit(LOG_FIELDS.index(n))), F.lit(""))
        out.append(F.when(nul, _unescape(raw)).otherwise(raw).alias(n))
    return out


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one of spaces only."""
    return F.btrim(_col(line), F.lit(" ")) == F.lit("")


def parse_log_time(time_text: Column | str) -> Column:
    """Wall-clock time of a ``[dd/MMM/yyyy:HH:mm:ss`` field; null when it is not a real time.

    The offset field is ignored. The ``try_`` parse guards the strict parse so a
    bad value gives null instead of failing the job under ANSI mode.
    """
    t = _col(time_text)
    return F.when(
        F.try_to_timestamp(t, F.lit(LOG_TIME_FORMAT)).isNotNull(),
        F.to_timestamp_ntz(t, F.lit(LOG_TIME_FORMAT)),
    )


def identity(token: Column | str) -> Column:
    """Account identity inside an auth token.

    Null token: null. At most 37 UTF-8 bytes: the empty string. Otherwise the
    text between the first and second dot when there is a dot, else the text
    after the last dash when there is a dash, else null.
    """
    t = _col(token)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(F.octet_length(t) <= SHORT_TOKEN_BYTES, F.lit(""))
        .when(t.contains("."), F.split_part(t, F.lit("."), F.lit(2)))
        .when(t.contains("-"), F.substring_index(t, "-", -1))
    )


def starts_with(col: Column | str, prefix: str) -> Column:
    """Literal, case-sensitive prefix test; null never matches."""
    return F.coalesce(_col(col).startswith(prefix), F.lit(False))


def anchored(pattern: str) -> str:
    """Put ``^`` in front of a pattern unless it already begins with one."""
    return pattern if pattern.startswith("^") else "^" + pattern


def matches_anchored(col: Column | str, pattern: str) -> Column:
    """True when the text contains a match of the anchored Java regex; null never matches."""
    return F.coalesce(_col(col).rlike(anchored(pattern)), F.lit(False))
