"""Parsing of the device event log embedded in each upload.

A log is text with one comma-separated record per line; positions are
``code, event, date_stamp, time_stamp, event_code, text1, text2, text3``.
Lines end at a line feed, and one carriage return before it is dropped.  A
field may be wrapped in double quotes and then hold commas; a doubled quote
inside stands for one quote.  Quotes never span lines.

Everything here is a built-in column expression evaluated in the JVM, so a
log is parsed inside the scan that reads it, with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the eight positional fields of a log record.
LOG_FIELDS = ("code", "event", "date_stamp", "time_stamp", "event_code", "text1", "text2", "text3")

# One field followed by its comma: a quoted field (quotes doubled inside) or
# any run of non-commas.  Applied to ``line + ','`` it yields every field.  The
# possessive quantifiers never give characters back, so fields of any length are matched without recursion.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD_PATTERN = rf'({QUOTED}|[^,]*),'

# A whole lock line: the first field is ``2D`` once every space is removed,
# bare or quoted, optionally followed by more fields.  Line feeds are the only
# line terminators ((?d)); a carriage return before one is left out of the
# capture when the line has no further fields and trimmed off otherwise.
LOCK_LINE_PATTERN = r'(?md)^((?: *2 *D *|" *2 *D *")(?:,[^\n]*)?)\r?$'

# The record code of a lock line, after every space is removed.
LOCK_CODE = "2D"


def drop_final_cr(line: Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(line, r"\r\z", "")


def unquote(field: Column) -> Column:
    """A quoted field loses its outer quotes and has doubled quotes halved."""
    quoted = field.rlike(rf"^{QUOTED}\z")
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Array of the unquoted fields of one log line (NULL for a NULL line)."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)


def record_code(first_field: Column) -> Column:
    """The record code: the first field with every space removed, case kept."""
    return F.replace(first_field, F.lit(" "), F.lit(""))


def last_lock_line(raw_report: Column) -> Column:
    """Text of the last lock line of a log, without its line end; NULL if none."""
    lines = F.regexp_extract_all(raw_report, F.lit(LOCK_LINE_PATTERN), 1)
    return drop_final_cr(F.try_element_at(lines, F.lit(-1)))


def has_lock_line(raw_report: Column) -> Column:
    """True when the log holds a lock line (false for a NULL log); nothing is extracted."""
    return F.coalesce(raw_report.rlike(LOCK_LINE_PATTERN), F.lit(False))


def joined_fields(fields: Column, positions: tuple[int, ...]) -> Column:
    """Fields at consecutive 1-based ``positions`` joined by single spaces; missing ones count as empty.

    The array is padded with empty strings and sliced, so ``fields`` is
    referenced once and evaluated once per row.  NULL when ``fields`` is NULL.
    """
    first, count = positions[0], len(positions)
    if list(positions) != list(range(first, first + count)):
        raise ValueError(f"positions must be consecutive: {positions}")
    padded = F.concat(fields, F.array_repeat(F.lit(""), first + count - 1))
    return F.array_join(F.slice(padded, first, count), " ")


def lock_text(raw_report: Column, positions: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8)) -> Column:
    """Fields of the last lock line joined by spaces, nothing trimmed; NULL without a lock line.

    The default positions are event through text3; ``(6, 7, 8)`` gives the
    three free-text fields only.  The log is searched once and only the
    matched line is split into fields.
    """
    return joined_fields(csv_fields(last_lock_line(raw_report)), positions)


def log_lines(raw_report: Column) -> Column:
    """Array of a log's lines, each without its final carriage return."""
    return F.transform(F.split(raw_report, "\n", -1), drop_final_cr)
