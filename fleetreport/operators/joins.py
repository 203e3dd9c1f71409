"""Broadcasting a lookup side only when its size is known to be small.

A broadcast hash join copies one side whole to every executor.  That is the
right plan for the scope rules, the requested periods or a roster, which
hold tens to thousands of rows, and the wrong one for anything that grows
with the uploads.  ``small_lookup`` hints the broadcast only after a bounded
count (at most ``max_rows + 1`` rows are read) shows the side fits;
otherwise the join is left to the planner, which shuffles both sides (and
adaptive execution may still pick a broadcast from sizes it measures).

A lookup side is usually a grouping, filter or distinct of a small input
table, and cannot hold more rows than that table.  Passing the table as
``bounded_by`` checks it instead; the answer is remembered for that
DataFrame object, so the many joins of one job against the same scope or
period table cost one check between them.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is broadcast to every executor.  The
# sides broadcast here are narrow (a few ids and a name), so this bounds the
# broadcast at a few megabytes.
BROADCAST_MAX_ROWS = 100_000

_checked: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()
_counted: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def remember_rows(df: DataFrame, rows: int) -> None:
    """Record the exact row count of ``df``, measured by a job that ran anyway, for later checks."""
    _counted[df] = rows


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    if df in _counted:
        return _counted[df] <= max_rows
    answers = _checked.setdefault(df, {})
    if max_rows not in answers:
        answers[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return answers[max_rows]


def small_lookup(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                 bounded_by: DataFrame | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    ``bounded_by`` is a table that holds at least as many rows as ``df``
    (``df`` is derived from it without multiplying rows); when given, that
    table is checked instead of ``df``.
    """
    return F.broadcast(df) if fits_broadcast(df if bounded_by is None else bounded_by, max_rows) else df
