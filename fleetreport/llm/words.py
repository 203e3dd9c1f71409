"""Column expressions for the words of a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space, in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def whole_text(text: Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(text, F.lit(""))


def row_key(doc_id: str, text: str) -> Column:
    """Names a row by its id and a hash of its text, so that decisions made on a few columns can find it again.

    Rows that agree in both get the same key, and so the same decision.
    """
    return F.concat_ws(":", F.col(doc_id).cast("string"), F.xxhash64(text).cast("string"))
