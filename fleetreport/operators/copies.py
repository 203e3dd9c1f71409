"""One row of each upload, without shuffling the uploads.

An upload may be delivered twice, as equal rows.  Dropping the copies by a shuffle would move every device log to
remove about one row in a hundred.  Instead the repeated ids are found from ids and row positions alone; the rows
stay where they are and only those that are not their id's first are left out.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.operators.joins import fits_broadcast
from fleetreport.session import materialize

# Repeated ids that are broadcast with their first position, 24 bytes each.
MAX_REPEATED = 1_000_000


def without_copies(rows: DataFrame, key: str = "report_id", max_repeated: int = MAX_REPEATED) -> DataFrame:
    """``rows`` with one row of each ``key``; rows of equal key must be copies.

    ``rows`` should be read straight from files, whose rows have positions.  Other rows, and those with more than
    ``max_repeated`` repeated keys, are shuffled by ``key``.  Rows without a key count as one.
    """
    place = F.struct(F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")).alias("_place")
    try:
        placed = rows.select("*", place)
    except AnalysisException:
        return rows.dropDuplicates([key])
    repeated = materialize(
        placed.groupBy(F.col(key).alias("_key")).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
        .where("_rows > 1").select("_key", "_first"))
    if not fits_broadcast(repeated, max_repeated):
        return rows.dropDuplicates([key])
    return (placed.join(F.broadcast(repeated), F.col(key).eqNullSafe(F.col("_key")), "left")
            .where("_first IS NULL OR _first = _place").drop("_key", "_first", "_place"))
