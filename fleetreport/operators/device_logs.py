"""Device logs as tables: one row per line, lock lines, and profiles of the lines.

Logs are split and parsed with built-in array and regular-expression
functions inside the scan.  An upload may be delivered twice, as identical
rows; copies are dropped after the log has been reduced to the lines, counts
or text that a result needs, so the log itself is never shuffled.
``device_log_events``, which returns nearly all of it, leaves copies out by
their position instead (``without_copies``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.functions.logs import (LOCK_CODE, LOG_FIELDS, csv_fields, has_lock_line, lock_text,
                                        log_lines, record_code)
from fleetreport.functions.text import is_service_download
from fleetreport.operators.copies import without_copies
from fleetreport.sources.tables import Tables

EVENT_COLUMNS = ["report_id", "driver_id", "upload_date", "line_no", *LOG_FIELDS, "field_count"]


def uploads_of(t: Tables, report_ids: DataFrame | None = None) -> DataFrame:
    """The upload table, or only the uploads whose report_id is in ``report_ids``.

    The lookup is a semi-join on the id, applied before any log is parsed;
    a small id table is broadcast by the planner, a large one shuffled.
    """
    if report_ids is None:
        return t.device_reports
    return t.device_reports.join(report_ids.select("report_id"), "report_id", "left_semi")


def last_lock_event(t: Tables, report_ids: DataFrame | None = None) -> DataFrame:
    """Per upload with a lock line, fields 2 to 8 of its last lock line joined by spaces.

    ``report_ids`` (a table with a ``report_id`` column) limits the result to those uploads.
    """
    return (
        uploads_of(t, report_ids).where(has_lock_line(F.col("raw_report")))
        .select("report_id", "driver_id", lock_text(F.col("raw_report")).alias("lock_text"))
        .dropDuplicates(["report_id"])
    )


def last_lock_text(t: Tables, report_ids: DataFrame | None = None) -> DataFrame:
    """Per upload with a lock line, only text1 to text3 of its last lock line."""
    return (
        uploads_of(t, report_ids).where(has_lock_line(F.col("raw_report")))
        .select("report_id", "driver_id", lock_text(F.col("raw_report"), (6, 7, 8)).alias("lock_text"))
        .dropDuplicates(["report_id"])
    )


def _lines(uploads: DataFrame, *extra: str) -> DataFrame:
    """Every non-empty log line of every row of ``uploads``, with its number and fields and the ``extra`` columns."""
    lines = uploads.where(F.col("raw_report").isNotNull()).select(
        "report_id", "driver_id", F.to_date("imported").alias("upload_date"), *extra,
        F.posexplode(log_lines(F.col("raw_report"))).alias("pos", "line"),
    ).where(F.col("line") != "")
    return lines.select(
        "report_id", "driver_id", "upload_date", *extra, (F.col("pos") + 1).cast("int").alias("line_no"),
        "line", csv_fields(F.col("line")).alias("fields"),
    )


def device_log_events(t: Tables, report_ids: DataFrame | None = None, redelivered: bool = True) -> DataFrame:
    """One row per non-empty log line with its positional fields and field count.

    ``report_ids`` (a table with a ``report_id`` column) limits the result to those uploads.  Pass
    ``redelivered=False`` for uploads known to be distinct, such as the ingested ones: no copies are looked for then.
    """
    if redelivered:
        t = t.replace(device_reports=without_copies(t.device_reports.where("raw_report IS NOT NULL")))
    lines = _lines(uploads_of(t, report_ids))
    fields = F.col("fields")
    cols = [record_code(fields[0]).alias("code")]
    cols += [F.try_element_at(fields, F.lit(i + 1)).alias(name) for i, name in enumerate(LOG_FIELDS) if i > 0]
    return lines.select("report_id", "driver_id", "upload_date", "line_no", *cols,
                        F.size(fields).cast("int").alias("field_count"))


def log_code_profile(t: Tables) -> DataFrame:
    """Per record code: lines, uploads holding it, and lines shorter or longer than eight fields.

    Lines are counted per delivered row and code inside the scan; the copies of an upload have equal counts, of
    which one is kept.
    """
    delivered = t.device_reports.withColumn("delivery", F.monotonically_increasing_id())
    size = F.size("fields")
    per_delivery = (
        _lines(delivered, "delivery").select("report_id", "delivery", record_code(F.col("fields")[0]).alias("code"),
                                             (size < 8).alias("short"), (size > 8).alias("long"))
        .groupBy("report_id", "delivery", "code")
        .agg(F.count("*").alias("lines"), F.count_if("short").alias("short"), F.count_if("long").alias("long"))
    )
    return (
        per_delivery.dropDuplicates(["report_id", "code"]).groupBy("code")
        .agg(F.sum("lines").alias("line_count"), F.count("*").alias("upload_count"),
             F.sum("short").alias("short_lines"), F.sum("long").alias("long_lines"))
    )


def malformed_log_lines(t: Tables) -> DataFrame:
    """Log lines that do not have exactly eight fields, for data-quality follow-up."""
    lines = _lines(t.device_reports).withColumn("field_count", F.size("fields").cast("int"))
    return lines.where(F.col("field_count") != 8).select(
        "report_id", "driver_id", "line_no", "field_count",
        F.when(F.col("field_count") < 8, F.lit("short")).otherwise(F.lit("long")).alias("problem"),
        "line",
    ).dropDuplicates(["report_id", "line_no"])


def lock_event_trend(t: Tables) -> DataFrame:
    """Monthly counts of every lock line by event name (all lock lines, not only the last)."""
    locked = t.device_reports.where(F.col("imported").isNotNull() & has_lock_line(F.col("raw_report")))
    events = (
        _lines(locked).where(record_code(F.col("fields")[0]) == LOCK_CODE)
        .select("report_id", "driver_id", "upload_date", "line_no",
                F.try_element_at("fields", F.lit(2)).alias("event"))
        .dropDuplicates(["report_id", "line_no"])
    )
    return (
        events.groupBy(F.trunc("upload_date", "month").alias("month_start"), "event")
        .agg(F.count("*").alias("lock_lines"), F.count_distinct("report_id").alias("uploads"),
             F.count_distinct("driver_id").alias("drivers"))
    )


def lock_rate_by_dealer(t: Tables) -> DataFrame:
    """Monthly share of service downloads that carry a lock event, per dealer of the driver."""
    rows = (
        t.device_reports.where(is_service_download())
        .select("report_id", "driver_id", F.trunc(F.to_date("imported"), "month").alias("month_start"),
                has_lock_line(F.col("raw_report")).alias("locked"))
        .dropDuplicates(["report_id"])
        .join(t.drivers.select("driver_id", "dealer_id"), "driver_id")
    )
    return (
        rows.groupBy("dealer_id", "month_start")
        .agg(F.count("*").alias("downloads"), F.count_if("locked").alias("locked"))
        .withColumn("lock_share", F.col("locked") / F.col("downloads"))
    )


# Splitting a line into fields with a regular expression, then unquoting.
LOG_LINES_CTE = r"""
uploads AS (SELECT DISTINCT report_id, driver_id, imported, raw_report FROM device_reports WHERE raw_report IS NOT NULL),
raw_lines AS (
    SELECT report_id, driver_id, CAST(imported AS DATE) AS upload_date,
           CAST(unnest(range(1, len(string_split(raw_report, chr(10))) + 1)) AS INTEGER) AS line_no,
           unnest(string_split(raw_report, chr(10))) AS raw_line
    FROM uploads
),
lines AS (
    SELECT report_id, driver_id, upload_date, line_no,
           CASE WHEN suffix(raw_line, chr(13)) THEN raw_line[1:-2] ELSE raw_line END AS line
    FROM raw_lines
),
parsed AS (
    SELECT *, list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
           ) AS fields
    FROM lines WHERE line <> ''
),
events AS (
    SELECT report_id, driver_id, upload_date, line_no, replace(fields[1], ' ', '') AS code,
           fields[2] AS event, fields[3] AS date_stamp, fields[4] AS time_stamp, fields[5] AS event_code,
           fields[6] AS text1, fields[7] AS text2, fields[8] AS text3,
           CAST(len(fields) AS INTEGER) AS field_count, line, fields
    FROM parsed
)"""

# Last lock line per upload from the exploded lines.
LOCK_EVENTS_CTE = LOG_LINES_CTE + r""",
last_lock AS (
    SELECT report_id, driver_id, arg_max(fields, line_no) AS fields
    FROM events WHERE code = '2D' GROUP BY report_id, driver_id
)"""

DEVICE_LOG_EVENTS_SQL = f"""WITH {LOG_LINES_CTE}
SELECT report_id, driver_id, upload_date, line_no, code, event, date_stamp, time_stamp, event_code,
       text1, text2, text3, field_count FROM events"""

LAST_LOCK_EVENT_SQL = f"""WITH {LOCK_EVENTS_CTE}
SELECT report_id, driver_id,
       concat_ws(' ', coalesce(fields[2], ''), coalesce(fields[3], ''), coalesce(fields[4], ''),
                 coalesce(fields[5], ''), coalesce(fields[6], ''), coalesce(fields[7], ''),
                 coalesce(fields[8], '')) AS lock_text
FROM last_lock"""

LAST_LOCK_TEXT_SQL = f"""WITH {LOCK_EVENTS_CTE}
SELECT report_id, driver_id,
       concat_ws(' ', coalesce(fields[6], ''), coalesce(fields[7], ''), coalesce(fields[8], '')) AS lock_text
FROM last_lock"""

LOG_CODE_PROFILE_SQL = f"""WITH {LOG_LINES_CTE}
SELECT code, count(*) AS line_count, count(DISTINCT report_id) AS upload_count,
       count(*) FILTER (WHERE field_count < 8) AS short_lines,
       count(*) FILTER (WHERE field_count > 8) AS long_lines
FROM events GROUP BY code"""

MALFORMED_LOG_LINES_SQL = f"""WITH {LOG_LINES_CTE}
SELECT report_id, driver_id, line_no, field_count,
       CASE WHEN field_count < 8 THEN 'short' ELSE 'long' END AS problem, line
FROM events WHERE field_count <> 8"""

LOCK_EVENT_TREND_SQL = f"""WITH {LOG_LINES_CTE}
SELECT CAST(date_trunc('month', upload_date) AS DATE) AS month_start, event,
       count(*) AS lock_lines, count(DISTINCT report_id) AS uploads, count(DISTINCT driver_id) AS drivers
FROM events WHERE code = '2D' AND upload_date IS NOT NULL GROUP BY ALL"""
