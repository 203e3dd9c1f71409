"""One timeline of device events per driver, put together from all uploaded logs.

Every log repeats what the device still remembers, so one event may lie in several logs.  Events are dated by the
device's own clock; the order in which uploads arrive does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetreport.operators.device_logs import EVENT_COLUMNS, LOG_LINES_CTE, device_log_events
from fleetreport.sources.tables import Tables

EVENT_KEY = ["driver_id", "event_time", "code", "event", "event_code", "text1", "text2", "text3"]


def event_time(date_stamp: str = "date_stamp", time_stamp: str = "time_stamp") -> Column:
    """The time of a log line: ``MM/DD/YY`` of this century and ``HH:MM:SS``, spaces around them ignored; else NULL."""
    stamp = F.concat(F.trim(date_stamp), F.lit(" "), F.trim(time_stamp))
    iso = F.concat(F.lit("20"), stamp.substr(7, 2), F.lit("-"), stamp.substr(1, 2), F.lit("-"), stamp.substr(4, 2), stamp.substr(9, 9))
    written = stamp.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(written, iso).try_cast("timestamp_ntz")


def device_event_history(t: Tables) -> DataFrame:
    """Each event of each driver once, with the first upload that carries it and how many do.

    An upload delivered twice counts once, so copies need not be looked for.
    """
    events = device_log_events(t, redelivered=False).withColumn("event_time", event_time()).where("event_time IS NOT NULL")
    return events.groupBy(*EVENT_KEY).agg(F.min("report_id").alias("first_report_id"), F.count_distinct("report_id").alias("uploads"))


def undated_events(t: Tables) -> DataFrame:
    """The log lines without a real date and time, which the history leaves out; columns of ``device_log_events``.

    Copies are dropped from these few lines, not from the logs.
    """
    lines = device_log_events(t, redelivered=False).where(event_time().isNull())
    return lines.dropDuplicates(["report_id", "line_no"]).select(EVENT_COLUMNS)


_DATED_CTE = LOG_LINES_CTE + r""",
stamped AS (SELECT *, trim(date_stamp, ' ') AS d, trim(time_stamp, ' ') AS t FROM events),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{2}') AND regexp_full_match(t, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                   THEN try_strptime('20' || d[7:8] || '/' || d[1:5] || ' ' || t, '%Y/%m/%d %H:%M:%S') END AS event_time
    FROM stamped
)"""

DEVICE_EVENT_HISTORY_SQL = f"""WITH {_DATED_CTE}
SELECT driver_id, event_time, code, event, event_code, text1, text2, text3,
       min(report_id) AS first_report_id, count(DISTINCT report_id) AS uploads
FROM dated WHERE event_time IS NOT NULL GROUP BY ALL"""

UNDATED_EVENTS_SQL = f"""WITH {_DATED_CTE}
SELECT report_id, driver_id, upload_date, line_no, code, event, date_stamp, time_stamp, event_code, text1, text2, text3,
       field_count
FROM dated WHERE event_time IS NULL"""
