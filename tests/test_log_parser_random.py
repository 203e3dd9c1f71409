"""The lock-line expression against a brute-force parser, on generated device logs.

The logs are made up for the test: record codes with spaces, lower case
and quotes, plain and quoted fields (with commas and doubled quotes), short
and long lines, both line ends and an optional final line end.
"""

import csv

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetreport.functions.logs import lock_text

CODES = ["2D", " 2 D", "2D ", "2d", "2 d", '"2D"', '" 2D "', "1A", "XX", "", "2DD", "D2"]
PLAIN = st.text(alphabet="abcXYZ019 :-./", max_size=6)
QUOTED = st.text(alphabet='ab ,"1', max_size=6).map(lambda s: '"' + s.replace('"', '""') + '"')
LINE = st.tuples(st.sampled_from(CODES), st.lists(st.one_of(PLAIN, QUOTED), max_size=9)).map(
    lambda cf: ",".join([cf[0], *cf[1]]))
LOG = st.tuples(st.lists(LINE, min_size=1, max_size=8), st.sampled_from(["\n", "\r\n"]), st.booleans()).map(
    lambda p: p[1].join(p[0]) + (p[1] if p[2] else ""))


def brute_force_lock_text(raw, positions=range(2, 9)):
    """Fields of the last line whose first field, without spaces, is 2D; None when no line is."""
    last = None
    for line in raw.split("\n"):
        line = line[:-1] if line.endswith("\r") else line
        fields = next(csv.reader([line])) if line else [""]
        if fields and fields[0].replace(" ", "") == "2D":
            last = fields
    if last is None:
        return None
    padded = last + [""] * 8
    return " ".join(padded[p - 1] for p in positions)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(LOG, st.none()), min_size=1, max_size=25))
def test_lock_text_matches_brute_force(spark, logs):
    df = spark.createDataFrame([(i, raw) for i, raw in enumerate(logs)], "i int, raw string")
    got = {r.i: (r.full, r.texts) for r in df.select(
        "i", lock_text(F.col("raw")).alias("full"), lock_text(F.col("raw"), (6, 7, 8)).alias("texts")).collect()}
    for i, raw in enumerate(logs):
        expected = (None, None) if raw is None else (brute_force_lock_text(raw), brute_force_lock_text(raw, (6, 7, 8)))
        assert got[i] == expected, raw
