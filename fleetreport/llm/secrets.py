"""Secrets in texts: certain patterns, and weak candidates confirmed by the parts of a credential around them.

A credential has parts: an access identifier, a secret and, often, an endpoint.  Some patterns are certain on
their own (``assign``, ``access``, ``hex``) and are always reported.  Weak candidates (a user name, a short or
unlabelled secret, a URL) are common in clean text, so one is reported only when complementary parts
stand near it:

* an ``identifier`` needs a secret, a ``secret`` needs an identifier, an ``endpoint`` needs both.

Near means within ``REACH`` characters.  The reaches of a document's identifiers, and those of its secrets, are
merged into disjoint scopes, and the candidates are interval-joined to these scopes.  Since scopes of one role
never overlap, few of them meet a candidate, however many parts a text holds.

A URL may hold the secret itself, so URLs hide what they contain only after linking.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetreport.llm.storage import stored
from fleetreport.llm.words import row_key, whole_text
from fleetreport.operators.joins import small_lookup

REACH = 200
BIN = 1024

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
IDENTIFIER = (r"""(?i)(?<![A-Za-z0-9])(?:access_?key(?:_?id)?|client_?id|account(?:_?id)?|user(?:_?name|_?id)?|login)"""
              r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+/_.=-]+)""")
OPAQUE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])"
          r"[A-Za-z0-9+/_=-]{20,}")
ENDPOINT = r"(?<![A-Za-z0-9])[a-z][a-z0-9+]{0,30}://[A-Za-z0-9_.:@/?&=%~+-]+"

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "identifier", "endpoint", "secret"]
CERTAIN = 3
# What each kind is a part of: identifiers and secrets open scopes.
IDENTIFIERS, SECRETS = ["access", "identifier"], ["assign", "hex", "secret"]


def _found(text: Column, kind: str, pattern: str, when: Column | None = None, value_group: int = 0,
           min_value: int = 1, short_kind: str | None = None) -> Column:
    """Matches of ``pattern`` in order, each with the characters since the last match, its length and its kind.

    Splitting the text by the pattern gives the gaps.  A match whose value is shorter than ``min_value`` is
    kept under ``short_kind`` (null: only to keep later positions right).
    """
    expression = F.lit(pattern)
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, expression, F.lit(0))
    values = F.regexp_extract_all(text, expression, F.lit(value_group)) if value_group else matches
    place = F.zip_with(gaps, matches, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("size")))
    spans = F.zip_with(place, values, lambda p, value: F.struct(
        F.lit(kind).alias("pattern"), p["gap"].alias("gap"), p["size"].alias("size"),
        F.when(F.length(value) >= min_value, F.lit(kind)).otherwise(F.lit(short_kind).cast("string")).alias("kind")))
    has = text.rlike(pattern)
    return F.when(has if when is None else when & has, F.filter(spans, lambda s: s["size"].isNotNull()))


def _matches(docs: DataFrame, text: str) -> DataFrame:
    """Stored: one row per input row with ``row_no``, ``doc_id`` and its pattern matches."""
    source = docs.select("doc_id", whole_text(F.col(text)).alias("text"))
    source = source.withColumns({"has_id": F.col("text").rlike(f"{ACCESS}|{IDENTIFIER}")})
    body, has_id = F.col("text"), F.col("has_id")
    found = [_found(body, "assign", ASSIGN, value_group=2, min_value=8, short_kind="secret"),
             _found(body, "access", ACCESS), _found(body, "hex", HEX),
             _found(body, "identifier", IDENTIFIER, has_id, value_group=1, min_value=3),
             _found(body, "endpoint", ENDPOINT, has_id), _found(body, "secret", OPAQUE, has_id)]
    nothing = F.array().cast("array<struct<pattern:string,gap:int,size:int,kind:string>>")
    return stored(source.select(
        F.monotonically_increasing_id().alias("row_no"), "doc_id",
        F.concat(*[F.coalesce(f, nothing) for f in found]).alias("found")), "secret-matches")


def _spans(matches: DataFrame) -> DataFrame:
    """Every match as ``row_no, kind, start, stop, rank`` (``stop`` exclusive, both counted in code points)."""
    so_far = Window.partitionBy("row_no", "pattern").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    rank = reduce(lambda rest, k: F.when(F.col("kind") == k[1], k[0]).otherwise(rest), enumerate(KINDS), F.lit(-1))
    return (matches.select("row_no", F.posexplode("found").alias("i", "m")).select("row_no", "i", "m.*")
            .withColumn("stop", F.sum(F.col("gap") + F.col("size")).over(so_far))
            .where(F.col("kind").isNotNull())
            .select("row_no", "kind", (F.col("stop") - F.col("size")).alias("start"), "stop", rank.alias("rank")))


def _without(spans: DataFrame, kind: str, others: list[str]) -> DataFrame:
    """Without spans of ``kind`` that overlap one of the kinds ``others``: that one explains the same characters.

    A secret that only partly lies in a URL stays.
    """
    order = Window.partitionBy("row_no").orderBy("start", "rank")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    other = F.col("kind").isin(others)
    stop = F.max(F.when(other, F.col("stop"))).over(before)
    clash = (stop >= F.col("stop") if others == ["endpoint"] else
             (stop > F.col("start")) | (F.min(F.when(other, F.col("start"))).over(after) < F.col("stop")))
    hidden = (F.col("kind") == kind) & F.coalesce(clash, F.lit(False))
    return spans.withColumn("hidden", hidden).where(~F.col("hidden")).drop("hidden")


def _scopes(spans: DataFrame) -> DataFrame:
    """Disjoint ranges ``row_no, role, low, high`` within reach of an identifier or of a secret."""
    role = (F.when(F.col("kind").isin(IDENTIFIERS), "identifier").when(F.col("kind").isin(SECRETS), "secret"))
    reach = (spans.select("row_no", role.alias("role"), (F.col("start") - REACH).alias("low"),
                          (F.col("stop") + REACH).alias("high")).where(F.col("role").isNotNull()))
    order = Window.partitionBy("row_no", "role").orderBy("low", "high")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = reach.withColumn("opens", (reached.isNull() | (F.col("low") > reached)).cast("int"))
    return (opens.withColumn("scope", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("row_no", "role", "scope").agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .drop("scope"))


def _linked(spans: DataFrame) -> DataFrame:
    """The weak spans that stand in scopes of all parts they need."""
    floor = lambda c: F.floor(F.col(c) / BIN)
    scopes = _scopes(spans).withColumn("bin", F.explode(F.sequence(floor("low"), floor("high"))))
    weak = spans.where(F.col("rank") >= CERTAIN).withColumn("bin", F.explode(F.sequence(floor("start"), floor("stop"))))
    near = weak.join(scopes, ["row_no", "bin"]).where(
        (F.col("stop") >= F.col("low")) & (F.col("start") <= F.col("high"))
        & (F.col("role") != F.col("kind")))
    needed = F.when(F.col("kind") == "endpoint", 2).otherwise(1)
    met = lambda role: F.max((F.col("role") == role).cast("int"))
    return (near.groupBy("row_no", "kind", "start", "stop", "rank").agg((met("identifier") + met("secret")).alias("roles"))
            .where(F.col("roles") >= needed).drop("roles"))


def secret_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, its certain spans and all its spans.

    ``certain`` and ``spans`` are arrays of ``(start, rank, kind, stop)`` in text order, positions in code
    points with ``stop`` exclusive.  A null or empty text has no spans; repeated rows each get their own.
    """
    matches = _matches(docs, text)
    parts = _without(_without(_spans(matches), "identifier", KINDS[:CERTAIN]), "secret", [*KINDS[:CERTAIN], "identifier"])
    spans = stored(parts, "secret-spans")
    kept = spans.where(F.col("rank") < CERTAIN).unionByName(_linked(spans))
    kept = _without(_without(kept, "endpoint", [*KINDS[:CERTAIN], "identifier"]), "secret", ["endpoint"])
    lists = kept.groupBy("row_no").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "stop"))).alias("spans"))
    nothing = F.array().cast("array<struct<start:bigint,rank:int,kind:string,stop:bigint>>")
    rows = (matches.select("row_no", "doc_id").join(lists, "row_no", "left")
            .withColumn("spans", F.coalesce("spans", nothing)))
    return rows.select("doc_id", F.filter("spans", lambda s: s["rank"] < CERTAIN).alias("certain"), "spans")


def _listed(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the certain kinds, a digest of their spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_spans(docs).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed("certain"), 256).alias("base_sha256"), _listed("spans").alias("spans"),
        (F.size("spans") - F.size("certain")).cast("long").alias("n_linked"))


def redacted(docs: DataFrame, mark: str = "<secret>") -> DataFrame:
    """The rows of ``docs`` with every reported span of ``text`` replaced by ``mark``, and ``n_chars`` counted anew.

    Overlapping spans become one mark.  Texts without spans, null ones too, and all other columns stay as they are.
    """
    keyed = docs.select(row_key("doc_id", "text").alias("doc_id"), "text")
    spans = (secret_spans(keyed).where(F.size("spans") > 0).dropDuplicates(["doc_id"])
             .select(F.col("doc_id").alias("key"), F.explode("spans").alias("s")).select("key", "s.start", "s.stop"))
    earlier = Window.partitionBy("key").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    cuts = stored(
        spans.withColumn("done", F.coalesce(F.max("stop").over(earlier), F.lit(0)))
        .where((F.col("stop") > F.col("done")))
        .groupBy("key").agg(F.sort_array(F.collect_list(F.struct(
            F.greatest("start", "done").alias("start"), "stop", (F.col("start") < F.col("done")).alias("joined")))).alias("cuts")),
        "secret-cuts")

    text, number = F.col("row.text"), lambda c: c.cast("int")
    before = lambda i: F.coalesce(F.get("cuts", i - 1)["stop"], F.lit(0))
    part = lambda cut, i: F.concat(F.substring(text, number(before(i) + 1), number(cut["start"] - before(i))),
                                   F.when(cut["joined"], "").otherwise(mark))
    rest = F.substring(text, number(F.element_at("cuts", -1)["stop"] + 1), F.length(text))
    clean = F.when(F.col("cuts").isNull(), text).otherwise(F.concat(F.array_join(F.transform("cuts", part), ""), rest))
    joined = (docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("key"))
              .join(small_lookup(cuts), "key", "left").withColumn("clean", clean))
    return joined.select(*[
        F.col("clean").alias("text") if name == "text"
        else F.when(F.col("cuts").isNull(), F.col("row.n_chars")).otherwise(F.length("clean")).cast(kind).alias(name)
        if name == "n_chars" else F.col("row").getField(name).alias(name) for name, kind in docs.dtypes])
