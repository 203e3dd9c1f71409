"""Quality rules whose cutoffs come with a guarantee on how many good texts they reject.

A rule measures how bad a text looks (share of symbols, repeated lines, repeated phrases, capitals) and
rejects it above a cutoff.  Cutoffs are chosen per stratum (by default the language) from labelled texts:

* all rules are tightened together along one fixed order of cutoff sets (``STEPS``), from none to the strictest;
* for every set, the good labelled texts that any of its rules rejects are counted, among those that pass the
  fixed rules: the others are lost anyway;
* a set is admissible when the exact binomial (Clopper-Pearson) upper bound of that joint rejection rate is at
  most ``max_false_rejection``, and the last set before the first inadmissible one is taken.  The fixed order needs
  no correction along the sets or across rules; across strata the error level is divided by their number (Bonferroni).

So with probability ``confidence`` no stratum loses more than ``max_false_rejection`` of these good texts to
the learned cutoffs.  A stratum with too few labels gets no cutoffs, and they reject nothing there.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetreport.llm.storage import stored
from fleetreport.llm.words import whole_text, words_of
from fleetreport.operators.joins import small_lookup

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Candidate cutoffs of each rule, strictest first: a text is rejected when its share is above the cutoff.
CUTOFFS = {
    "symbol_share": [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.6],
    "repeated_line_share": [0.35, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9],
    "repeated_word_share": [0.25, 0.3, 0.35, 0.4, 0.45],
    "capital_share": [0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9],
}

# How many cutoffs of each rule, from its loosest, are passed after each step: the rules take turns.
STEPS = [{rule: min(len(cutoffs), step // len(CUTOFFS) + (step % len(CUTOFFS) > i))
          for i, (rule, cutoffs) in enumerate(CUTOFFS.items())}
         for step in range(1, len(CUTOFFS) * max(map(len, CUTOFFS.values())) + 1)]


def measured(docs: DataFrame, text: str = "text", stratum: str = "lang") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its stratum, counts, rule shares and ``base_failed``.

    A null text counts as empty: no words, which fails the word minimum.  A null stratum is the stratum "".
    Keeping the input in a struct lets it hold columns of any name.
    """
    source = docs.select(F.struct("*").alias("row"), whole_text(F.col(text)).alias("text"),
                         F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    words = source.withColumn("words", words_of(F.col("text"))).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))

    # Three-word windows as hashes with their first word's position; sorting makes equal windows neighbours.
    window = lambda word, i: F.struct(
        F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("place"))
    windows = words.withColumn("windows", F.sort_array(
        F.slice(F.transform("words", window), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))))
    repeated = lambda w, i: F.when(
        (w["hash"] == F.get("windows", i - 1)["hash"]) | (w["hash"] == F.get("windows", i + 1)["hash"]), w["place"])
    places = windows.withColumn("places", F.array_compact(F.transform("windows", repeated)))
    covered = F.array_distinct(F.concat("places", F.transform("places", lambda p: p + 1),
                                        F.transform("places", lambda p: p + 2)))

    counts = places.select(
        "row", "stratum",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"))
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    # The row number keeps filters on the verdict above this step: pushed below, they would compute it per word.
    return counts.select(
        F.monotonically_increasing_id().alias("row_no"), "row", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
        share("n_repeat_words", "n_words").alias("repeated_word_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        ((F.col("n_words") < MIN_WORDS)
         | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed"))


def allowed_rejections(n: Column, rate: float, error: Column) -> Column:
    """The most rejections among ``n`` good texts whose exact upper bound is still at most ``rate``.

    The bound for k rejections is at most ``rate`` exactly when a binomial(n, rate) variable is at most k with
    probability ``error`` or less.  Its distribution is summed term by term in logarithms, so that large n
    does not underflow.  -1 when not even zero rejections are proof enough.
    """
    n = n.cast("double")
    log_error = F.log(error)
    none = n * math.log1p(-rate)
    start = F.struct(none.alias("term"), none.alias("total"), F.when(none <= log_error, 0).otherwise(-1).alias("most"))

    def step(acc: Column, k: Column) -> Column:
        term = acc["term"] + F.log((n - k + 1) / k) + math.log(rate / (1 - rate))
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        total = high + F.log1p(F.exp(low - high))
        return F.struct(term.alias("term"), total.alias("total"),
                        F.when(total <= log_error, k.cast("int")).otherwise(acc["most"]).alias("most"))

    # Beyond the mean the distribution holds at least a third of its mass, so the sum can stop there.
    upto = F.greatest(F.ceil(n * rate), F.lit(1)).cast("int")
    return F.when(n > 0, F.aggregate(F.sequence(F.lit(1), F.least(upto, F.greatest(n, F.lit(1)).cast("int"))),
                                     start, step, lambda acc: acc["most"])).otherwise(-1)


def learned_cutoffs(measures: DataFrame, labels: DataFrame, max_false_rejection: float = 0.02,
                    confidence: float = 0.95) -> DataFrame:
    """One row per stratum with labels: its good labelled texts that pass the fixed rules, and each rule's cutoff.

    A null cutoff rejects nothing.  ``measures`` holds ``doc_id``, ``stratum``, ``base_failed`` and the rule shares;
    ``labels`` holds ``doc_id`` and ``quality``, 1 for good.  Labels without a text, an id or a verdict are ignored;
    where one id has several, the text counts as good only when all say so.
    """
    good = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
            .groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1"))
    beyond = lambda step: reduce(Column.__or__, [F.col(rule) > CUTOFFS[rule][-n] for rule, n in step.items() if n])
    passed = ~F.col("base_failed")  # not a filter: pushed below the measures, it would compute them again
    rejected = [F.count_if(passed & beyond(step)).alias(f"rejected_{i}") for i, step in enumerate(STEPS)]
    counts = stored(measures.join(good, "doc_id").groupBy("stratum").agg(F.count_if(passed).alias("n_good"), *rejected),
                    "false-rejections")
    allowed = counts.withColumn("allowed", allowed_rejections(
        F.col("n_good"), max_false_rejection, F.lit((1 - confidence) / max(1, counts.count()))))
    # Each set rejects all that the sets before it reject, so the admissible ones come first.
    last = F.coalesce(*[F.when(F.col(f"rejected_{i}") <= F.col("allowed"), i) for i in reversed(range(len(STEPS)))])
    cutoff = lambda rule: F.array(*[F.lit(CUTOFFS[rule][-step[rule]] if step[rule] else None) for step in STEPS])
    return allowed.withColumn("last", last).select(
        "stratum", "n_good", *[F.get(cutoff(rule), F.col("last")).alias(f"{rule}_cutoff") for rule in CUTOFFS])


def judged(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measures`` with ``kept``: false for texts that fail the fixed rules or exceed a learned cutoff."""
    beyond = F.lit(False)
    for rule in CUTOFFS:
        beyond = beyond | F.coalesce(F.col(rule) > F.col(f"{rule}_cutoff"), F.lit(False))
    return (measures.join(small_lookup(cutoffs), "stratum", "left")
            .withColumn("kept", ~F.col("base_failed") & ~beyond))


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every document, one row each, with the columns of ``measured``.

    An empty table gives an empty result; repeated rows each get their own verdict.
    """
    measures = stored(measured(docs).select(F.col("row.doc_id").alias("doc_id"), "*").drop("row"), "text-measures")
    return judged(measures, learned_cutoffs(measures, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *CUTOFFS)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns unchanged.

    The texts are measured twice, once to learn the cutoffs and once to apply them, so that they are never
    shuffled to meet their verdicts.
    """
    measures = measured(docs)
    cutoffs = learned_cutoffs(measures.select(F.col("row.doc_id").alias("doc_id"), "*").drop("row"), labels)
    return judged(measures, cutoffs).where(F.col("kept") & (F.col("row_no") >= 0)).select("row.*")
