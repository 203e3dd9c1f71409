"""Training texts that contain passages of evaluation items, found by spaced seeds.

A mask such as ``110110...`` hashes only the words under its ones, so a passage is still found when words under
the zeros were changed.  The hashes of all mask positions in the items are joined with those of every
position in the training texts.  Each hit is then verified: some window of ``WINDOW`` words around it, aligned by
the hit, must agree in at least ``MIN_SHARE`` of its words.

The items' hashes are broadcast in blocks of bounded size, one after another, so texts are never shuffled and item
sets of any size can be used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetreport.llm.storage import stored
from fleetreport.llm.words import row_key, whole_text
from fleetreport.operators.joins import small_lookup

# All masks start and end with a compared word.  Whichever words of a passage were changed, as long as MIN_SHARE of them
# agree, one of the masks fits between them: MASKS in passages of WINDOW words, SHORT_MASKS in items of fewer words, which
# are compared whole.
MASKS = ["11010111", "111000001101", "1010100100011"]
SHORT_MASKS = ["1111", "10111", "11011", "11101"]
WINDOW = 15
MIN_SHARE = 0.8
MIN_WORDS = 5
# Item hashes per broadcast: three numbers each, so some tens of megabytes on an executor.
BLOCK_HASHES = 1_000_000


def _word_hashes(text: Column) -> Column:
    """A hash per word; case and everything but letters and digits are ignored."""
    words = F.array_remove(F.split(F.lower(whole_text(text)), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _seed(words: Column, place: Column, mask: str) -> Column:
    """Hash of the words under the mask's ones at ``place``; null where the mask passes the end."""
    under = [F.get(words, place + i) for i, bit in enumerate(mask) if bit == "1"]
    return F.when(under[-1].isNotNull(), F.xxhash64(F.lit(mask), *under))


def _seeds(masks: list[str]) -> Column:
    return F.explode(F.array(*[_seed(F.col("words"), F.col("place"), mask) for mask in masks]))


def _agrees(item: Column, item_place: Column, text: Column, place: Column) -> Column:
    """True when a window of the item that covers the hit agrees with the text beside it.

    Windows hold ``WINDOW`` words, or the whole item when it is shorter.
    """
    size = F.least(F.size(item), F.lit(WINDOW))
    first = F.greatest(item_place - WINDOW + min(map(len, MASKS)), F.lit(0))
    last = F.least(item_place, F.size(item) - size)
    same = lambda i: F.coalesce(F.get(item, i) == F.get(text, i - item_place + place), F.lit(False)).cast("int")
    agreeing = lambda start: F.aggregate(F.sequence(start, start + size - 1), F.lit(0), lambda n, i: n + same(i))
    return F.exists(F.sequence(first, F.greatest(first, last)), lambda start: agreeing(start) >= size * MIN_SHARE)


def contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and evaluation item found in it: ``doc_id, item_id``, where, and verified hits.

    ``first_word`` and ``last_word`` are word positions in the document.  Items of fewer than five words are too
    short to prove anything and are not searched.  Null texts hold no words; rows repeated in either table are
    reported once; empty tables give an empty result.
    """
    listed = stored(items.select("item_id", _word_hashes(F.col("text")).alias("words")).distinct()
                    .where(F.size("words") >= MIN_WORDS)
                    .select(F.monotonically_increasing_id().alias("item_no"), "item_id", "words"), "items")
    short = F.size("words") < WINDOW
    of_items = listed.select("item_no", "words", F.posexplode("words").alias("place", "word"))
    seeds = stored(
        of_items.where(~short).select("item_no", "place", _seeds(MASKS).alias("seed"))
        .unionByName(of_items.where(short).select("item_no", "place", _seeds(SHORT_MASKS).alias("seed")))
        .where("seed is not null"), "item-seeds")
    has_short = not listed.where(short).isEmpty()
    blocks = max(1, -(-seeds.count() // BLOCK_HASHES))

    places = (docs.select(F.col(doc_id).alias("doc_id"), _word_hashes(F.col(text)).alias("words"))
              .select("doc_id", "words", F.posexplode("words").alias("place", "word"))
              .select("doc_id", "words", "place", _seeds(MASKS + SHORT_MASKS * has_short).alias("seed")))
    found = []
    for block in range(blocks):
        mine = lambda df: df.where(F.pmod("item_no", F.lit(blocks)) == block)
        hits = places.join(F.broadcast(mine(seeds).withColumnRenamed("place", "item_place")), "seed")
        hits = hits.join(F.broadcast(mine(listed).withColumnRenamed("words", "item_words")), "item_no")
        hits = (hits.where(_agrees(F.col("item_words"), F.col("item_place"), F.col("words"), F.col("place")))
                .groupBy("doc_id", "item_id")
                .agg(F.count("*").alias("hits"), F.min("place").alias("first_word"), F.max("place").alias("last_word")))
        # in one plan, the executors would hold the hashes of all blocks at once
        found.append(hits if blocks == 1 else stored(hits, "overlaps"))
    return reduce(DataFrame.unionByName, found)


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no evaluation item was found, with their columns unchanged."""
    source = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("key"), "text")
    found = stored(contaminated(source, items, doc_id="key").select(F.col("doc_id").alias("key")).distinct(),
                   "contaminated")
    return source.join(small_lookup(found), "key", "left_anti").select("row.*")
