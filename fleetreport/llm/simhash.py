"""Near-duplicate texts by SimHash fingerprints, compared bit plane by bit plane.

Fingerprints within ``RADIUS`` bits of each other agree in at least two of six bit ranges, so each fingerprint is
listed under all fifteen pairs of ranges and only meets those that share one.  Listings are sorted and cut
into blocks.  Within a block the fingerprints stand vertically, one machine word holding the same bit of 64 of them:
a comparison adds that word to carry-save counters, updating 64 distances at once, and words whose 64
distances all exceed the radius are abandoned.

A listing with more than ``SLICE`` fingerprints is split into slices, and every pair of slices is a block of its own.
Blocks report each group they find as links to its smallest member, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetreport.llm.components import component_roots
from fleetreport.llm.storage import stored
from fleetreport.llm.words import row_key
from fleetreport.operators.joins import small_lookup

SHINGLE = 4
RADIUS = 4
RANGES = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]  # first bit and number of bits
SLICE = 2048
BLOCK = 1024
ALL = np.uint64(2**64 - 1)


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles as a signed number; 0 for a text without words."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII space count
    if not words:
        return 0
    total, ones = max(1, len(words) - size + 1), np.zeros(64, np.int64)
    for start in range(0, total, 50_000):
        part = words[start:start + 50_000 + size - 1]
        shingles = map(b" ".join, zip(*[part[i:] for i in range(size)])) if len(words) >= size else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id, fp``."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), size) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, fp long")


def near_matrix(values: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """Row i holds, as bits of 64-bit words, which of ``values`` (unsigned) lie within ``radius`` (at most 7) bits."""
    n, words = len(values), -(-len(values) // 64)
    bits = np.zeros((words * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    near = np.zeros(n * words, np.uint64)

    # One entry per value and word of 64 others.  The places past the end start as exceeded.
    at = np.arange(n * words)
    over = np.zeros((n, words), np.uint64)
    if n % 64:
        over[:, -1] = ALL << np.uint64(n % 64)
    over = over.ravel()
    ones, twos, fours = (np.zeros(n * words, np.uint64) for _ in range(3))
    for plane in range(0, 64, 2):
        row, word = at // words, at % words
        a = planes[plane][word] ^ np.where(bits[row, plane], ALL, np.uint64(0))
        b = planes[plane + 1][word] ^ np.where(bits[row, plane + 1], ALL, np.uint64(0))
        either = a ^ b
        carry = (a & b) | (ones & either)
        ones = ones ^ either
        high = twos & carry
        twos = twos ^ carry
        over = over | (fours & high)
        fours = fours ^ high
        if plane % 8 == 6:
            alive = (over | _beyond(ones, twos, fours, radius)) != ALL
            at, over, ones, twos, fours = (x[alive] for x in (at, over, ones, twos, fours))
    near[at] = ~(over | _beyond(ones, twos, fours, radius))
    return near.reshape(n, words)


def _beyond(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, radius: int) -> np.ndarray:
    """Which three-bit counters hold more than ``radius``."""
    more = np.zeros_like(ones)
    for count in range(radius + 1, 8):
        more |= ((ones if count & 1 else ~ones) & (twos if count & 2 else ~twos) & (fours if count & 4 else ~fours))
    return more


def block_links(values: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """For each value linked to others, itself and the smallest (signed) value of its group; that one is left out."""
    values = np.unique(values)
    near = near_matrix(values.view(np.uint64), radius)
    members = lambda row: np.flatnonzero(np.unpackbits(row.view(np.uint8), bitorder="little"))
    root = np.arange(len(values))
    open_ = np.bitwise_count(near).sum(1) > 1  # everything is near itself
    for first in np.flatnonzero(open_):
        if open_[first]:
            group, fresh = near[first].copy(), np.array([first])
            while len(fresh):
                open_[fresh] = False
                root[fresh] = first
                group |= np.bitwise_or.reduce(near[fresh], axis=0)
                fresh = members(group)
                fresh = fresh[open_[fresh]]
    linked = root != np.arange(len(values))
    return values[linked], values[root[linked]]


def _listings(fp: Column) -> Column:
    """One number per pair of bit ranges: which pair, and the bits in them."""
    bits = lambda first, size: F.shiftrightunsigned(fp, first).bitwiseAND((1 << size) - 1)
    return F.array(*[F.lit(i << 24) + bits(*a) * (1 << b[1]) + bits(*b)
                     for i, (a, b) in enumerate(combinations(RANGES, 2))])


def fingerprint_links(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``node, parent`` links that connect all distinct fingerprints ``fp`` within ``radius`` (at most 4) bits."""
    listed = values.select("fp", F.explode(_listings(F.col("fp"))).alias("listing"))
    crowded = stored(listed.groupBy("listing").count().where(F.col("count") > SLICE)
                     .select("listing", F.ceil(F.col("count") / SLICE).cast("int").alias("slices")), "crowded-listings")
    mine = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda other: F.xxhash64(
        "listing", F.least(mine, other), F.greatest(mine, other)))
    alone = F.array(F.xxhash64("listing"))
    blocks = (listed.join(small_lookup(crowded), "listing", "left")
              .select("fp", F.explode(F.when(F.col("slices").isNull(), alone).otherwise(pairs)).alias("block")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        done = lambda values: pa.RecordBatch.from_arrays(
            [pa.array(x) for x in block_links(values, radius)], ["node", "parent"])
        for batch in batches:
            fp, block = (np.concatenate([old, batch.column(name).to_numpy(zero_copy_only=False)])
                         for old, name in zip(kept, ("fp", "block")))
            ends, start = np.flatnonzero(block[1:] != block[:-1]) + 1, 0
            while (i := np.searchsorted(ends, start + BLOCK)) < len(ends):
                yield done(fp[start:ends[i]])
                start = ends[i]
            kept = fp[start:], block[start:]
        if len(kept[0]):
            yield done(kept[0])

    return (blocks.repartition("block").sortWithinPartitions("block")
            .mapInArrow(compare, "node long, parent long").distinct())


def _components(prints: DataFrame, radius: int) -> DataFrame:
    """``fp, component_id`` of every distinct fingerprint in ``prints`` (``doc_id``, ``fp``)."""
    values = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "fingerprints")
    roots = component_roots(fingerprint_links(values.select("fp"), radius))
    grouped = (values.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
               .select("fp", "first_doc", F.coalesce("parent", "fp").alias("root")))
    first = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return grouped.join(first, "root").select("fp", "component_id")


def near_duplicates(docs: DataFrame, size: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per input row: ``doc_id``, its fingerprint in hex and the smallest doc_id it is linked with.

    Texts without words (null ones too) have fingerprint zero and are linked like any other.  Repeated rows each
    get a row; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, size), "document-fingerprints")
    return prints.join(_components(prints, radius), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, size: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with its columns unchanged: that of the smallest id.

    Where several rows carry that id, the one with the smallest text hash stays, and of equal rows any one.
    """
    source = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("key"))
    keyed = docs.select(F.struct("doc_id", row_key("doc_id", "text").alias("key")).alias("doc_id"), "text")
    prints = stored(fingerprints(keyed, size), "document-fingerprints")
    stay = (_components(prints, radius).select(F.col("component_id.key").alias("key")).distinct()
            .join(prints.groupBy(F.col("doc_id.key").alias("key")).count(), "key"))
    stay = stored(stay, "first-of-group")
    left = source.join(stay, "key")
    once = left.where(F.col("count") == 1).select("row.*")
    return once.unionByName(left.where(F.col("count") > 1).dropDuplicates(["key"]).select("row.*"))
