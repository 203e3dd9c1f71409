"""Removal of byte strings that occur earlier in the corpus, found by sorting suffixes.

A byte goes when a string of 100 bytes that covers it also starts earlier: in a document of smaller id, or before in the
same one.  Sorting a suffix for every byte would write the corpus a hundred times over, so most are ruled out first:

1. **Anchors.** Of the 32-byte strings within 100 bytes, the one with the least hash is their anchor.  Equal strings have
   equal anchors, and neighbours mostly share theirs: about one byte in 37 is an anchor, with a *stretch* of strings.
   Stretches are compared by hash.  All but the first of equal ones are repeated as a whole, and stretches whose anchor
   occurs nowhere else are not.  What is left are the edges of repeated passages.
2. **Suffixes.** The texts of these edges, read from their anchors on, are range-partitioned by sampled splitters
   and sorted.  Each task cuts its sorted rows into blocks and sorts the strings in a block by eight bytes at a time,
   going on only with those still tied.  Equal strings can lie in two blocks only if they agree with a block's first or
   last row from the anchor on; just these are compared across the blocks' boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetreport.llm.storage import stored

LENGTH, ANCHOR = 100, 32
WITHIN = LENGTH - ANCHOR + 1  # anchors to choose from in each string
CHUNK = 1 << 22  # string starts handled at once
STRETCHES = 1 << 21  # stretches held by a task before it passes them on
COMMON = 64  # an anchor with this many different stretches in one task is compared apart, spread over many tasks
BLOCK = 20_000  # sorted rows compared at once

FIELDS = ("doc", "first", "count", "anchor", "mark", "body")
STRETCH = [("doc", pa.int64()), ("first", pa.int32()), ("count", pa.int8()), ("anchor", pa.int8()), ("mark", pa.uint64()),
           ("body", pa.uint64())]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from every position on."""
    found, size, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while size < ANCHOR:
        found = found[:-size] * np.uint64(factor) + found[size:]
        size, factor = size * 2, factor * factor % 2**64
    return _mixed(found)


def _least(keys: np.ndarray, within: int) -> np.ndarray:
    """The least of the ``within`` keys from every position on."""
    size = 1
    while size * 2 <= within:
        keys, size = np.minimum(keys[:-size], keys[size:]), size * 2
    return np.minimum(keys[:len(keys) - (within - size)], keys[within - size:])


def stretches(data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """The stretches of all texts in ``data``, which end at ``ends``.

    ``doc`` is a text's number and ``first`` where the first of ``count`` strings starts in it; ``anchor`` is counted
    from there.  ``mark`` is the anchor's hash and ``body`` that of the whole stretch.
    """
    parts, begins = [], np.concatenate([[0], ends[:-1]])
    for low in range(0, len(data) - LENGTH + 1, CHUNK):
        high = min(low + CHUNK, len(data) - LENGTH + 1)
        hashes = _anchor_hashes(data[low:high + LENGTH - 1])
        place = np.arange(len(hashes), dtype=np.uint64)
        at = (_least((hashes & ~np.uint64(2**31 - 1)) | place, WITHIN) & np.uint64(2**31 - 1)).astype(np.int64)
        inside = np.zeros(high - low, bool)
        for doc in range(np.searchsorted(ends, low, "right"), np.searchsorted(begins, high)):
            inside[max(begins[doc] - low, 0):max(ends[doc] - LENGTH + 1 - low, 0)] = True
        starts = np.flatnonzero(inside)
        if not len(starts):
            continue
        new = np.flatnonzero(np.concatenate([[True], (np.diff(at[starts]) != 0) | (np.diff(starts) != 1)]))
        count = np.diff(np.append(new, len(starts)))
        first = starts[new]
        last = first + count - 1
        body = count.astype(np.uint64)
        for edge in (first, last):
            for part in (0, ANCHOR, 2 * ANCHOR, LENGTH - ANCHOR):
                body = _mixed(body * np.uint64(0xD1B54A32D192ED03) + hashes[edge + part])
        doc = np.searchsorted(ends, first + low, "right")
        parts.append({"doc": doc, "first": first + low - begins[doc], "count": count, "anchor": at[first] - first,
                      "mark": hashes[at[first]], "body": body})
    return {name: np.concatenate([part[name] for part in parts]) for name in FIELDS} if parts else {}


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each row ends; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets[1:] - offsets[0]


def _classes(found: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Stretches sorted by anchor and content, which of them repeat an earlier one, and which come first of their kind."""
    order = np.lexsort((found["first"], found["doc"], found["body"], found["mark"]))
    found = {name: column[order] for name, column in found.items()}
    same = np.zeros(len(order), bool)
    same[1:] = (found["mark"][1:] == found["mark"][:-1]) & (found["body"][1:] == found["body"][:-1])
    leader = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    earlier = (found["doc"][leader] != found["doc"]) | (found["first"][leader] != found["first"])
    return found, earlier, ~same


def _kinds_of_mark(found: dict[str, np.ndarray], leads: np.ndarray) -> np.ndarray:
    """For each of the sorted stretches, how many different ones share its anchor."""
    new = np.flatnonzero(np.concatenate([[True], found["mark"][1:] != found["mark"][:-1]]))
    return np.repeat(np.add.reduceat(leads.astype(np.int64), new), np.diff(np.append(new, len(leads))))


def _runs(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The same strings in fewer stretches: neighbours in a text are joined."""
    order = np.lexsort((found["first"], found["doc"]))
    doc, first = found["doc"][order], found["first"][order].astype(np.int64)
    stop = first + found["count"][order]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (first[1:] != stop[:-1])]))
    last = np.append(new[1:], len(doc)) - 1
    return {"doc": doc[new], "first": first[new], "count": stop[last] - first[new]}


def _repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stored rows ``doc_id, first, count, anchor``: repeated strings (``anchor`` null), and edges still to be compared."""
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = pa.schema([("bucket", pa.int32()), ("common", pa.bool_())] + [(n, pa.list_(
        {"mark": pa.int64(), "body": pa.int64()}.get(n, t))) for n, t in STRETCH])
    result = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("count", pa.int64()), ("anchor", pa.int32())])

    def dealt(found: dict[str, np.ndarray], bucket: np.ndarray, common: bool) -> pa.RecordBatch:
        order = np.argsort(bucket, kind="stable")
        new = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        offsets = pa.array(np.append(new, len(order)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(_typed(found[name][order], kind)))
                 for name, kind in STRETCH]
        return pa.RecordBatch.from_arrays([pa.array(bucket[order][new], pa.int32()), pa.array([common] * len(new)),
                                           *lists], schema=sent)

    def _typed(column: np.ndarray, kind: pa.DataType) -> np.ndarray:
        return column.view(np.int64) if kind == pa.uint64() else column.astype(kind.to_pandas_dtype())

    def bucket_of(column: np.ndarray) -> np.ndarray:
        return (_mixed(column) % np.uint64(buckets)).astype(np.int64)

    def compared_within(found: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, repeated, leads = _classes(found)
        if repeated.any():  # decided: any bucket passes them on
            runs = _runs({name: column[repeated] for name, column in found.items()})
            none = np.zeros(len(runs["doc"]), np.uint64)
            for at in range(0, len(none), 10_000):
                some = {name: column[at:at + 10_000] for name, column in runs.items()}
                yield from whole_runs(some)
        kinds = _kinds_of_mark(found, leads)
        for common in (False, True):
            chosen = leads & ((kinds >= COMMON) == common)
            if chosen.any():
                some = {name: column[chosen] for name, column in found.items()}
                yield dealt(some, bucket_of(some["body" if common else "mark"]), common)
                if common:  # one of each also goes where other tasks send theirs, to tell that the anchor is common
                    one = np.unique(some["mark"], return_index=True)[1]
                    some = {name: column[one] for name, column in some.items()}
                    yield dealt(some, bucket_of(some["mark"]), True)

    def whole_runs(runs: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        lists = {"doc": runs["doc"], "first": runs["first"].astype(np.int32), "mark": runs["count"].astype(np.int64)}
        empty = {name: np.zeros(0, kind.to_pandas_dtype() if kind != pa.uint64() else np.int64) for name, kind in STRETCH}
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(runs["first"][0]) % buckets], pa.int32()), pa.array([None], pa.bool_()),
             *(pa.ListArray.from_arrays(pa.array([0, len(lists.get(n, empty[n]))], pa.int32()),
                                        pa.array(lists.get(n, empty[n]))) for n in FIELDS)], schema=sent)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            data, ends = _bytes(batch.column("text"))
            found = stretches(data, ends)
            if found:
                found["doc"] = batch.column("doc_id").to_numpy()[found["doc"]]
                held.append(found)
                size += len(found["doc"])
            if size >= STRETCHES:
                yield from compared_within({n: np.concatenate([part[n] for part in held]) for n in FIELDS})
                held, size = [], 0
        if held:
            yield from compared_within({n: np.concatenate([part[n] for part in held]) for n in FIELDS})

    def rows_of(doc, first, count, anchor=None) -> pa.RecordBatch:
        anchors = pa.nulls(len(doc), pa.int32()) if anchor is None else pa.array(anchor.astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(first.astype(np.int64)),
                                           pa.array(count.astype(np.int64)), anchors], schema=result)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
        for _, group in groupby(rows, key=lambda row: row.column("bucket")[0].as_py()):
            held = []
            for row in group:
                lists = {name: row.column(name).flatten().to_numpy() for name in FIELDS}
                common = row.column("common")[0].as_py()
                if common is None:
                    yield rows_of(lists["doc"], lists["first"], lists["mark"])
                else:
                    held.append({**lists, "mark": lists["mark"].view(np.uint64), "body": lists["body"].view(np.uint64),
                                 "common": np.full(len(lists["doc"]), common)})
            if held:
                found, repeated, leads = _classes({n: np.concatenate([part[n] for part in held]) for n in held[0]})
                if repeated.any():
                    yield rows_of(*(found[n][repeated] for n in FIELDS[:3]))
                edges = leads & ((_kinds_of_mark(found, leads) > 1) | (_kinds_of_mark(found, found["common"]) > 0))
                if edges.any():
                    yield rows_of(*(found[n][edges] for n in FIELDS[:4]))

    ddl = ("bucket int, common boolean, doc array<long>, first array<int>, count array<tinyint>, anchor array<tinyint>, "
           "mark array<long>, body array<long>")
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dealt_out = texts.mapInArrow(find, ddl).repartition("bucket").sortWithinPartitions("bucket")
    return stored(dealt_out.mapInArrow(compare, "doc_id long, first long, count long, anchor int"), "repeated-stretches")


def ties(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the strings from ``starts`` on equal another, and a number for each kind among those.

    They are sorted by eight bytes at a time; only those still tied with others are looked at further.
    """
    tied, kind = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    for byte in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        if not len(tied):
            break
        words = np.lib.stride_tricks.sliding_window_view(padded, 8)[starts[tied] + byte].copy().view(">u8")[:, 0]
        order = np.lexsort((words, kind))
        tied, kind, words = tied[order], kind[order], words[order]
        new = np.concatenate([[True], (kind[1:] != kind[:-1]) | (words[1:] != words[:-1])])
        number = np.cumsum(new) - 1
        several = np.bincount(number)[number] > 1
        tied, kind = tied[several], number[several]
    return tied, kind


def _agreement(texts: list[bytes], other: bytes) -> np.ndarray:
    """How many leading bytes each text has in common with ``other``."""
    width = len(other)
    table = np.frombuffer(b"".join(text[:width].ljust(width + 1, b"\0") for text in texts), np.uint8).reshape(len(texts), -1)
    sizes = np.array([len(text) for text in texts])
    differ = table[:, :width] != np.frombuffer(other, np.uint8)
    return np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), width), sizes)


def _compared_edges(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """Rows ``doc_id, first, count``: strings of the edges that also start earlier."""
    listed = edges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "count", "anchor")).alias("edges"))
    cut = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("count", pa.int64()), ("before", pa.binary()),
                     ("suffix", pa.binary())])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "edges"))):
                data = text.encode()
                for edge in found:
                    first, count, anchor = edge["first"], edge["count"], edge["anchor"]
                    rows.append((doc_id, first, count, data[first:first + anchor],
                                 data[first + anchor:first + count - 1 + LENGTH]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), cut)], schema=cut)

    found_schema = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("count", pa.int64()), ("open", pa.binary())])

    def block(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        doc, first, count = (rows.column(c).to_numpy() for c in ("doc_id", "first", "count"))
        before, suffix = rows.column("before").to_pylist(), rows.column("suffix").to_pylist()
        whole = [a + b for a, b in zip(before, suffix)]
        data = np.frombuffer(b"".join(whole), np.uint8)
        begins = np.cumsum([0, *map(len, whole)])[:-1]
        row = np.repeat(np.arange(len(doc)), count)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        doc, first = doc[row], first[row] + inside
        tied, kind = ties(data, begins[row] + inside)
        order = np.lexsort((first[tied], doc[tied], kind))
        tied, kind = tied[order], kind[order]
        leader = np.zeros(len(kind), np.int64)
        leader[1:] = np.where(kind[1:] != kind[:-1], np.arange(1, len(kind)), 0)
        leader = tied[np.maximum.accumulate(leader)]
        repeated = np.zeros(len(row), bool)
        repeated[tied] = (doc[leader] != doc[tied]) | (first[leader] != first[tied])
        if repeated.any():
            runs = _runs({"doc": doc[repeated], "first": first[repeated], "count": np.ones(repeated.sum(), np.int64)})
            yield pa.RecordBatch.from_arrays([*map(pa.array, runs.values()), pa.nulls(len(runs["doc"]), pa.binary())],
                                             schema=found_schema)
        shared = np.maximum(_agreement(suffix, suffix[0]), _agreement(suffix, suffix[-1]))
        needed = LENGTH - (np.array([len(b) for b in before])[row] - inside)
        for some in np.array_split(across := np.flatnonzero((shared[row] >= needed) & ~repeated), -(-len(across) // 10_000)):
            at = begins[row[some]] + inside[some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[some]), pa.array(first[some]), pa.array(np.ones(len(some), np.int64)),
                 pa.array([data[i:i + LENGTH].tobytes() for i in at], pa.binary())], schema=found_schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                held.append(batch.slice(at, BLOCK))
                size += held[-1].num_rows
                if size >= BLOCK:
                    yield from block(pa.Table.from_batches(held))
                    held, size = [], 0
        if held:
            yield from block(pa.Table.from_batches(held))

    suffixes = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(listed, "doc_id")
                .mapInArrow(texts, "doc_id long, first long, count long, before binary, suffix binary")
                .repartitionByRange("suffix").sortWithinPartitions("suffix"))
    found = stored(suffixes.mapInArrow(compare, "doc_id long, first long, count long, open binary"), "repeated-edges")
    earliest = F.min(F.struct("doc_id", "first")).over(Window.partitionBy("open"))  # at most one row for each block
    across = (found.where("open IS NOT NULL").withColumn("earliest", earliest)
              .where("struct(doc_id, first) != earliest"))
    return found.where("open IS NULL").select("doc_id", "first", "count").unionByName(
        across.select("doc_id", "first", "count"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that earlier strings repeat: ``doc_id, n_bytes, removed, kept``.

    ``removed`` lists the removed runs (``start, stop`` in bytes), ``kept`` holds the remaining bytes.  Texts are read
    as UTF-8, null as empty, and judged on the input: what is removed elsewhere still counts.  Rows of the same id
    are not earlier than one another where they start alike; rows without an id are left whole.
    """
    found = _repeated_stretches(docs)
    repeated = found.where("anchor IS NULL").select("doc_id", "first", "count").unionByName(
        _compared_edges(docs, found.where("anchor IS NOT NULL")))
    listed = repeated.groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list("first").alias("firsts"), F.collect_list("count").alias("counts"))
    schema = pa.schema([("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                        ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, firsts, counts in zip(*(batch.column(c).to_pylist() for c in ("text", "firsts", "counts"))):
                data, removed = (text or "").encode(), []
                for start, count in sorted(zip(firsts or [], counts or [])):
                    stop = start + count - 1 + LENGTH
                    if removed and start <= removed[-1]["stop"]:
                        removed[-1]["stop"] = max(removed[-1]["stop"], stop)
                    else:
                        removed.append({"start": start, "stop": stop})
                edges = [0, *(edge for run in removed for edge in (run["start"], run["stop"])), len(data)]
                rows.append((len(data), removed, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(zip(*rows), schema))],
                    ["doc_id", *schema.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").join(listed, F.col("doc_id").cast("long") == F.col("id"), "left").drop("id")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"))
