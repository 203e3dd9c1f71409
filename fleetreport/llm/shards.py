"""Token sequences written to binary shards in a shuffled, reproducible training order.

Texts become token ids, joined into sequences of one length.  A keyed Feistel network permutes the sequence
numbers 0 to n - 1: it is a bijection on a range of even bit length, and numbers that land at n or beyond are sent
through it again (cycle-walking) until they fall below n.  So each sequence computes its own slot in the
training order, and nothing has to be sorted or looked up to shuffle the whole corpus.

Slots are dealt to shards by range.  Every sequence takes the same number of bytes, so slot s starts at byte
``(s % per_shard) * stride`` of shard ``s // per_shard``: training reads shards front to back and resumes at
any slot.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetreport.llm.storage import stored
from fleetreport.llm.tokens import encoder
from fleetreport.operators.joins import small_lookup

LENGTH = 1024
PER_SHARD = 8192
ROUNDS = 4
TOGETHER = 64  # sequences compressed at once
HELD = 1 << 15  # sequences that a task sorts by shard at once


def training_slots(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The place of each of ``numbers`` in a permutation of 0 to n - 1 that ``key`` chooses."""
    half = max(1, (max(1, n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)

    def mixed(x: np.ndarray, turn: int) -> np.ndarray:
        x = (x + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(32))

    slots = numbers.astype(np.uint64)
    todo = np.arange(len(slots))
    while len(todo):
        left, right = slots[todo] >> np.uint64(half), slots[todo] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (mixed(right, turn) & mask)
        slots[todo] = (left << np.uint64(half)) | right
        todo = todo[slots[todo] >= n]
    return slots.astype(np.int64)


def _packed(ids: np.ndarray, level: int = 6) -> bytes:
    """Token ids compressed; many sequences at once take a quarter less than one by one."""
    return zstandard.ZstdCompressor(level=level).compress(ids.tobytes())


def _sequences(docs: DataFrame, tokenizer: str, length: int, end: int, width: str) -> DataFrame:
    """Stored: the stream of each partition as sequences, up to ``TOGETHER`` in a row.

    Rows are ``part, first, doc_ids, ids``: the partition, the first sequence's number in it, the documents in each
    sequence, and all their ids compressed.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        rest, owners = np.zeros(0, width), []  # owners: (doc_id, where its ids end in ``rest``)

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal rest, owners, number
            if last:
                rest = np.pad(rest, (0, -len(rest) % length), constant_values=end)
            size = 1 if last else TOGETHER
            rows, k, whole = [], 0, len(rest) // length // size * length * size
            for start in range(0, whole, length):
                inside, stop = [], start + length
                while k < len(owners):
                    inside.append(owners[k][0])
                    if owners[k][1] > stop:
                        break
                    k += 1
                    if owners[k - 1][1] == stop:
                        break
                if start % (TOGETHER * length) == 0:
                    rows.append((part, number, [], _packed(rest[start:min(start + TOGETHER * length, whole)])))
                rows[-1][2].append(inside)
                number += 1
            rest, owners = rest[whole:], [(doc_id, stop - whole) for doc_id, stop in owners[k:]]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * 4, schema)], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([("part", pa.int64()), ("first", pa.int64()),
                                          ("doc_ids", pa.list_(pa.list_(batch.schema.field("doc_id").type))), ("ids", pa.binary())])
            for at in range(0, batch.num_rows, 100):
                some = batch.slice(at, 100)
                new = [rest]
                size = len(rest)
                for doc_id, ids in zip(some.column("doc_id").to_pylist(),
                                       encode([text or "" for text in some.column("text").to_pylist()])):
                    new += [ids.astype(width), np.array([end], width)]
                    size += len(ids) + 1
                    owners.append((doc_id, size))
                rest = np.concatenate(new)
                yield cut(last=False)
        if len(rest):
            yield cut(last=True)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(
        each, f"part long, first long, doc_ids array<array<{kind}>>, ids binary"), "sequences")


def _dealt(sequences: DataFrame, n: int, key: int, length: int, per_shard: int, width: str) -> DataFrame:
    """The sequences by shard, ``shard, slots, doc_ids, ids``: those that a task holds for one shard share a row."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand, held, size = zstandard.ZstdDecompressor().decompress, [], 0

        def by_shard() -> Iterator[pa.RecordBatch]:
            slots = training_slots(np.concatenate([numbers for numbers, _, _ in held]), n, key)
            doc_ids = [some for _, lists, _ in held for some in lists]
            ids = np.concatenate([some for _, _, some in held])
            order = np.argsort(slots)
            for some in np.split(order, np.flatnonzero(np.diff(slots[order] // per_shard)) + 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([slots[some[0]] // per_shard]), pa.array([slots[some].tolist()], pa.list_(pa.int64())),
                     pa.array([[doc_ids[i] for i in some]], schema.field("doc_ids").type), pa.array([_packed(ids[some])], pa.binary())],
                    ["shard", "slots", "doc_ids", "ids"])

        for batch in batches:
            schema = batch.schema
            for first, doc_ids, ids in zip(*(batch.column(c).to_pylist() for c in ("first", "doc_ids", "ids"))):
                held.append((first + np.arange(len(doc_ids)), doc_ids, np.frombuffer(expand(ids), width).reshape(-1, length)))
                size += len(doc_ids)
                if size >= HELD:
                    yield from by_shard()
                    held, size = [], 0
        if held:
            yield from by_shard()

    kind = sequences.schema["doc_ids"].dataType.simpleString()
    return (sequences.mapInArrow(deal, f"shard long, slots array<long>, doc_ids {kind}, ids binary")
            .repartition("shard").sortWithinPartitions("shard"))


def write_shards(docs: DataFrame, folder: str, tokenizer: str, key: int = 0, length: int = LENGTH,
                 per_shard: int = PER_SHARD, end: int = 0) -> DataFrame:
    """Write all texts as shards in ``folder`` and return where each sequence went.

    Shard k is the file ``shard-<k, eight digits>.bin`` of little-endian 32-bit ids, 16-bit where every id fits.
    The result has one row per sequence: ``slot, shard, byte_offset, n_bytes, doc_ids`` (the documents in it, in order)
    and ``crc32`` of its bytes.  Each document is followed by ``end``, which also fills a partition's last
    sequence.  Null texts count as empty; an empty table writes no shard.  ``folder`` is a path or URI that every
    executor can write.  A task holds one shard at a time.  It writes it under a temporary name and then renames it, so
    a repeated task replaces a file by the same file.
    """
    from tokenizers import Tokenizer

    small = (Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16) if tokenizer.endswith(".json") else False
    width = "<u2" if small else "<u4"
    sequences = _sequences(docs, tokenizer, length, end, width)
    parts = stored(sequences.groupBy("part").agg(F.sum(F.size("doc_ids")).alias("count")), "sequence-counts")
    n = parts.agg(F.sum("count")).first()[0] or 0
    before = parts.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    numbered = (sequences.join(small_lookup(before, bounded_by=parts), "part")
                .select((F.col("before") + F.col("first")).alias("first"), "doc_ids", "ids"))
    dealt = _dealt(numbered, n, key, length, per_shard, width)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{os.path.abspath(folder)}")
        store.create_dir(root, recursive=True)
        attempt, expand = TaskContext.get().taskAttemptId(), zstandard.ZstdDecompressor().decompress
        rows = ((*row, batch.schema.field("doc_ids").type.value_type) for batch in batches
                for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "slots", "ids", "doc_ids"))))
        for shard, parts_of_shard in groupby(rows, key=lambda row: row[0]):
            ids = np.empty((min(per_shard, n - shard * per_shard), length), width)
            doc_ids = [None] * len(ids)
            for _, slots, some, lists, id_lists in parts_of_shard:
                places = np.array(slots) - shard * per_shard
                ids[places] = np.frombuffer(expand(some), width).reshape(-1, length)
                for place, inside in zip(places, lists):
                    doc_ids[place] = inside
            name = f"{root}/shard-{shard:08d}.bin"
            with store.open_output_stream(f"{name}.{attempt}") as file:
                file.write(ids.tobytes())
            store.move(f"{name}.{attempt}", name)
            stride = length * ids.itemsize
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard * per_shard + np.arange(len(ids))), pa.array(np.full(len(ids), shard)),
                 pa.array(np.arange(len(ids)) * stride), pa.array(np.full(len(ids), stride)), pa.array(doc_ids, id_lists),
                 pa.array([zlib.crc32(sequence.tobytes()) for sequence in ids], pa.int64())],
                ["slot", "shard", "byte_offset", "n_bytes", "doc_ids", "crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(dealt.mapInArrow(write, "slot long, shard long, byte_offset long, n_bytes long, "
                                          f"doc_ids array<{kind}>, crc32 long"), "shard-index")
