"""Packing documents into training sequences of a fixed length, in their order.

Documents, each closed by an end token, form one stream per input partition.  The stream is cut into sequences
by dynamic programming over possible cuts: after a document (free), after a sentence, or inside one at regular
places (a truncation, which costs most).  The plan minimises padding plus these penalties.  The best
predecessor of a cut is the least of a sliding window of earlier ones, kept in a monotone queue, so
each cut costs constant time.  Sequences whose length is a power of two are not padded.

The plan is made for ``CHUNK`` tokens at a time and its last sequence is planned again with what follows, so
memory does not depend on the size of a partition.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fleetreport.llm.tokens import encoder

SEQUENCE = 1024
AFTER_SENTENCE = 1  # penalties, in tokens of padding
INSIDE = 8
INSIDE_EVERY = 32
PER_SEQUENCE = 12
CHUNK = 1 << 18
END = 0


def planned_cuts(places: np.ndarray, penalties: np.ndarray, size: int = SEQUENCE) -> list[int]:
    """The cheapest cuts of a stream that starts at 0: ascending ``places``, the last of them always included.

    Neighbouring places are at most ``size`` apart.
    """
    places, penalties = [0, *places.tolist()], [0, *penalties.tolist()]
    index = {place: i for i, place in enumerate(places)}
    exact = [1 << k for k in range(6, size.bit_length()) if 1 << k < size]
    best, before = [0] * len(places), [0] * len(places)
    queue = deque([(0, 0)])  # (cost + place, index), increasing
    for i in range(1, len(places)):
        place = places[i]
        while places[queue[0][1]] < place - size:
            queue.popleft()
        cost, start = queue[0]
        cost += size - place
        if cost > 0:  # padding, or a detour to avoid it
            for length in exact:
                j = index.get(place - length)
                if j is not None and best[j] < cost:
                    cost, start = best[j], j
        best[i], before[i] = cost + penalties[i] + PER_SEQUENCE, start
        entry = best[i] + place
        while queue and queue[-1][0] >= entry:
            queue.pop()
        queue.append((entry, i))
    cuts, i = [], len(places) - 1
    while i:
        cuts.append(places[i])
        i = before[i]
    return cuts[::-1]


def _possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, and what each costs."""
    cost = np.full(len(ids) + 1, 127, np.int8)
    cost[::INSIDE_EVERY] = INSIDE
    cost[1:][closes[ids]] = AFTER_SENTENCE
    cost[doc_ends] = 0
    places = np.flatnonzero(cost[1:] < 127) + 1
    return places, cost[places]


def _sentence_ends(path: str) -> np.ndarray:
    """Per token id, whether a sentence or line ends with it."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    texts = model.decode_batch([[i] for i in range(model.get_vocab_size())], skip_special_tokens=False)
    return np.array([text.endswith((".", "!", "?", "\n")) for text in texts])


SCHEMA = ("start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document: ``doc_id`` and where the piece starts in it, its sequence and place there.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers.  The pieces of a sequence follow each
    other without gaps from offset 0, and every document ends with the id 0.  A null or empty text is that id
    alone; repeated rows are packed each; an empty table gives an empty result.  ``tokenizer`` is the path of a
    tokenizers ``.json`` file that every machine can open.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, closes = encoder(tokenizer), _sentence_ends(tokenizer)
        next_id = TaskContext.get().partitionId() << 33
        open_docs: list[tuple] = []  # (doc_id, tokens before the piece, ids of the piece, tokens in all)

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal next_id, open_docs
            ends = np.cumsum([len(doc[2]) for doc in open_docs])
            stream = np.concatenate([doc[2] for doc in open_docs])
            cuts = planned_cuts(*_possible_cuts(stream, ends, closes), size)
            if not last:
                cuts = cuts[:-1]
            rows, begin, k = [], 0, 0
            for end in cuts:
                place = begin
                while place < end:
                    doc_id, start, ids, total = open_docs[k]
                    first = int(ends[k]) - len(ids)
                    stop = min(end, int(ends[k]))
                    rows.append((doc_id, start + place - first, stop - place, total, next_id, place - begin,
                                 ids[place - first:stop - first].tobytes()))
                    place = stop
                    k += stop == ends[k]
                begin = end
                next_id += 1
            rest = open_docs[k:]
            if rest:
                doc_id, start, ids, total = rest[0]
                used = begin - (int(ends[k]) - len(ids))
                rest[0] = doc_id, start + used, ids[used:], total
            open_docs = rest
            columns = list(zip(*rows)) or [[] for _ in schema]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        schema, waiting = None, 0
        for batch in batches:
            if schema is None:
                schema = pa.schema([("doc_id", batch.schema.field("doc_id").type), *[
                    (name, pa.int64()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")],
                    ("ids", pa.binary())])
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = [text or "" for text in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts)):
                    open_docs.append((doc_id, 0, np.append(ids, np.uint32(END)), len(ids) + 1))
                    waiting += len(ids) + 1
                if waiting >= CHUNK:
                    yield cut(last=False)
                    waiting = sum(len(doc[2]) for doc in open_docs)
        if open_docs:
            yield cut(last=True)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, {SCHEMA}")
