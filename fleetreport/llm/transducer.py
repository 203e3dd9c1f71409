"""Counting tokens without producing them: byte-level tokenizers compiled to a finite-state transducer.

Reading a word byte by byte, the tokenizer's output for the part read so far changes by a number of tokens that
depends on a bounded memory only.  That memory is a state, and each transition carries the change in the number
of tokens; the count of a word is the sum along its path.  States and transitions are compiled when a
text first needs them and kept in a table.

The text is cut into chunks that are read side by side, one table look-up per byte for all of them at once.
Every word starts in the same state.  So a chunk's map from entry state to exit state is constant once a word
starts in it, and only the bytes before that depend on the chunk before; a scan over the chunks hands the exit
states on and reads those bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetreport.llm.tokens import byte_vocabulary

CHUNK = 512
# Texts read together; long texts make chunks enough by themselves.
ROWS = 500
# A worker starts its table anew beyond this many states, about a kilobyte each.
STATES_KEPT = 400_000
OTHER, LETTER, NUMBER, SPACE = range(4)


class Transducer:
    """Transitions between states for each byte, packed as ``state * 64 + change in tokens + 32``; -1: not compiled.

    A state remembers the longest end of the word so far that may still grow into a token, and, for each place
    where such a token could begin, the last token before it and how many tokens there are up to it.  By
    the rules of merging, a split of a word is the tokenizer's own exactly when every two neighbouring
    tokens would also stand alone side by side; so the last token of a longer word follows from this memory.
    """

    def __init__(self, vocabulary: dict[bytes, int]):
        self.vocabulary = vocabulary
        self.tokens = [b"", *vocabulary]
        self.number = {token: i for i, token in enumerate(self.tokens)}
        self.growing = {token[:n] for token in vocabulary for n in range(1, len(token))}
        self.stands: dict[tuple[bytes, bytes], bool] = {}
        self.ids = {(b"", (32,)): 0}
        self.states = [*self.ids]
        self.column = np.full(256, -1, np.int16)  # of the table, for each byte seen so far
        self.table = np.full((4096, 16), -1, np.int32)

    def _side_by_side(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of both gives just these two tokens (``left`` may be empty)."""
        known = self.stands.get((left, right))
        if known is None:
            parts = [bytes([b]) for b in left + right]
            while len(parts) > 1:
                ranks = [self.vocabulary.get(a + b, 1 << 30) for a, b in zip(parts, parts[1:])]
                if (low := min(ranks)) == 1 << 30:
                    break
                at = ranks.index(low)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            known = self.stands[left, right] = parts == [x for x in (left, right) if x]
        return known

    def _compile(self, state: int, byte: int) -> None:
        end, before = self.states[state]
        end += bytes([byte])
        # before[k] is the last token k bytes back, times 64, plus 32 and the count relative to now; -1 where none begins
        token, count = next((end[-n:], (before[n - 1] & 63) - 31) for n in range(1, len(end) + 1)
                            if before[n - 1] >= 0 and end[-n:] in self.vocabulary
                            and self._side_by_side(self.tokens[before[n - 1] >> 6], end[-n:]))
        places = [self.number[token] * 64 + 32, *(place if place < 0 else place - count for place in before)]
        keep = {0, *(n for n in range(1, len(end) + 1) if end[-n:] in self.growing)}
        memory = tuple(places[n] if n in keep else -1 for n in range(max(keep) + 1))
        key = end[len(end) - max(keep):], memory
        if key not in self.ids:
            self.ids[key] = len(self.states)
            self.states.append(key)
            if len(self.states) > len(self.table):
                self.table = np.pad(self.table, ((0, len(self.table) // 4), (0, 0)), constant_values=-1)
        self.table[state, self.column[byte]] = self.ids[key] * 64 + count + 32

    def step(self, states: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The packed transitions of many states at once."""
        found = self.table[states, self.column[byte]]
        if len(found) and found.min() < 0:
            missing = np.unique(states[found < 0].astype(np.int64) * 256 + byte[found < 0])
            for state, value in zip((missing // 256).tolist(), (missing % 256).tolist()):
                self._compile(state, value)
            found = self.table[states, self.column[byte]]
        return found

    def _add_columns(self, data: np.ndarray) -> None:
        new = np.flatnonzero((np.bincount(data, minlength=256) > 0) & (self.column < 0))
        used = int(self.column.max()) + 1
        self.column[new] = np.arange(used, used + len(new))
        if (more := used + len(new) - self.table.shape[1]) > 0:
            self.table = np.pad(self.table, ((0, 0), (0, more)), constant_values=-1)

    def changes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Per byte of ``data``, the change in tokens; ``starts`` marks the first byte of each word."""
        self._add_columns(data)
        lanes = -(-len(data) // CHUNK)
        pad = lanes * CHUNK - len(data)
        by_step = lambda x: np.ascontiguousarray(np.pad(x, (0, pad)).reshape(lanes, CHUNK).T)
        data, starts = by_step(data), by_step(starts)
        out = np.zeros((CHUNK, lanes), np.int8)
        head = np.where(starts.any(0), starts.argmax(0), CHUNK)  # bytes before the first word start

        # Each chunk from its first word start on, where the entry state no longer matters.
        state = np.zeros(lanes, np.int32)
        order = np.argsort(head, kind="stable")
        reached = np.searchsorted(head[order], np.arange(CHUNK), side="right")
        for i in range(CHUNK):
            lane = order[:reached[i]]
            found = self.step(np.where(starts[i, lane], 0, state[lane]), data[i, lane])
            state[lane] = found >> 6
            out[i, lane] = (found & 63) - 32

        # The scan: bytes before it, once the exit state of the chunk before is known.
        known = head < CHUNK
        known[:1] = True
        todo = np.flatnonzero(head > 0)
        todo = todo[todo > 0]
        while len(todo):
            ready = todo[known[todo - 1]]
            entry = state[ready - 1].copy()
            for i in range(int(head[ready].max())):
                on = np.flatnonzero(head[ready] > i)
                found = self.step(entry[on], data[i, ready[on]])
                entry[on] = found >> 6
                out[i, ready[on]] = (found & 63) - 32
            through = head[ready] == CHUNK
            state[ready[through]] = entry[through]
            known[ready] = True
            todo = np.setdiff1d(todo, ready, assume_unique=True)
        return out.T.ravel()[:lanes * CHUNK - pad]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """OTHER, LETTER, NUMBER or SPACE for every code point."""
    import regex

    letters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for match in regex.finditer(pattern, letters):
            kinds[ord(match[0][0]):ord(match[0][-1]) + 1] = kind
    return kinds


def word_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the tokenizer's words start; ``points`` are code points, ``first`` marks the first of each text.

    A word is a run of letters, of numbers or of other signs, with one plain space before it if there is one; an
    apostrophe that starts a word may take an English ending; white space before a word stays apart, its
    last character separately.
    """
    kind, blank = _classes()[points], points == 32
    last = np.append(first[1:], True)
    space = kind == SPACE
    after = np.append(False, space[:-1]) & ~first
    before_word = np.append(~space[1:], False) & ~last
    starts = np.where(space, ~after | before_word,
                      ~np.append(False, blank[:-1]) & np.append(True, kind[1:] != kind[:-1])) | first

    ends = {b"s": 2, b"t": 2, b"m": 2, b"d": 2, b"re": 3, b"ve": 3, b"ll": 3}
    marks = np.flatnonzero((points == 39) & starts)
    number = np.cumsum(first)
    for ending, size in ends.items():
        at = marks[marks + size <= len(points)]
        fits = number[at + size - 1] == number[at]
        for i, letter in enumerate(ending):
            fits &= points[at + 1 + i] == letter
        at = at[fits]
        for i in range(1, size):
            starts[at + i] = False
        starts[at[at + size < len(points)] + size] = True
    return starts


@lru_cache(maxsize=2)
def token_counter(path: str):
    """A function from texts to their token counts, for a byte-level tokenizers ``.json`` file.

    Special strings inside a text count as one token each and separate what is around them, the library's default.
    """
    found = byte_vocabulary(path)
    if found is None:
        raise ValueError(f"{path} is not a byte-level vocabulary in merge order")
    machine, special = Transducer(found[0]), re.compile("|".join(map(re.escape, found[1])) or "(?!)")

    def count(texts: list[str]) -> np.ndarray:
        nonlocal machine
        if len(machine.states) > STATES_KEPT:
            machine = Transducer(found[0])
        counts = np.zeros(len(texts), np.int64)
        pieces: list[str] = []
        owners: list[int] = []
        for i, text in enumerate(texts):
            parts = special.split(text)
            counts[i] = len(parts) - 1
            pieces += filter(None, parts)
            owners += [i] * sum(map(bool, parts))
        if pieces:
            points = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
            begins = np.cumsum([0, *map(len, pieces)])[:-1]
            first = np.zeros(len(points), bool)
            first[begins] = True
            width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
            places = np.cumsum(width) - width
            data = np.frombuffer("".join(pieces).encode(), np.uint8)
            starts = np.zeros(len(data), bool)
            starts[places[word_starts(points, first)]] = True
            changes = machine.changes(data, starts)
            np.add.at(counts, owners, np.add.reduceat(changes, places[begins], dtype=np.int64))
        return counts

    return count


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per input row: ``doc_id``, bytes of the text in UTF-8, and tokens; a null text counts as empty."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                texts = [text or "" for text in part.column("text").to_pylist()]
                sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, pa.array(count(texts))],
                                                 ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, n_bytes long, n_tokens long")
