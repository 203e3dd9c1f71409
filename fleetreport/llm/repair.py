"""Repair of conversations: the cheapest edits that turn a transcript into a well-formed dialogue.

A well-formed dialogue is empty, or an optional system message followed by one or more pairs of a user and an assistant
message.  Roles are compared by their first letter.  Each message is kept, given another role or deleted, and empty
messages may be inserted.  Blank and repeated messages must go; cut-off ones may stay at a cost.

The roles are read by a generalised LR parser.  The edits make it ambiguous, so it follows several stacks at once, which
share what lies below their tops.  Of the stacks with the same top only the one with the least (cost, audit) goes on,
where the audit is the edits' first letters so far.  That is safe for two reasons:

* What may follow a top of this grammar doesn't depend on what lies below it.
* Of two audits of equal cost that cover the same messages neither begins with the other, since the longer one
  would hold more insertions and cost more.  So their order never changes later.

No stack ever has to wait for the end: what all remaining audits begin with is settled, and its messages are passed on.
"""

from __future__ import annotations

import hashlib
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

BLANK = " \t\n\v\f\r"
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# Any stack can do what any other can at this extra cost at most (two insertions), so dearer stacks never win.
HOPELESS = 2 * INSERT

# The parser's tables for Talk -> (nothing) | Pairs | s Pairs;  Pairs -> Pair | Pairs Pair;  Pair -> u a.
# States: 0 start, 1 after s, 2 after u, 3 pairs, 4 first pair, 5 pairs after s, 6 after u a, 7 next pair.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (5, "u"): 2, (2, "a"): 6}
REDUCE = {4: (1, "Pairs"), 6: (2, "Pair"), 7: (2, "Pairs")}
GOTO = {(0, "Pair"): 4, (1, "Pair"): 4, (3, "Pair"): 7, (5, "Pair"): 7, (0, "Pairs"): 3, (1, "Pairs"): 5}
ACCEPTED = (0, 3, 5)

Stack = tuple  # (state, the stack below)


@lru_cache(maxsize=None)
def _shifted(stack: Stack, letter: str) -> Stack | None:
    """The stack after reading a role's letter and reducing what is complete; None where the letter can't follow."""
    state = SHIFT.get((stack[0], letter))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        size, symbol = REDUCE[stack[0]]
        for _ in range(size):
            stack = stack[1]
        stack = (GOTO[stack[0], symbol], stack)
    return stack


def _offer(tops: dict, cost: int, audit: str, stack: Stack | None) -> bool:
    """Let a stack compete for its top; True if it wins."""
    if stack is None or (stack[0] in tops and tops[stack[0]][:2] <= (cost, audit)):
        return False
    tops[stack[0]] = (cost, audit, stack)
    return True


def _with_insertions(tops: dict) -> dict:
    """Also the stacks reached by inserting messages; without those too dear to win."""
    limit = min(cost for cost, _, _ in tops.values()) + HOPELESS
    queue = [top for top in tops.values() if top[0] <= limit]
    tops = {top[2][0]: top for top in queue}
    for cost, audit, stack in queue:
        for letter in "ua" if cost + INSERT <= limit else "":
            following = _shifted(stack, letter)
            if _offer(tops, cost + INSERT, audit + "I", following):
                queue.append((cost + INSERT, audit + "I", following))
    return tops


def _edited(messages: Iterable[tuple[str, str, str]]) -> Iterator[tuple[str, str, str, int]]:
    """Edit, role, text and added cost of every message, deleted and inserted ones included.

    ``messages`` are (role, text, fault).
    """
    tops, waiting, last = {0: (0, "", (0, None))}, deque(), ""

    def settled(audit: str) -> Iterator[tuple[str, str, str, int]]:
        nonlocal last
        for edit in audit:
            role, text, fault = ("", "", "") if edit == "I" else waiting.popleft()
            cost = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
            if edit in "RI":
                role = "assistant" if last == "u" else "user"
            if edit != "D":
                last = role[:1]
            yield edit, role, text, cost

    for role, text, fault in messages:
        waiting.append((role, text, fault))
        extra, after = CUT_OFF if fault == "truncated" else 0, {}
        for cost, audit, stack in _with_insertions(tops).values():
            _offer(after, cost + DELETE, audit + "D", stack)
            if fault not in ("blank", "duplicate"):
                _offer(after, cost + extra, audit + "K", _shifted(stack, role[:1]))
                for letter in "ua":
                    _offer(after, cost + extra + REROLE, audit + "R", _shifted(stack, letter))
        common = os.path.commonprefix([audit for _, audit, _ in after.values()])
        yield from settled(common)
        tops = {top: (cost, audit[len(common):], stack) for top, (cost, audit, stack) in after.items()}
    yield from settled(min(top[:2] for state, top in _with_insertions(tops).items() if state in ACCEPTED)[1])


def _fault(role: str, text: str, seen: set[bytes]) -> str:
    """The first fault of a message: ``blank``, ``duplicate``, ``truncated``, or none."""
    visible = text.rstrip(BLANK)
    mark = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    repeated = mark in seen
    seen.add(mark)
    return "blank" if not visible else "duplicate" if repeated else "" if visible[-1] in ".!?" else "truncated"


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's id and its (turn, role, text) in order, read as a stream."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in range(4))))
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        yield conv_id, ((turn, role or "", text or "") for _, turn, role, text in group)


def _in_order(conversations: DataFrame) -> DataFrame:
    return (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    chunk = []
    for row in rows:
        chunk.append(row)
        if len(chunk) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)
            chunk = []
    if chunk:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)


def repaired(conversations: DataFrame) -> DataFrame:
    """The messages of every repaired conversation: ``conv_id, position`` (from 0), ``edit, role, text``.

    ``conversations`` has ``conv_id, turn, role, text``; messages are read by turn, nulls first, then by role and text.
    Null roles and texts count as empty.  ``edit`` is K (kept), R (given another role) or I (inserted).  A conversation
    of which nothing is left has no rows.  One task reads a conversation in order, as a stream: it holds the
    messages not yet settled, a few as a rule, and 16 bytes for each message, by which repeats are found.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for conv_id, messages in _conversations(batches):
                seen, position = set(), 0
                for edit, role, text, _ in _edited((role, text, _fault(role, text, seen)) for _, role, text in messages):
                    if edit != "D":
                        yield conv_id, position, edit, role, text
                        position += 1
        yield from _batches(rows(), pa.schema([("conv_id", id_type), ("position", pa.int64()), ("edit", pa.string()),
                                               ("role", pa.string()), ("text", pa.string())]))

    kind = conversations.schema["conv_id"].dataType
    id_type = _arrow_type(kind)
    return _in_order(conversations).mapInArrow(
        each, f"conv_id {kind.simpleString()}, position long, edit string, role string, text string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults and repair of every conversation, one row each.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` the messages with that first
    fault; ``illegal`` the neighbours whose roles can't follow each other.  ``cost`` and ``audit`` describe the repair,
    and ``repaired_sha256`` is the checksum of its messages as ``role:text`` lines.  Input as for ``repaired``.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(messages: Iterator[tuple]) -> tuple:
        counts, seen = dict.fromkeys(names, 0), set()
        first = turn_before = None
        turns, role_before = 0, None

        def watched():
            nonlocal first, turn_before, turns, role_before
            for turn, role, text in messages:
                if turn is not None and turn != turn_before:
                    first, turn_before, turns = turn if first is None else first, turn, turns + 1
                if role_before is not None and role_before + role[:1] not in ("su", "ua", "au"):
                    counts["illegal"] += 1
                role_before = role[:1]
                if fault := _fault(role, text, seen):
                    counts[fault] += 1
                yield role, text, fault

        audit, digest, line = [], hashlib.sha256(), b""
        for edit, role, text, cost in _edited(watched()):
            audit.append(edit)
            counts["cost"] += cost
            if edit != "D":
                digest.update(line + f"{role}:{text}".encode())
                line = b"\n"
        if first is not None:
            counts["gaps"] = turn_before - first + 1 - turns
        return *counts.values(), "".join(audit), digest.hexdigest()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", id_type), *((name, pa.int64()) for name in names),
                            ("audit", pa.string()), ("repaired_sha256", pa.string())])
        yield from _batches(((conv_id, *report(messages)) for conv_id, messages in _conversations(batches)), schema)

    kind = conversations.schema["conv_id"].dataType
    id_type = _arrow_type(kind)
    longs = ", ".join(f"{name} long" for name in names)
    return _in_order(conversations).mapInArrow(
        each, f"conv_id {kind.simpleString()}, {longs}, audit string, repaired_sha256 string")


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)
