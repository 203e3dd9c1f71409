"""Repair of conversations against a search through all edits."""

import hashlib
import random
import re
from functools import cache

from fleetreport.llm import repair

ROWS = "conv_id long, turn long, role string, text string"
WELL_FORMED = re.compile("(s?(ua)+)?")


def cheapest(messages):
    """(cost, audit) of the best repair of (letter, fault) messages, with at most three insertions anywhere."""
    best = None
    todo = [(0, "", "", 0, 0)]
    while todo:
        cost, audit, roles, at, inserted = todo.pop()
        if best and (cost > best[0]):
            continue
        if at == len(messages) and WELL_FORMED.fullmatch(roles):
            best = min(best or (cost, audit), (cost, audit))
        if inserted < 3:
            todo += [(cost + 5, audit + "I", roles + letter, at, inserted + 1) for letter in "ua"]
        if at < len(messages):
            letter, fault = messages[at]
            todo.append((cost + 2, audit + "D", roles, at + 1, inserted))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                todo.append((cost + extra, audit + "K", roles + letter, at + 1, inserted))
                todo += [(cost + extra + 1, audit + "R", roles + other, at + 1, inserted) for other in "ua"]
    return best


def test_edits_equal_a_search_through_all_of_them():
    draw = random.Random(5)
    for _ in range(300):
        messages = [(draw.choice("suuaax"), draw.choice(["", "", "", "", "blank", "truncated"]))
                    for _ in range(draw.randrange(6))]
        edits = list(repair._edited((letter, "text", fault) for letter, fault in messages))
        audit = "".join(edit for edit, *_ in edits)
        assert (sum(cost for *_, cost in edits), audit) == cheapest(messages), messages
        assert WELL_FORMED.fullmatch("".join(role[0] for edit, role, *_ in edits if edit != "D"))


def test_faults_and_repairs_of_small_conversations(spark):
    # all messages are made up for this test
    conversations = spark.createDataFrame([
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 3, "assistant", "Hello. "), (2, 4, "user", " \n"),
        (3, None, None, None),
        (4, 1, "user", "One."), (4, 2, "user", "Two."),
        (5, 1, "user", "cut off"), (5, 2, "assistant", "Yes."),
    ], ROWS).selectExpr("*", "'x' AS position", "1 AS cost")  # extra columns are left alone
    rows = {row["conv_id"]: row for row in repair.repair_report(conversations).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in rows.items()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 0, 1, 4, "KDKD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 0, 1, 1, "KR"),
        5: (0, 0, 0, 1, 0, 4, "DD"),
    }
    assert rows[1].repaired_sha256 == sha("system:Be brief.\nuser:Hi!\nassistant:Hello.")
    assert rows[3].repaired_sha256 == rows[5].repaired_sha256 == sha("")
    messages = [(r.conv_id, r.position, r.edit, r.role, r.text) for r in repair.repaired(conversations).collect()]
    assert [m for m in sorted(messages) if m[0] == 4] == [(4, 0, "K", "user", "One."), (4, 1, "R", "assistant", "Two.")]


def test_an_empty_table_and_a_very_long_conversation(spark):
    assert repair.repair_report(spark.createDataFrame([], ROWS)).count() == 0
    # made-up messages; every seventh lost its end
    long = spark.range(20000).selectExpr(
        "1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role",
        "concat('message ', id, IF(id % 7 = 0, '', '.')) AS text")
    row = repair.repair_report(long).collect()[0]
    assert row.truncated == 2858 and len(row.audit) == 20000
    assert row.cost == repair.repair_report(long.repartition(5)).collect()[0].cost
