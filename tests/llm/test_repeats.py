"""Repeated strings against a search for every one of them."""

import random

import numpy as np
import pytest

from fleetreport.llm import repeats

ROWS = "doc_id long, text string"


def kept_by_search(texts, length=100):
    """The remaining bytes of each (id, text), found by looking up every string."""
    seen, kept = set(), {}
    for doc_id, text in sorted(texts, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            part = data[start:start + length]
            if part in seen:
                gone[start:start + length] = True
            seen.add(part)
        kept[doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return kept


def made_up(draw, size):
    return "".join(draw.choice("abcdéf ") for _ in range(size))


def corpus(seed):
    """Texts with shared passages of all lengths around the limit, copies, runs, and a very common line."""
    draw = random.Random(seed)
    passages = [made_up(draw, size) for size in (60, 85, 90, 95, 99, 100, 101, 150, 400)]
    line = made_up(draw, 45)
    texts = []
    for i in range(120):
        parts = [made_up(draw, draw.randrange(150)) for _ in range(4)]
        texts.append((i, draw.choice(passages).join(parts[:2]) + line + draw.choice(passages).join(parts[2:]) + line))
    texts += [(200 + i, texts[i][1]) for i in range(0, 60, 7)] + [(300, "a" * 1000), (301, "b" + "a" * 400), (302, "ab" * 300)]
    return texts + [(400, None), (401, ""), (402, "short"), (-5, texts[3][1][50:])]


@pytest.mark.parametrize("limits", [{}, {"BLOCK": 7, "COMMON": 3, "STRETCHES": 50, "CHUNK": 300}])
def test_remaining_bytes_equal_a_search_for_every_string(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(repeats, name, value)
    texts = corpus(1)
    docs = spark.createDataFrame(texts, ROWS).repartition(5).selectExpr("*", "'x' AS first", "1 AS removed")
    found = {row["doc_id"]: row for row in repeats.without_repeats(docs).collect()}
    expected = kept_by_search(texts)
    assert {i: bytes(row["kept"]) for i, row in found.items()} == expected
    for doc_id, text in texts:
        data, row = (text or "").encode(), found[doc_id]
        assert row["n_bytes"] == len(data) == len(row["kept"]) + sum(run["stop"] - run["start"] for run in row["removed"])


def test_odd_tables(spark):
    assert repeats.without_repeats(spark.createDataFrame([], ROWS)).count() == 0
    text = made_up(random.Random(2), 300)
    twice = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], ROWS)
    left = sorted((row["doc_id"] or 0, len(row["kept"])) for row in repeats.without_repeats(twice).collect())
    assert left == [(0, len(text.encode())), (1, len(text.encode())), (1, len(text.encode())), (2, 0)]


def test_texts_longer_than_a_chunk(spark):
    draw = np.random.default_rng(6)
    text = draw.integers(97, 123, repeats.CHUNK + 70_000, np.uint8).tobytes().decode()
    docs = spark.createDataFrame([(1, text), (2, "new " + text[5000:] + " end")], ROWS)
    found = {row["doc_id"]: row for row in repeats.without_repeats(docs).collect()}
    assert len(found[1]["kept"]) == len(text) and bytes(found[2]["kept"]) == b"new  end"
