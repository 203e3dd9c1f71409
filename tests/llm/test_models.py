"""Near duplicates, tokens, packing, shards, languages and scores against plain versions."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetreport.llm import languages, packing, scoring, shards, simhash, tokens, transducer

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(vocabulary)
    return lambda text: model.encode(text, add_special_tokens=False).ids


def odd_texts():
    rng = random.Random(5)
    pieces = [" ", "  ", "\n", "the", "ing", "'s", "'", "re", "12", "=", "é", "日本", "😀", " a", "Ab", "<|endoftext|>", " "]
    return ["", " ", "x" * 3000, "don't 'tis\n\n it's  ", *("".join(rng.choices(pieces, k=rng.randint(1, 50))) for _ in range(400))]


def test_near_matrix_equals_counting_bits():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**64, 333, dtype=np.uint64)
    values[1:100] = values[0] ^ (np.uint64(1) << rng.integers(0, 64, 99, dtype=np.uint64))
    near = np.unpackbits(simhash.near_matrix(values).view(np.uint8), axis=1, bitorder="little")[:, :333]
    assert (near == (np.bitwise_count(values[:, None] ^ values[None]) <= 4)).all()


@pytest.mark.parametrize("size", [simhash.SLICE, 8])
def test_fingerprint_components_equal_a_plain_search(spark, monkeypatch, size):
    """Also with listings so crowded that they are compared slice by slice."""
    monkeypatch.setattr(simhash, "SLICE", size)
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(200):  # chains of small changes
        values.append(rng.choice(values) ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))))
    root = {value: value for value in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 4 and root[b] < root[a]:
                    root[a] = root[b]
        if all(root[a] == root[b] for a in values for b in values if (a ^ b).bit_count() <= 4):
            break
    signed = lambda value: value - (1 << 64) if value >> 63 else value
    prints = spark.createDataFrame([(i, signed(value)) for i, value in enumerate(values)], "doc_id long, fp long")
    got = {row.fp: row.component_id for row in simhash._components(prints, 4).collect()}
    first = {}
    for i, value in enumerate(values):
        first.setdefault(root[value], i)
    assert got == {signed(value): first[root[value]] for value in values}


def test_one_row_of_each_group_stays(spark):
    words = [f"word{i}" for i in range(300)]
    near = words[:150] + ["changed"] + words[151:]
    rows = [(4, " ".join(words)), (2, " ".join(near)), (2, " ".join(near)), (7, " ".join(words[::-1])), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("fp", F.lit("mine"))
    assert sorted(row.doc_id for row in simhash.without_near_duplicates(docs).collect()) == [2, 7, 8]
    out = {row.doc_id: row for row in simhash.near_duplicates(docs).collect()}
    assert out[4].component_id == 2 and out[9].component_id == 8 and out[9].fingerprint == "0" * 16
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_ids_and_counts_equal_the_library(vocabulary, library):
    texts = odd_texts()
    expected = [library(text) for text in texts]
    assert [ids.tolist() for ids in tokens.encoder(vocabulary)(texts)] == expected
    assert transducer.token_counter(vocabulary)(texts).tolist() == [len(ids) for ids in expected]


def test_planned_cuts_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(30):
        places = np.unique([*np.cumsum([rng.randint(1, 100) for _ in range(14)])])
        costs = np.array([rng.choice([0, 1, 8]) for _ in places])
        size = 128
        price = lambda length: 0 if length in (64, 128) else size - length
        best = {0: 0}
        for place, cost in zip(places.tolist(), costs.tolist()):
            best[place] = min(best[p] + price(place - p) for p in best if place - p <= size) + cost + packing.PER_SEQUENCE
        cuts = packing.planned_cuts(places, costs, size)
        penalty = dict(zip(places.tolist(), costs.tolist()))
        paid = sum(price(b - a) + penalty[b] + packing.PER_SEQUENCE for a, b in zip([0, *cuts], cuts))
        assert cuts[-1] == places[-1] and paid == best[places[-1]]


def test_packing_loses_and_repeats_nothing(spark, vocabulary, library, monkeypatch):
    texts = odd_texts() + ["long text. " * 3000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).coalesce(2)
    rows = packing.packed(docs, vocabulary).collect()
    for i, text in enumerate(texts):
        mine = sorted((row for row in rows if row.doc_id == i), key=lambda row: row.start)
        ids = np.frombuffer(b"".join(row.ids for row in mine), "<u4").tolist()
        assert ids == [*library(text or ""), 0] and {row.doc_tokens for row in mine} == {len(ids)}
        assert [row.start for row in mine] == np.cumsum([0, *(row.length for row in mine)])[:-1].tolist()
    for sequence in {row.sequence_id for row in rows}:
        mine = sorted((row for row in rows if row.sequence_id == sequence), key=lambda row: row.offset)
        assert [row.offset for row in mine] == np.cumsum([0, *(row.length for row in mine)])[:-1].tolist()
        assert mine[-1].offset + mine[-1].length <= packing.SEQUENCE
    assert packing.packed(docs.limit(0), vocabulary).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 64, 1000])
def test_training_order_is_a_permutation(n):
    slots = shards.training_slots(np.arange(n), n, key=9)
    assert sorted(slots.tolist()) == list(range(n))


def test_shards_hold_every_document_at_its_offset(spark, scratch, vocabulary, library):
    texts = [f"text number {i} " * (i % 40) for i in range(300)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    folder = os.path.join(scratch, "shards")
    index = shards.write_shards(docs, folder, vocabulary, length=64, per_shard=16, end=50256).collect()
    assert sorted(row.slot for row in index) == list(range(len(index)))
    found = {}
    for row in sorted(index, key=lambda row: row.slot):
        with open(os.path.join(folder, f"shard-{row.shard:08d}.bin"), "rb") as file:
            file.seek(row.byte_offset)
            data = file.read(row.n_bytes)
        assert zlib.crc32(data) == row.crc32
        ids = np.frombuffer(data, "<u2")
        for doc_id, part in zip(row.doc_ids, np.split(ids, np.flatnonzero(ids == 50256) + 1)):
            found[doc_id] = found.get(doc_id, 0) + int((part != 50256).sum())
    assert found == {i: len(library(text or "")) for i, text in enumerate(texts)}


def test_forward_backward_equals_summing_over_all_paths():
    from itertools import product

    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(6, 3)), rng.normal(size=(3, 3))
    total = np.zeros((6, 3))
    for path in product(range(3), repeat=6):
        weight = np.exp(sum(scores[i, s] for i, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        total[np.arange(6), path] += weight
    first = np.arange(6) == 0
    assert np.allclose(languages.marginals(scores, moves, first), total / total.sum(1, keepdims=True))


def test_languages_of_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held = F.col("doc_id") % 3 == 1
    model = languages.fitted(docs.where(~held))
    rows = languages.identified(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame([(1, None), (2, " 12 !"), (3, "")], DOCS)
    assert {(row.lang_pred, row.score) for row in languages.identified(odd, model).collect()} == {("und", 0.0)}
    nothing = languages.fitted(docs.limit(0))
    assert {row.lang_pred for row in languages.identified(docs.limit(3), nothing).collect()} == {"und"}


def test_windows_score_every_token_once():
    texts = [np.arange(n) % 5 for n in (1, 31, 32, 33, 200)]
    windows, owners = scoring.windows_of(texts, start=5)
    for i, text in enumerate(texts):
        mine = windows[owners == i]
        assert mine[:, scoring.HALF:].reshape(-1)[:len(text)].tolist() == text.tolist()
        assert (mine[1:, :scoring.HALF] == mine[:-1, scoring.HALF:]).all() and (mine[0, :scoring.HALF] == 5).all()


def test_attention_learns_and_its_slopes_are_right():
    rng = np.random.default_rng(0)
    texts = [np.tile([0, 1, 2, 3, 3], 60)[rng.integers(0, 5):] for _ in range(20)]
    windows = scoring.windows_of(texts, start=4)[0]
    model = scoring.Attention(4)
    loss = lambda: -(model.log_chances(np.where(windows == 4, 0, windows)) * (windows[:, scoring.HALF:] < 4)).sum() / (
        windows[:, scoring.HALF:] < 4).sum()
    inner = windows[(windows < 4).all(1)][:8]
    mean = lambda: -model.log_chances(inner).mean()
    slopes = model._slopes(inner)
    for name in ("query", "value", "out", "embed", "near"):
        at = tuple(0 for _ in model.p[name].shape)
        before, step = model.p[name][at], 1e-2
        model.p[name][at] = before + step
        high = mean()
        model.p[name][at] = before - step
        assert abs((high - mean()) / (2 * step) - slopes[name][at]) < 2e-3, name
        model.p[name][at] = before
    start = loss()
    model.start_from(model.pair_counts(windows))
    for _ in range(5):
        model.follow(windows)
    assert loss() < start / 2


def test_context_tells_subwords_of_a_class_apart(monkeypatch):
    monkeypatch.setattr(scoring, "CLASSES", 2)
    texts = [np.tile(np.arange(8), 100)[i:] for i in range(8)]
    scorer = scoring.Scorer({i: 800 for i in range(8)} | {-1: 8}, 8)
    windows = scorer.windows(texts)
    scorer.model.start_from(scorer.model.pair_counts(windows))
    for _ in range(60):
        scorer.model.follow(windows)
    assert scorer.scores([texts[0]])[0] / len(texts[0]) > -0.2  # by their shares of a class alone: -0.6


def test_chances_of_all_subwords_add_up_to_one_and_choices_follow_their_slopes():
    rng = np.random.default_rng(1)
    model = scoring.Attention(300, rng.integers(1, 1000, 300) ** 2)
    assert model.n_classes < 100
    model.p["choose"] = rng.normal(0, 0.5, model.p["choose"].shape)
    windows = np.tile(rng.integers(0, 300, scoring.WINDOW), (300, 1))
    windows[:, -1] = np.arange(300)
    assert np.isclose(np.exp(model.log_chances(windows)[:, -1]).sum(), 1, atol=1e-4)
    windows = rng.integers(0, 300, (8, scoring.WINDOW))
    slope, row, step = model._slopes(windows)["choose"][0, 0], model.moving["choose"][0], 0.05
    losses = []
    for move in (step, -2 * step):
        model.p["choose"][row, 0] += move
        losses.append(-model.log_chances(windows).mean())
    assert np.isclose((losses[0] - losses[1]) / (2 * step), slope, atol=1e-4)


def test_unigram_scores_equal_counting(spark, vocabulary):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["The", "the", "cat", "sat", "é", "mat"], k=rng.randint(0, 30))) for _ in range(80)] + [None]
    docs = spark.createDataFrame([(i, text, i % 4 == 1) for i, text in enumerate(texts)], f"{DOCS}, held_out boolean")
    split = lambda text: [*(text or "").replace("T", "t").split(), ""]
    seen = [word for i, text in enumerate(texts) if i % 4 != 1 for word in split(text)]
    size = len(seen) + len(set(seen)) + 1
    for row in scoring.scored(docs, vocabulary).collect():
        words = split(texts[row.doc_id])
        assert row.n_tokens == len(words) and row.train_tokens == len(seen) and row.score < 0
        assert row.n_known == sum(word in seen for word in words)
        assert np.isclose(row.base_score, sum(np.log10((seen.count(word) + 1) / size) for word in words))


def test_attention_learns_from_every_part_of_long_texts(spark, vocabulary):
    there = " the of and to in for with on"
    back = " on with for in to and of the"
    docs = spark.createDataFrame([(1, there * 2000 + back * 2000, False), (2, there * 20, True), (3, back * 20, True)],
                                 f"{DOCS}, held_out boolean")
    rows = {row.doc_id: row.score / row.n_tokens for row in scoring.scored(docs, vocabulary).collect()}
    assert min(rows[2], rows[3]) > -0.5  # words alone would give -0.9


def test_scores_of_texts_without_words(spark, vocabulary):
    docs = spark.createDataFrame([(1, None, False), (2, "", False), (3, "new", True)],
                                 "doc_id long, text string, held_out boolean")
    rows = {row.doc_id: row for row in scoring.scored(docs, vocabulary).collect()}
    assert [(rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) for i in (1, 2, 3)] == [
        (1, 1, 2), (1, 1, 2), (2, 1, 2)]
    assert scoring.scored(docs.where("held_out"), vocabulary).first().train_tokens == 0


def test_very_long_runs_get_the_ids_of_the_library(spark, scratch, vocabulary, library):
    texts = [" " * 2_000_000, "a" + "\n" * 1_000_000 + "b", "one two"]
    assert [ids.tolist() for ids in tokens.encoder(vocabulary)(texts)] == [library(text) for text in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    whole = {row["doc_id"]: row["doc_tokens"] for row in packing.packed(docs, vocabulary).collect()}
    assert whole == {i: len(library(text)) + 1 for i, text in enumerate(texts)}
    index = shards.write_shards(docs, os.path.join(scratch, "shards"), vocabulary, end=50256)
    assert {i for row in index.collect() for i in row["doc_ids"]} == {0, 1, 2}


def test_texts_without_letters_have_no_language(spark):
    # invented sentences
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 20)]
    model = languages.fitted(spark.createDataFrame(rows, DOCS + ", lang string"))
    odd = spark.createDataFrame([(1, "½ ²"), (2, None), (3, ""), (4, "12 _ !"), (5, "the dog")], DOCS)
    found = {row["doc_id"]: row["lang_pred"] for row in languages.identified(odd, model).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "und", 5: "en"}
