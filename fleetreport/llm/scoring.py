"""Log-probabilities of texts under a small causal self-attention model over subword ids.

What is counted over all training texts: words, for the unigram score, and subwords.  The attention model reads the
subword ids before a place.  From them it predicts the next subword in two steps, so that probabilities add up to one
without a sum over the whole vocabulary: first its class, one of ``CLASSES`` of about equal frequency, then the subword
within the class, by a few yes-or-no choices.  The model learns from all training texts: subwords and class pairs are
counted, then each of ``PASSES`` passes lets every task follow the gradient through its own texts.  The tasks' weights
are averaged row by row, by how often each task used the row; scores so depend a little on how the texts are split.

Texts are scored in windows of ``WINDOW`` subwords.  Each window scores its second half and sees its first half
as context, so every subword is scored once, with at least half a window before it.  Texts are encoded with one space
before each word.

Word counts are looked up in two ways: a word that makes up more than 1/``FREQUENT`` of all training words is among at
most ``FREQUENT`` such words, of average length at most that of all words, and those are sent to every task; the rest
are joined, and none of them is hot.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from copy import deepcopy
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.llm.storage import stored
from fleetreport.llm.tokens import Encode, encoder

CLASSES = 96
WIDTH = 16
WINDOW = 64
HALF = WINDOW // 2
PASSES = 2
PART = 1024  # rows of weights that are averaged together
FREQUENT = 1 << 18
TOGETHER = 32  # windows scored at a time: their arrays fit a core's cache
REMEMBERED = 200_000  # words that a task holds at a time


def words_of_text(text: str | None) -> list[str]:
    """Words between ASCII white space, with A-Z in lower case."""
    return [word.decode("utf-8", "surrogatepass")
            for word in (text or "").encode("utf-8", "surrogatepass").lower().split()]


def subwords_of(encode: Encode, texts: list[list[str]]) -> list[np.ndarray]:
    """Subword ids of texts given as lists of words."""
    return encode(["".join(f" {word}" for word in text) for text in texts])


def _counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Stored: ``word, subword, count`` over ``docs``, one of word and subword being null; "" is the end of a text."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, words = encoder(tokenizer), Counter()

        def flush() -> pa.RecordBatch:
            ends = words.pop("", 0)
            alike = defaultdict(list)  # words that occur equally often are encoded as one text
            for word, count in words.items():
                alike[count].append(word)
            pieces = subwords_of(encode, list(alike.values()))
            times = np.repeat(np.fromiter(alike, np.int64), np.fromiter(map(len, pieces), np.int64))
            totals = np.bincount(np.concatenate([np.zeros(0, np.int64), *pieces]).astype(np.int64), times)
            subwords = np.flatnonzero(totals)
            out = pa.RecordBatch.from_arrays(
                [pa.array([*words, "", *[None] * len(subwords)], pa.string()),
                 pa.array([*[None] * (len(words) + 1), *subwords.tolist()], pa.int64()),
                 pa.array([*words.values(), ends, *totals[subwords].astype(np.int64).tolist()], pa.int64())],
                ["word", "subword", "count"])
            words.clear()
            return out

        for batch in batches:
            for text in batch.column("text"):
                words.update(words_of_text(text.as_py()))
                words[""] += 1
                if len(words) > REMEMBERED:
                    yield flush()
        if words:
            yield flush()

    found = docs.select("text").mapInArrow(each, "word string, subword long, count long")
    return stored(found.groupBy("word", "subword").agg(F.sum("count").alias("count")), "word-counts")


def _exp(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """exp of ``x``, in its place, and the sums over the last axis; ``x`` is held where neither leaves 32 bits."""
    np.exp(np.clip(x, -60, 60, out=x), out=x)
    return x, x @ np.ones(x.shape[-1], np.float32)


def _flat(x: np.ndarray) -> np.ndarray:
    return x.reshape(-1, x.shape[-1])


def _added(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``rows`` in order, and for each the sum of its ``values``."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]])[:len(rows)])
    return rows[first], np.add.reduceat(values.take(order, 0), first) if len(first) else values[:0]


class Choices:
    """Splits the subwords into classes of about equal frequency, and each class by yes-or-no choices into its subwords.

    ``odds`` are the log odds of each choice by the counts.  The choices that lead to a subword stand together in
    ``path``, from ``first`` on, with ``side`` 1 for yes and -1 for no.
    """

    def __init__(self, counts: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        total = np.cumsum([0, *counts[order]])
        ranked = np.unique(np.floor(total[:-1] / total[-1] * CLASSES), return_inverse=True)[1]
        self.classes = np.empty(len(counts), np.int64)
        self.classes[order] = ranked
        low, high = np.searchsorted(ranked, ranked), np.searchsorted(ranked, ranked, "right")
        self.odds, steps = np.zeros(len(counts), np.float32), [np.zeros((3, 0), np.int64)]
        while len(wide := np.flatnonzero(high - low > 1)):
            start, stop = low[wide], high[wide]
            # the place of a cut names the choice: no two choices cut at the same place
            cut = np.clip(np.searchsorted(total, (total[start] + total[stop]) / 2), start + 1, stop - 1)
            self.odds[cut] = np.log((total[stop] - total[cut]) / (total[cut] - total[start]))
            yes = wide >= cut
            steps.append(np.stack([order[wide], cut, np.where(yes, 1, -1)]))
            low[wide], high[wide] = np.where(yes, cut, start), np.where(yes, stop, cut)
        owners, path, side = np.concatenate(steps, axis=1)
        by_owner = np.argsort(owners, kind="stable")
        self.path, self.side = path[by_owner], side[by_owner].astype(np.float32)
        self.sizes = np.bincount(owners, minlength=len(counts))
        self.first = np.cumsum(self.sizes) - self.sizes

    def leading_to(self, subwords: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All choices on the way to ``subwords``: the place in ``subwords``, the choice and its side."""
        sizes = self.sizes[subwords]
        owners = np.repeat(np.arange(len(subwords)), sizes)
        at = np.arange(len(owners)) + np.repeat(self.first[subwords] - np.cumsum(sizes) + sizes, sizes)
        return owners, self.path[at], self.side[at]


class Attention:
    """One causal attention layer over subword ids.

    What it gathers from the subwords before a place predicts the next subword's class, on top of a counted table of
    class pairs, and then each choice within the class, on top of its counted odds.  Without ``counts`` every id is a
    class of its own.
    """

    def __init__(self, ids: int, counts: np.ndarray | None = None):
        rng = np.random.default_rng(0)
        small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.start = ids  # stands before every text
        self.small = np.min_scalar_type(ids)  # short numbers sort faster
        self.choices = None if counts is None else Choices(counts)
        classes = np.arange(ids) if counts is None else self.choices.classes
        self.n_classes = int(classes.max()) + 1
        self.classes = np.append(classes, self.n_classes)
        self.pairs = np.zeros((self.n_classes + 1, self.n_classes), np.float32)
        self.p = {"embed": small(ids + 1, WIDTH), "query": small(WIDTH, WIDTH), "key": small(WIDTH, WIDTH),
                  "value": small(WIDTH, WIDTH), "out": small(WIDTH, self.n_classes) * 0.1,
                  "near": np.zeros(WINDOW, np.float32), "choose": np.zeros((ids, WIDTH), np.float32)}
        back = np.arange(HALF - 1, WINDOW - 1)[:, None] - np.arange(WINDOW - 1)[None, :]
        self.back, self.mask = np.maximum(back, 0), np.where(back < 0, np.float32(-1e9), np.float32(0))
        self.steps, self.moments, self.uses, self.moving = 0, {}, {}, {}

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, key and value of every id; values carry a one that adds up the weights."""
        p = self.p
        return (p["embed"] @ p["query"] * np.float32(WIDTH ** -0.5), p["embed"] @ p["key"],
                np.pad(p["embed"] @ p["value"], ((0, 0), (0, 1)), constant_values=1))

    def log_chances(self, windows: np.ndarray, tables: tuple | None = None) -> np.ndarray:
        """Natural log probability of each id in the second half of each window; 0 past a text's end.

        ``tables`` are those of ``tables()``, for callers that score many windows with the same weights.
        """
        p, seen, last, target = self.p, windows[:, :-1], windows[:, HALF - 1:-1], windows[:, HALF:]
        queries, keys, values = tables or self.tables()
        weight = _exp(queries.take(last, 0) @ keys.take(seen, 0).transpose(0, 2, 1))[0]
        weight *= np.exp(p["near"][self.back] + self.mask)
        mixed = _flat(weight @ values.take(seen, 0))
        real = np.flatnonzero(target.ravel() < self.start)
        mixed, wanted = mixed[real, :-1] / mixed[real, -1:], target.ravel()[real]
        logits = mixed @ p["out"]
        logits += self.pairs.take(self.classes[last.ravel()[real]], 0)
        odds, total = _exp(logits)
        chances = np.log(odds[np.arange(len(real)), self.classes[wanted]] / total)
        if self.choices:
            owners, choice, side = self.choices.leading_to(wanted)
            chances -= np.bincount(owners, np.logaddexp(0, -side * self._leaning(mixed, owners, choice)), len(real))
        out = np.zeros(target.size, np.float32)
        out[real] = chances
        return out.reshape(target.shape)

    def _leaning(self, mixed: np.ndarray, owners: np.ndarray, choice: np.ndarray) -> np.ndarray:
        """Log odds of yes for each choice."""
        return np.einsum("ij,ij->i", mixed.take(owners, 0), self.p["choose"].take(choice, 0)) + self.choices.odds[choice]

    def pair_counts(self, windows: np.ndarray) -> np.ndarray:
        """How often each class (or the start) stands before each class, at the places that are scored."""
        before, after = self.classes[windows[:, HALF - 1:-1]], self.classes[windows[:, HALF:]]
        return np.bincount((before * self.n_classes + after)[after < self.n_classes], minlength=self.pairs.size)

    def start_from(self, pairs: np.ndarray) -> None:
        """Predict by smoothed pair frequencies."""
        pairs = pairs.reshape(self.pairs.shape) + 0.1
        self.pairs = np.log(pairs / pairs.sum(1, keepdims=True)).astype(np.float32)

    def follow(self, windows: np.ndarray, rate: float = 0.01) -> None:
        """Follow the gradient (Adam) once through ``windows``; of the tables, only rows in use move."""
        order = np.random.default_rng(self.steps).permutation(len(windows))
        for at in range(0, len(order), 128):
            self.steps += 1
            for name, slope in self._slopes(windows[order[at:at + 128]]).items():
                if name not in self.moments:
                    self.moments[name] = np.zeros_like(self.p[name]), np.zeros_like(self.p[name])
                    self.uses[name] = np.zeros(len(self.p[name]))
                rows, (mean, square) = self.moving.get(name, slice(None)), self.moments[name]
                mean[rows] = m = 0.9 * mean[rows] + 0.1 * slope
                square[rows] = s = 0.99 * square[rows] + 0.01 * slope * slope
                self.p[name][rows] -= np.float32(rate / (1 - 0.9 ** self.steps)) * m / (
                    np.sqrt(s / np.float32(1 - 0.99 ** self.steps)) + np.float32(1e-6))
                self.uses[name][rows] += 1

    def _slopes(self, seen: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean loss; places past a text's end do not count.

        ``embed`` and ``choose`` are given for the rows in use only, which ``moving`` then names.
        """
        p, scale, n = self.p, np.float32(WIDTH ** -0.5), len(seen)
        windowed = lambda a: a.reshape(n, -1, WIDTH)
        x = p["embed"].take(seen[:, :-1], 0)
        late = np.ascontiguousarray(x[:, HALF - 1:])
        q, k, v = (windowed(_flat(a) @ p[name]) for a, name in ((late, "query"), (x, "key"), (x, "value")))
        weight = _exp((q * scale) @ k.transpose(0, 2, 1))[0]
        weight *= np.exp(p["near"][self.back] + self.mask)
        weight /= (weight @ np.ones(WINDOW - 1, np.float32))[..., None]
        mixed, target = _flat(weight @ v), seen[:, HALF:].ravel()
        real = np.flatnonzero(target < self.start)
        share = np.float32(1 / max(1, len(real)))

        d = mixed[real] @ p["out"]
        d += self.pairs.take(self.classes[seen[:, HALF - 1:-1].ravel()[real]], 0)
        d, total = _exp(d)
        d *= (share / total)[:, None]
        d[np.arange(len(real)), self.classes[target[real]]] -= share
        g = {"out": mixed[real].T @ d}
        d_mixed = np.zeros_like(mixed)
        d_mixed[real] = d @ p["out"].T
        if self.choices:
            owners, choice, side = self.choices.leading_to(target[real])
            owners = real[owners]
            d = (-share * side / (1 + np.exp(side * self._leaning(mixed, owners, choice))))[:, None]
            self.moving["choose"], g["choose"] = _added(choice.astype(self.small), d * mixed.take(owners, 0))
            places, slopes = _added(owners, d * p["choose"].take(choice, 0))
            d_mixed[places] += slopes
        gained = np.einsum("ij,ij->i", d_mixed, mixed).reshape(n, -1, 1)  # the weighted mean of what each place gains
        d_mixed = windowed(d_mixed)
        d_score = d_mixed @ v.transpose(0, 2, 1)
        d_score -= gained
        d_score *= weight
        g["near"] = np.bincount(self.back.ravel(), d_score.sum(0).ravel(), WINDOW).astype(np.float32)
        d_q, d_k, d_v = (d_score @ k) * scale, (d_score.transpose(0, 2, 1) @ q) * scale, weight.transpose(0, 2, 1) @ d_mixed
        g["query"], g["key"], g["value"] = (_flat(a).T @ _flat(b) for a, b in ((late, d_q), (x, d_k), (x, d_v)))
        d_x = windowed(_flat(d_k) @ p["key"].T + _flat(d_v) @ p["value"].T)
        d_x[:, HALF - 1:] += windowed(_flat(d_q) @ p["query"].T)
        self.moving["embed"], g["embed"] = _added(seen[:, :-1].astype(self.small).ravel(), _flat(d_x))
        return g


def windows_of(texts: list[np.ndarray], start: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows of all texts, and the text of each; ``start`` fills the places before and after a text."""
    sizes = [-(-len(text) // HALF) for text in texts]
    laid = np.full((sum(sizes) + len(texts), HALF), start, np.int64)
    at, rows, owners = 0, [], np.repeat(np.arange(len(texts)), sizes)
    for text, size in zip(texts, sizes):
        laid[at + 1:at + 1 + size].reshape(-1)[:len(text)] = text
        rows.append(np.arange(at, at + size))
        at += size + 1
    rows = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    return np.concatenate([laid[rows], laid[rows + 1]], axis=1), owners


class Scorer:
    """The attention model with the subword counts it starts from."""

    def __init__(self, subwords: dict[int, int], size: int):
        counts = np.ones(size + 1)  # one more than seen; the last stands for the end of a text
        for subword, n in subwords.items():
            counts[size if subword < 0 else subword] += n
        self.end, self.model = size, Attention(size + 1, counts)

    def _windows(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return windows_of([np.append(text, self.end).astype(np.int64) for text in texts], self.model.start)

    def windows(self, texts: list[np.ndarray]) -> np.ndarray:
        return self._windows(texts)[0]

    def scores(self, texts: list[np.ndarray], tables: tuple | None = None) -> np.ndarray:
        """log10 probability of each text's subwords and its end."""
        windows, owners = self._windows(texts)
        tables, total = tables or self.model.tables(), np.zeros(len(texts))
        for at in range(0, len(windows), TOGETHER):
            chances = self.model.log_chances(windows[at:at + TOGETHER], tables).sum(1)
            total += np.bincount(owners[at:at + TOGETHER], chances, len(texts))
        return total / np.log(10)


def _encoded(train: DataFrame, tokenizer: str) -> DataFrame:
    """Stored: the subword ids of each text."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                texts = subwords_of(encode, [words_of_text(text) for text in batch.column("text").slice(at, 100).to_pylist()])
                ends = pa.array(np.cumsum([0, *map(len, texts)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(texts).astype(np.int32)))], ["ids"])

    return stored(train.select("text").mapInArrow(each, "ids array<int>"), "training-subwords")


def _windows(scorer: Scorer, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Windows of the encoded texts, a hundred texts at a time."""
    for batch in batches:
        ids = batch.column("ids")
        texts = np.split(ids.values.to_numpy(), ids.offsets.to_numpy())[1:-1]
        for at in range(0, len(texts), 100):
            yield scorer.windows(texts[at:at + 100])


def _learn(scorer: Scorer, texts: DataFrame) -> None:
    """Fit the attention model of ``scorer`` on all encoded ``texts``."""
    context, model = texts.sparkSession.sparkContext, scorer.model
    shared = context.broadcast(scorer)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(map(shared.value.model.pair_counts, _windows(shared.value, batches)), np.zeros(1, np.int64))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["pair", "count"])

    counts = np.zeros(model.pairs.size)
    for row in texts.mapInArrow(pairs, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("n")).collect():
        counts[row["pair"]] = row["n"]
    model.start_from(counts)

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = deepcopy(shared.value)
        for windows in _windows(scorer, batches):
            scorer.model.follow(windows)
        for name, uses in scorer.model.uses.items():
            for at in range(0, len(uses), PART):
                used = uses[at:at + PART]
                if used.any():
                    weights = (scorer.model.p[name][at:at + PART].T * used).T
                    yield pa.RecordBatch.from_pydict({"name": [name], "at": pa.array([at], pa.int32()),
                                                      "uses": [used.tobytes()], "weights": [weights.tobytes()]})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for name, at, *numbers in zip(*(column.to_pylist() for column in batch.columns)):
                uses, weights = map(np.frombuffer, numbers)
                before = sums.get((name, at), (0, 0))
                sums[name, at] = before[0] + uses, before[1] + weights
        for (name, at), (uses, weights) in sums.items():
            yield pa.RecordBatch.from_pydict({"name": [name], "at": pa.array([at], pa.int32()),
                                              "uses": [uses.tobytes()], "weights": [weights.tobytes()]})

    kinds = "name string, at int, uses binary, weights binary"
    for _ in range(PASSES):
        shared = context.broadcast(scorer)
        for row in texts.mapInArrow(moved, kinds).repartition("name", "at").mapInArrow(added, kinds).collect():
            uses, table = np.frombuffer(row["uses"]), model.p[row["name"]][row["at"]:row["at"] + PART]
            weights = np.frombuffer(row["weights"]).reshape(table.shape)
            table[uses > 0] = (weights[uses > 0].T / uses[uses > 0]).T


def scored(docs: DataFrame, tokenizer: str, held_out: str = "held_out") -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text`` and the boolean ``held_out``, whose rows are not learned from).

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are words and one end
    per text; null texts count as empty.  ``base_score`` is the add-one unigram score of the words, ``score`` the
    attention model's, both log10.  Without training texts every word is unknown and ``train_tokens`` is 0.
    """
    from tokenizers import Tokenizer

    rows = docs.select("doc_id", "text", F.col(held_out).alias("held_out"))
    train = rows.where(~F.col("held_out"))
    counts = _counts(train, tokenizer)
    words = counts.where(F.col("word").isNotNull()).select("word", F.col("count").alias("c"))
    n, v, texts = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*"),
                            F.coalesce(F.max(F.when(F.col("word") == "", F.col("c"))), F.lit(0))).first()
    often = {row["word"]: row["c"] for row in words.where(F.col("c") * FREQUENT > n).collect()}
    subwords = {row["subword"]: row["count"] for row in counts.where(F.col("subword").isNotNull()).collect()}

    scorer = Scorer(subwords | {-1: texts}, Tokenizer.from_file(tokenizer).get_vocab_size())
    _learn(scorer, _encoded(train, tokenizer))
    shared = docs.sparkSession.sparkContext.broadcast((often, scorer))
    floor = float(np.log10(n + v + 1))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, (often, scorer) = encoder(tokenizer), shared.value
        tables = scorer.model.tables()
        gains = {word: np.log10(c + 1) for word, c in often.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                texts = [words_of_text(text) for text in part.column("text").to_pylist()]
                scores = scorer.scores(subwords_of(encode, texts), tables)
                tallies = [Counter([*some, ""]) for some in texts]
                sizes = [len(some) + 1 for some in texts]
                base = [sum(k * gains[word] for word, k in tally.items() if word in gains) - size * floor
                        for tally, size in zip(tallies, sizes)]
                rare = [{word: k for word, k in tally.items() if word not in gains} for tally in tallies]
                known = [size - sum(some.values()) for size, some in zip(sizes, rare)]
                pairs = pa.StructArray.from_arrays(
                    [pa.array([*chain.from_iterable(rare)], pa.string()),
                     pa.array([*chain.from_iterable(some.values() for some in rare)], pa.int64())], ["word", "k"])
                ends = pa.array(np.cumsum([0, *map(len, rare)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(sizes, pa.int64()),
                     pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(scores, pa.float64()),
                     pa.ListArray.from_arrays(ends, pairs)],
                    ["doc_id", "held_out", "n_tokens", "known", "base", "score", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    first = stored(rows.mapInArrow(each, f"doc_id {kind}, held_out boolean, n_tokens long, known long, base double, "
                                         "score double, rare array<struct<word:string,k:bigint>>")
                   .withColumn("row_no", F.monotonically_increasing_id()), "text-scores")
    seldom = words.where(F.col("c") * FREQUENT <= n)
    rest = (first.select("row_no", F.explode("rare").alias("r")).select("row_no", "r.*").join(seldom, "word")
            .groupBy("row_no").agg(F.sum("k").alias("more_known"), F.sum(F.col("k") * F.log10(F.col("c") + 1)).alias("more")))
    return first.join(rest, "row_no", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")
