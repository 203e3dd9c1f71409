"""Language of each word, and so of each text, by a linear-chain conditional random field.

A word's features are its beginning, its end, its character trigrams and itself; hashed weights score each
language for it.  Learned transition scores say how readily one language follows another, and forward-backward
combines both into a probability per word and language, also in texts that switch between languages.  A
text's language is the one with the highest mean probability over its words.

The model is fitted in numpy on ``SAMPLE`` excerpts of labelled texts at most (a documented bound), joined to
code-switched sequences.  All texts are then labelled whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetreport.operators.joins import small_lookup

SAMPLE = 800
EXCERPT = 2000  # characters
FEATURES = 1 << 15
LANE = 64
WORDS_KEPT = 400_000

_words = regex.compile(r"\p{L}+").findall


def features(word: str) -> list[int]:
    """Hashed features of a lower-case word."""
    edged = f"<{word}>".encode()
    parts = [b"=" + edged, b"^" + edged[:3], b"^" + edged[:4], b"$" + edged[-3:], b"$" + edged[-4:],
             *(edged[i:i + 3] for i in range(len(edged) - 2))]
    return [zlib.crc32(part) % FEATURES for part in parts]


def marginals(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of each language for each word of many texts, laid end to end.

    ``scores`` has a row per word, ``moves[i, j]`` scores language j after i, and ``first`` marks the first word of
    each text, which ignores what stands before.  The chain is cut into lanes; their transfer matrices
    are multiplied side by side, then a scan over the lanes gives each its entry vector.
    """
    n, k = scores.shape
    lanes = -(-n // LANE)
    pad = lanes * LANE - n
    emit = np.exp(scores - scores.max(1, keepdims=True))
    emit = np.pad(emit, ((0, pad), (0, 0)), constant_values=1).reshape(lanes, LANE, k)
    first = np.pad(first, (0, pad), constant_values=True).reshape(lanes, LANE)
    step = np.where(first[..., None, None], 1.0, np.exp(moves - moves.max())) * emit[:, :, None, :]
    whole = lambda x: x / x.sum(-1, keepdims=True)

    through = np.broadcast_to(np.eye(k), (lanes, k, k))
    for i in range(LANE):
        through = through @ step[:, i]
        through = through / through.sum((1, 2), keepdims=True)
    enter, leave = np.empty((lanes, k)), np.empty((lanes, k))
    at = np.full(k, 1 / k)
    for lane in range(lanes):
        enter[lane] = at
        at = at @ through[lane]
        at = at / at.sum()
    at = np.full(k, 1 / k)
    for lane in range(lanes - 1, -1, -1):
        leave[lane] = at
        at = through[lane] @ at
        at = at / at.sum()

    forward, backward = np.empty((lanes, LANE, k)), np.empty((lanes, LANE, k))
    for i in range(LANE):
        enter = whole((enter[:, None] @ step[:, i])[:, 0])
        forward[:, i] = enter
    for i in range(LANE - 1, -1, -1):
        backward[:, i] = leave
        leave = whole((step[:, i] @ leave[:, :, None])[..., 0])
    return whole(forward * backward).reshape(-1, k)[:n]


class Model:
    """Weights per feature and language, and transition scores."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((FEATURES, len(languages)), np.float32)
        self.moves = np.zeros((len(languages),) * 2)

    def fit(self, texts: list[str], labels: list[str], turns: int = 3, rate: float = 0.5) -> "Model":
        """Maximise the likelihood of code-switched sequences: runs of words from texts in random languages."""
        rng = np.random.default_rng(0)
        number = {language: i for i, language in enumerate(self.languages)}
        runs = []
        for text, label in zip(texts, labels):
            words, start = _words(text.lower()), 0
            while start < len(words):
                size = int(rng.integers(5, 60))
                runs.append(([features(word) for word in words[start:start + size]], number[label]))
                start += size
        share = np.bincount([label for _, label in runs], minlength=len(self.languages)) / max(1, len(runs))
        for turn in range(turns):
            rng.shuffle(runs)
            for at in range(0, len(runs), 100):
                some = runs[at:at + 100]
                truth = np.concatenate([np.full(len(run), label) for run, label in some])
                lists = [word for run, _ in some for word in run]
                owner = np.repeat(np.arange(len(lists)), [len(word) for word in lists])
                ids = np.concatenate(lists)
                scores = np.zeros((len(lists), len(self.languages)))
                np.add.at(scores, owner, self.weights[ids])
                first = np.zeros(len(lists), bool)
                first[0] = True
                wrong = marginals(scores, self.moves, first)
                expected = wrong[:-1].T @ wrong[1:]
                wrong[np.arange(len(truth)), truth] -= 1
                # each language counts alike, however common it is
                wrong /= (share[truth] * len(self.languages))[:, None]
                np.add.at(self.weights, ids, (-rate / 20 * wrong[owner]).astype(np.float32))
                seen = np.zeros_like(self.moves)
                np.add.at(seen, (truth[:-1], truth[1:]), 1)
                self.moves += rate * (seen - expected) / len(truth)
        return self

    def predictor(self):
        """A function from texts to ``(language, score)``; ``(\"und\", 0.0)`` for a text without letters."""
        known: dict[str, int] = {}
        table = np.zeros((1024, len(self.languages)), np.float32)

        def predict(texts: list[str | None]) -> list[tuple[str, float]]:
            nonlocal table
            if len(known) > WORDS_KEPT:
                known.clear()
            words = [_words((text or "").lower()) if self.languages else [] for text in texts]
            new = list({word for some in words for word in some}.difference(known))
            if len(known) + len(new) > len(table):
                table = np.pad(table, ((0, len(new) + len(table) // 2), (0, 0)))
            for word in new:
                known[word] = i = len(known)
                table[i] = self.weights[features(word)].sum(0)
            sizes = np.array([len(some) for some in words])
            out = [("und", 0.0)] * len(texts)
            if sizes.sum():
                rows = np.fromiter((known[word] for some in words for word in some), np.int64, int(sizes.sum()))
                full = np.flatnonzero(sizes)
                starts = (np.cumsum(sizes) - sizes)[full]
                first = np.zeros(len(rows), bool)
                first[starts] = True
                chances = np.add.reduceat(marginals(table[rows], self.moves, first), starts) / sizes[full, None]
                for i, chance in zip(full, chances):
                    out[i] = self.languages[int(chance.argmax())], float(min(1.0, chance.max()))
            return out

        return predict


def fitted(labelled: DataFrame) -> Model:
    """A model of ``labelled`` (``doc_id, text, lang``): all its languages, and a bounded sample of excerpts."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = usable.groupBy("lang").count()
    languages = sorted(row["lang"] for row in counts.collect())
    if not languages:
        return Model([])
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30)) < SAMPLE / len(languages) / F.col("count")
    start = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - EXCERPT, F.lit(1))).cast("int")
    rows = (usable.join(small_lookup(counts), "lang").where(chosen)
            .select("doc_id", "lang", F.substring(F.col("text"), start, F.lit(EXCERPT)).alias("text")).collect())
    rows.sort(key=lambda row: (str(row["doc_id"]), row["text"]))
    return Model(languages).fit([row["text"] for row in rows], [row["lang"] for row in rows])


def identified(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (``doc_id, text``) as ``doc_id, lang_pred, score``, one row each; only the text is looked at."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = model.predictor()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                languages, scores = zip(*predict(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, lang_pred string, score double")
