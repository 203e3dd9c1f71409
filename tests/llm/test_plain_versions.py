"""Secret spans, quality counts and fingerprints against plain Python versions, over random texts made for the test."""

import hashlib
import random
import re

import pytest
import xxhash

from fleetreport.llm import quality, secrets, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up pieces, some shaped like credentials; none is real.
PIECES = ["password", "Secret", "api_key", "apikey", "TOKEN", "=", ": ", '"', "'", " ", "  ", "\n", "\t", "\r\n", "hunter2hunter2", "short",
          "AKIA", "AKIAMADEUPMADEUP0", "AKIAab", "0123456789abcdef" * 2, "deadbeef", "é", "𝄞", "ſ", "K", " ", "#", "<b>", "||", "$",
          "one two three four ", "the same line\n", "The Same Line\n", "words", "a+a+a+", "/", "user=", "https://example.org/"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    made = ["".join(rng.choices(PIECES, k=rng.choice([1, 3, 10, 60, 300]))) for _ in range(400)]
    odd = [None, "", " \n\t", "\n\n", "x", "one two three", "a b c a b c", "a a a a", "same\nsame\n same\n\n\n", "word " * 20_000]
    return dict(enumerate([*odd, *made, *made[:20]]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, None, "s", "more") for i, text in texts.items()],
                                 "doc_id long, text string, lang string, source string, spans string").repartition(4)


def plain_spans(text):
    rules = [("assign", r"(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A, 2, 8),
             ("access", "AKIA[A-Z0-9]+", 0, 0, 16), ("hex", "[0-9a-f]+", 0, 0, 32)]
    found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, pattern, flags, group, least) in enumerate(rules)
             for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return [span for _, _, span in sorted(found)]


def test_certain_secrets(docs, texts):
    rows = secrets.secret_report(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = plain_spans(texts[row["doc_id"]] or "")
        counts = [sum(span.startswith(kind) for span in want) for kind in ("assign", "access", "hex")]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == counts, texts[row["doc_id"]]
        assert row["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(row["spans"].split(",")) | {""}


def test_quality_counts(spark, docs, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = quality.quality_verdicts(docs, labels).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = {}
        for window in windows:
            seen[window] = seen.get(window, 0) + 1
        repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert row["base_failed"] == failed and row["kept"] == (not failed)  # without labels no cutoff is learned


def test_fingerprints_and_groups(docs, texts):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text or "") for i, text in texts.items()}
    group = {i: i for i in texts}  # each text takes the least id among those within reach until nothing changes
    changed = True
    near = {i: [j for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4] for i in texts}
    while changed:
        least = {i: min(group[j] for j in near[i]) for i in texts}
        changed, group = least != group, least
    found = {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
