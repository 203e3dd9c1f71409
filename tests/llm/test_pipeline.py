"""The whole corpus pipeline over a few documents made for the test."""

import random

import corpus_pipeline
from fleetreport.llm.queries import VOCABULARY
from fleetreport.llm.tokens import tokenizer_path


def test_from_documents_to_sequences(spark, scratch):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(4000)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    clean, twin, long, question = prose(200), prose(300), prose(9000), prose(40)
    secret = "password = made-up-for-this-test"  # not a real credential
    texts = {1: clean, 2: twin, 3: twin, 4: None, 5: "", 6: "too short", 7: "again and again " * 50, 8: f"{prose(80)} {question} {prose(80)}",
             9: f"{prose(100)} {secret} {prose(100)}", 10: long, 11: twin}
    rows = [(i, text, None if i == 1 else "en", "web", len(text or ""), i) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (7, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    pieces = {}
    for row in corpus_pipeline.run(spark, scratch).collect():
        pieces.setdefault(row["doc_id"], []).append((row["start"], row["length"], row["doc_tokens"]))
    kept_twin = {2, 3, 11} & set(pieces)
    assert len(kept_twin) == 1 and set(pieces) == {1, 9, 10} | kept_twin
    tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARY))
    for doc, parts in pieces.items():
        text = texts[doc].replace(secret, "<secret>")
        tokens = len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
        end = 0
        for start, length, doc_tokens in sorted(parts):
            assert start == end and doc_tokens == tokens
            end += length
        assert end == tokens
