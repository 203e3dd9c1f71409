"""Token ids of many texts with the installed tokenizer libraries."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

Encode = Callable[[list[str]], list[np.ndarray]]

# How byte-level vocabularies cut a text into words before merging bytes.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable letter: its own where it has one, else from U+0100 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Tokens by their bytes, and special strings, of a byte-level ``.json`` file; None for one of another kind.

    Ids must rise in the order of merging, so that they can serve as merge ranks.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
        return None
    letters = byte_of_letter()
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    vocabulary = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                  if token not in special}
    merged = [vocabulary[bytes(letters[c] for part in (m.split(" ") if isinstance(m, str) else m) for c in part)]
              for m in spec["model"]["merges"]]
    return (vocabulary, special) if merged == sorted(merged) else None


@lru_cache(maxsize=2)
def encoder(path: str) -> Encode:
    """A function from texts to arrays of token ids, without begin, end or other added tokens.

    ``path`` is a tokenizers ``.json`` or a sentencepiece ``.model`` file.  Special strings inside a text are
    handled as the library does by default.  Byte-level ``.json`` files are run by tiktoken, which gives the same
    ids several times faster.  It gives up on very long runs of blanks; such texts go to the tokenizers library.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [np.array(ids, np.uint32) for ids in model.encode(texts, num_threads=1)]
    if found := byte_vocabulary(path):
        import tiktoken

        fast = tiktoken.Encoding("byte-level", pat_str=WORD, mergeable_ranks=found[0], special_tokens=found[1])

        def ids_of(text: str) -> np.ndarray:
            try:
                return fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                return _library(path)([text])[0]

        return lambda texts: [ids_of(text) for text in texts]
    return _library(path)


@lru_cache(maxsize=2)
def _library(path: str) -> Encode:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    return lambda texts: [np.array(e.ids, np.uint32) for e in model.encode_batch_fast(texts, add_special_tokens=False)]
