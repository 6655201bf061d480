"""Token ids of texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import tiktoken

#: How the vocabulary was trained to cut a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character: itself, or one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def text_encoder(tokenizer_file: str) -> Callable[[], Callable[[str], np.ndarray]]:
    """A function that makes, in each task, an encoder from text to an array of token ids.

    ``tokenizer_file`` is a ``tokenizers`` JSON file with byte-level BPE. The
    ids are those of that library, strings of special tokens included; the
    encoder behind it is several times faster.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = json.load(f)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    letters = _byte_of_character()
    ranks = {bytes(letters[c] for c in word): i for word, i in content["model"]["vocab"].items() if word not in special}

    def make() -> Callable[[str], np.ndarray]:
        encoding = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        return lambda text: encoding.encode_to_numpy(text, allowed_special="all")

    return make
