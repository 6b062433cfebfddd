"""Byte-level BPE encoding from a vocabulary file.

The file is the JSON that the ``tokenizers`` library reads. Its vocabulary is handed to
``tiktoken``, which gives the same ids in a quarter of the time.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# Where the byte-level pre-tokeniser separates a text.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The pattern above recurses once per blank, so very long gaps go to the slower library.
_LONG_GAP = re.compile(r"\s{20000}")


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all other bytes for the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Ids of texts under one vocabulary; ``token_bytes`` lists the bytes of each id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"] if t["special"]}
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in content["model"]["vocab"].items()
                 if token not in self.special}
        self.token_bytes = [b""] * (max([*ranks.values(), *self.special.values()]) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.token_bytes[i] = token
        self._fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=self.special)
        self._plain, self._marked = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self._plain.encode_special_tokens = True

    def encode(self, text: str, special: bool = False) -> list[int]:
        """Ids of a whole text. ``special`` gives the strings of special tokens their own ids;
        otherwise they are ordinary text."""
        if _LONG_GAP.search(text):
            return (self._marked if special else self._plain).encode(text, add_special_tokens=False).ids
        if special and any(mark in text for mark in self.special):
            return self._fast.encode(text, allowed_special="all")
        return self._fast.encode_ordinary(text)


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of a vocabulary, loaded once per worker."""
    return ByteBpe(path)
