"""Byte-pair token ids of many texts, with the ids of frequent words kept."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
# Ends each document in a token file. The id is beyond the vocabulary, so no text contains it.
END_OF_DOCUMENT = 65535
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_KEPT_WORDS = 400_000
# White space around a single space, or before one that ends the text, belongs together.
_SPACE_RUN = re.compile(r" (?=\s|\Z)(?<=\s )")


def default_vocabulary() -> str:
    """The tokenizer file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder(dict):
    """Little-endian 32-bit token ids of texts; itself the store of words met before.

    Outside longer runs of white space no token spans a space after another character, so
    texts are cut there and each part is encoded once. Other texts are encoded whole.

    Parts without special tokens have the same ids in the rank file beside the tokenizer's, and
    are encoded from there in a third of the time."""

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        with open(f"{os.path.splitext(vocabulary)[0]}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._ranks = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        if any(token in part for token in self._special):
            ids = self._encode(" " + part)
        else:
            ids = np.array(self._ranks.encode_ordinary(" " + part), "<u4").tobytes()
        self[part] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each."""
        if _SPACE_RUN.search(text):
            return self._encode(text)
        if len(self) > _KEPT_WORDS:
            self.clear()
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, rest))


@cache
def encoder(vocabulary: str) -> Encoder:
    """One encoder per process and vocabulary."""
    return Encoder(vocabulary)
