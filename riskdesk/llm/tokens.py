"""Token ids of texts by a byte-level BPE file."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Different pieces of text whose token ids a task remembers.
_REMEMBERED = 1_000_000
_OPEN_SPACE = re.compile(r" (?:\s|\Z)")
#: A space between words: no space before it and no white space after it.
_BETWEEN_WORDS = re.compile(r"(?<=[^ ]) (?=\S)")
_ODD_SPACE = re.compile(r"\A | (?:\s|\Z)")
#: How byte-level BPE cuts a text before it joins bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TokenIds(dict):
    """Token ids, as little-endian 32-bit bytes, of each run of text met so far."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True

    def __missing__(self, text: str) -> bytes:
        ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(text) < 64:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text.

        Byte-level BPE never joins a space to a word before it. So the ids of a text are
        those of its parts, cut before each space, most of which were met before. Only
        white space can be joined across a cut: a text with a space before white space,
        or at its end, is encoded whole.
        """
        if _OPEN_SPACE.search(text):
            return self[text]
        parts = text.split(" ")
        first = self[parts[0]] if parts[0] else b""
        return first + b"".join(map(self.__getitem__, [" " + x for x in parts[1:]]))

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)


@lru_cache(maxsize=1)
def loaded_tokenizer(tokenizer_file: str) -> TokenIds:
    """The tokenizer of this process, so that later tasks profit from what earlier ones met."""
    return TokenIds(tokenizer_file)


def split_words(text: str) -> list[str]:
    """The parts of a text between spaces that byte-level BPE never joins to what is before them."""
    return _BETWEEN_WORDS.split(text) if _ODD_SPACE.search(text) else text.split(" ")


def token_bytes(tokens: list[str]) -> list[bytes]:
    """The bytes that byte-level tokens stand for; none for tokens in other characters."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    byte_of = {chr(x): x for x in shown}
    byte_of |= {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    return [bytes([byte_of[c] for c in t]) if all(c in byte_of for c in t) else b"" for t in tokens]


class PlainEncoder:
    """Token ids of whole texts, the same as those of ``tokenizers`` but found faster.

    Texts that hold one of the file's special tokens are left to ``tokenizers``.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab = {t: i for t, i in model["vocab"].items() if t not in self.special}
        joined = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if joined != sorted(joined):
            raise ValueError(f"{tokenizer_file} numbers its tokens in another order than it joins them")
        ranks = dict(zip(token_bytes(list(vocab)), vocab.values()))
        self.bpe = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit bytes."""
        if any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.bpe.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def loaded_encoder(tokenizer_file: str) -> PlainEncoder:
    return PlainEncoder(tokenizer_file)
