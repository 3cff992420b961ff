"""Token ids of whole texts by a byte-level BPE vocabulary of the ``tokenizers`` library."""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE splits a text before it merges bytes; `regex` syntax.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for.

    Visible Latin-1 characters stand for themselves, the other bytes in order
    for the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def merge_ranks(model: dict) -> dict[bytes, int] | None:
    """Byte strings by merge order, or None if the ids of a BPE vocabulary don't follow its merges."""
    vocab, byte = model["vocab"], byte_of_char()
    pairs = ("".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"])
    order = [vocab[p] for p in pairs]
    if order != list(range(256, 256 + len(order))):
        return None
    return {bytes(byte[c] for c in t): i for t, i in vocab.items() if i < 256 + len(order)}


class TokenBytes:
    """Token ids of texts as little-endian 32-bit numbers.

    When the ids of the vocabulary follow its merges, ``tiktoken`` applies the
    same merges several times as fast. Texts that hold one of the tokenizer's
    special strings always go through the tokenizer itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.byte = byte_of_char()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as file:
            ranks = merge_ranks(json.load(file)["model"])
        self.merger = ranks and tiktoken.Encoding(
            "merges", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def bytes_of(self, token: int) -> bytes:
        """The bytes that a token stands for; a special one stands for its name."""
        entry = self.tokenizer.id_to_token(token)
        return entry.encode() if entry in self.special else bytes(map(self.byte.__getitem__, entry))

    def encode(self, text: str) -> bytes:
        if self.merger and not any(s in text for s in self.special):
            ids = self.merger.encode_ordinary(text)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()
