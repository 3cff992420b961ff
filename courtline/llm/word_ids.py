"""Token ids of whole texts by a BPE vocabulary that marks the ends of words."""

from __future__ import annotations

import json
import re
from array import array
from unicodedata import is_normalized

import regex
import tiktoken
from tokenizers import Tokenizer

from courtline.llm.token_ids import byte_of_char

END_OF_WORD = "</w>"
LETTERS = r"[\p{L}]+|"
SPACES = " \n\t\r\v\f\xa0"
# Special names, characters whose lower case depends on their place, and those that libraries may class differently.
ODD_CHARACTERS = re.compile("<\\||Σ|[^\\t-\\r\\x20-\\x7e\\xa0-\\u02ff\\u0370-\\u052f]")


def word_merger(path: str) -> tuple[regex.Pattern, tiktoken.Encoding] | None:
    """What splits words besides white space, and an encoder of their parts; None for other kinds of vocabularies.

    In such a vocabulary the last byte of a part carries a mark. The encoder takes
    a zero byte after the part for it. Joining a byte with its mark ranks before all
    merges, so ``tiktoken`` starts from the same symbols.
    """
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    model, byte = settings["model"], byte_of_char()
    if model.get("end_of_word_suffix") != END_OF_WORD:
        return None
    split = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    joined = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if LETTERS not in split or joined != list(range(512, 512 + len(joined))):
        return None
    ranks = {
        bytes(byte[c] for c in t.removesuffix(END_OF_WORD)) + b"\0" * t.endswith(END_OF_WORD): i
        for t, i in model["vocab"].items()
        if i < 512 + len(joined)
    }
    encoder = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    return regex.compile("(" + split.replace(LETTERS, "") + ")"), encoder


class WordIds:
    """Token ids of texts as little-endian 32-bit numbers.

    Texts in Latin, Greek or Cyrillic letters are lower-cased and split here, and
    ``tiktoken`` applies the merges several times as fast as the tokenizer itself,
    which takes all other texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merger = word_merger(path)

    def encode(self, text: str) -> bytes:
        if not self.merger or ODD_CHARACTERS.search(text) or not is_normalized("NFC", text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            split, encoder = self.merger
            text = "\0".join(split.split(text.lower()))
            for space in SPACES:
                text = text.replace(space, "\0")
            ids = encoder.encode_ordinary(text + "\0")
        return array("I", ids).tobytes()
