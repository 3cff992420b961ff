"""Token counts of whole texts by a BPE model of ``sentencepiece``, through a cache of words.

Such a model never builds a token across the start of a word, so a text has as
many tokens as its words together, and a word needs the model only once. Texts
where spaces meet white space depend on more context; the model takes those as a
whole.
"""

from __future__ import annotations

from collections.abc import Iterable

from sentencepiece import SentencePieceProcessor

# Words kept per task, and the longest that is kept: about 60 MB at most.
CACHED_WORDS = 300_000
LONGEST_CACHED = 64


class PieceCounts:
    """Numbers of tokens of texts.

    ``frequent`` holds known numbers of frequent words and is never dropped.
    """

    def __init__(self, path: str, frequent: dict[str, int] | None = None):
        self.model = SentencePieceProcessor(model_file=path)
        self.frequent = frequent or {}
        self.cache = dict(self.frequent)

    def count_words(self, words: Iterable[str]) -> list[int]:
        """Tokens of each word after a space, or after its line feed if it begins with one."""
        words = list(words)
        found = self.model.encode(words, num_threads=1)
        # Without a space in front of the line feed, the model's own leading space does not count.
        return [len(ids) - (w[:1] == "\n") for w, ids in zip(words, found)]

    def _words(self, text: str) -> list[str] | None:
        if "  " in text or " \n" in text or "▁" in text or text[:1] in (" ", "\n") or text[-1:] == " ":
            return None
        return text.replace("\n", " \n").split(" ") if text else []

    def count(self, texts: list[str]) -> list[int]:
        if len(self.cache) > CACHED_WORDS + len(self.frequent):
            self.cache = dict(self.frequent)
        cache, split = self.cache, [self._words(t) for t in texts]
        unseen = list({w for words in split if words for w in words if w not in cache})
        cache.update(zip(unseen, self.count_words(unseen)))
        out = [
            len(self.model.encode(text, num_threads=1)) if words is None else sum(map(cache.__getitem__, words))
            for text, words in zip(texts, split)
        ]
        for w in unseen:
            if len(w) > LONGEST_CACHED:
                del cache[w]
        return out
