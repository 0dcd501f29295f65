"""Token ids of whole texts, with a cache of the words already encoded."""

from __future__ import annotations

import functools
import os
import re
from contextlib import contextmanager

import numpy as np

from orderlens.llm.texts import give_back, slices

_SPACE = " \t\n\x0b\x0c\r"
# A run of white space and the word after it. The tokenizer's own split never
# joins characters across such a border, so the pieces can be encoded apart.
_PIECE = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
# White space that _PIECE doesn't split at; texts that hold any are encoded in one go.
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer file.

    Special tokens' strings count as ordinary text. Most words of a corpus
    recur, so the first ``most`` distinct words (about 280 bytes each) are kept
    with their ids, and later ones for as long as the texts at hand need them.
    """

    def __init__(self, path: str, most: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.n_ids = max(vocabulary.values()) + 1
        self.n_bytes = np.zeros(self.n_ids, np.int64)
        for token, i in vocabulary.items():
            self.n_bytes[i] = len(token)  # byte-level tokens spell each byte as one character
        self.most, self.known = most, {}

    def _direct(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4") for x in found]

    def _learn(self, pieces: set[str]) -> set[str]:
        """Add the ids of new pieces to ``known`` and return those pieces."""
        new = pieces.difference(self.known)
        # The tokenizer splits letters from the full stops and commas after
        # them, so a word that ends a clause needs no encoding of its own.
        ended = {p: base for p in new if p[-1] in ".," and (base := p.rstrip(".,"))[1:].isalpha()
                 and base[0] == " "}
        new.difference_update(ended)
        new.update({x for p, base in ended.items() for x in (base, p[len(base):])}.difference(self.known))
        rest = [p for p in new if p[0] not in _SPACE or p[-1] in _SPACE]
        words = list(new.difference(rest))
        # Encoding a few hundred words as one text costs much less than one by one.
        groups = [words[i:i + 256] for i in range(0, len(words), 256)]
        for group, ids in zip(groups, self._direct(["".join(g) for g in groups])):
            ends = np.cumsum(self.n_bytes[ids])
            sizes = [len(p) if p.isascii() else len(p.encode()) for p in group]
            cuts = ((np.searchsorted(ends, np.cumsum(sizes)) + 1) * 4).tolist()
            self.known.update(zip(group, map(ids.tobytes().__getitem__, map(slice, [0, *cuts], cuts))))
        for piece, ids in zip(rest, self._direct(rest)):
            self.known[piece] = ids.tobytes()
        for piece, base in ended.items():
            self.known[piece] = self.known[base] + self.known[piece[len(base):]]
        return new | ended.keys()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        for start, end in slices([len(t) for t in texts], 2_000_000):
            part = texts[start:end]
            pieces = [None if _OTHER_SPACE.search(t) else _PIECE.findall(t) for t in part]
            new = self._learn(set().union(*(p for p in pieces if p)))
            known = self.known.__getitem__
            out += [self._direct([t])[0].tobytes() if p is None else b"".join(map(known, p))
                    for t, p in zip(part, pieces)]
            if len(self.known) > self.most:  # the words met first, hence the common ones, stay
                for piece in new:
                    del self.known[piece]
        return out


@functools.lru_cache(maxsize=1)
def _loaded(path: str) -> TextEncoder:
    return TextEncoder(path)


@contextmanager
def encoder(path: str):
    """The worker process's encoder for a tokenizer file; its words are forgotten at the end.

    A Python worker outlives its tasks, and the next one may need the memory.
    """
    codec = _loaded(path)
    try:
        yield codec
    finally:
        codec.known.clear()
        give_back()
