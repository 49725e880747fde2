"""Token ids of whole texts from tokenizers that split at white space and drop it.

The ids of such a text are those of its chunks between spaces and line feeds. Every different chunk is encoded
once and remembered, a word with marks behind it takes the ids of both, and the ids of a batch are gathered
with NumPy.
"""

from __future__ import annotations

import string
from functools import lru_cache
from itertools import chain

import numpy as np

#: Chunks that a process remembers before it starts anew.
MAX_CHUNKS = 1_000_000
#: Marks that the tokenizer splits from the letters before them. An apostrophe may belong to a contraction.
MARKS = string.punctuation.replace("'", "")


class _Places(dict):
    """Gives every new chunk the next place and lists it in ``new``."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        at = self[chunk] = len(self)
        self.new.append(chunk)
        return at


def gather_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class WordEncoder:
    """Encodes lists of texts; ids equal those of the tokenizers library without special tokens."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self._ignores_case = self._encode_each(["HeLLo"])[0].tolist() == self._encode_each(["hello"])[0].tolist()
        self._forget()

    def _forget(self) -> None:
        self._places = _Places()
        self._ids, self._used = np.zeros(1 << 16, np.uint32), 0
        self._starts, self._sizes = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def _store(self, places: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Remember the ids of the chunks at ``places``, which stand one after the other in ``ids``."""
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used:self._used + len(ids)] = ids
        self._starts[places] = self._used + np.cumsum(sizes) - sizes
        self._sizes[places] = sizes
        self._used += len(ids)

    def _encode_each(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        sizes = np.array([len(f) for f in found], np.int64)
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words in one call: tokens that end a word show where each one's ids end."""
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        # A tokenizer without such tokens, or one that splits words, gets each word by itself.
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._encode_each(words)

    def _learn(self) -> None:
        words, others, capitalised, marked = [], [], [], []
        for chunk in self._places.new:  # grows while the parts of chunks are looked up
            if chunk.isalpha():
                lower = chunk.lower() if self._ignores_case and chunk.isascii() else chunk
                if lower == chunk:
                    words.append(chunk)
                else:
                    capitalised.append((self._places[chunk], self._places[lower]))
            elif (word := chunk.rstrip(MARKS)) != chunk and word.isalpha():
                marked.append((self._places[chunk], self._places[word], self._places[chunk[len(word):]]))
            else:
                others.append(chunk)
        while len(self._places) > len(self._starts):
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
            self._sizes = np.concatenate([self._sizes, np.zeros_like(self._sizes)])
        for chunks, encode in ((words, self._encode_words), (others, self._encode_each)):
            for at in range(0, len(chunks), 2000):
                part = chunks[at:at + 2000]
                self._store(np.fromiter(map(self._places.__getitem__, part), np.int64, len(part)), *encode(part))
        # A capitalised word with marks needs the ids of the capitalised word first.
        for parts in (np.array(capitalised), np.array(marked)):
            if len(parts):
                runs = self._sizes[parts[:, 1:]]
                self._store(parts[:, 0], gather_runs(self._ids, self._starts[parts[:, 1:]].ravel(), runs.ravel()), runs.sum(1))
        self._places.new = []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each text has."""
        if len(self._places) > MAX_CHUNKS:
            self._forget()
        chunks = [t.replace("\n", " ").split(" ") for t in texts]
        counts = np.fromiter(map(len, chunks), np.int64, len(chunks))
        at = np.fromiter(map(self._places.__getitem__, chain.from_iterable(chunks)), np.int64, int(counts.sum()))
        if self._places.new:
            self._learn()
        sizes = self._sizes[at]
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
        return gather_runs(self._ids, self._starts[at], sizes), np.diff(ends)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each Python process, which serves many tasks."""
    return WordEncoder(tokenizer_file)
