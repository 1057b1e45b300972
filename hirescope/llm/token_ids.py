"""Token ids of whole texts by a word-level vocabulary file of the `tokenizers` library.

The vocabulary drops white space and splits a text there, so the ids of a text are those of its
words in a row. A task asks the library once for each distinct word and finds the others in a hash
table. Words are told apart by 64-bit hashes. Null texts count as empty and have no ids.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from hirescope.llm.bpe import byte_symbols
from hirescope.llm.words import Texts, split_words

SLOT_BITS = 21  # the table is cleared when words fill half of it; one very long text may enlarge it

# How the vocabulary splits lower-case words of ASCII and Western European letters. Other words
# need its Unicode rules, and <| may start a special token such as <|endoftext|>.
_PIECES = re.compile(r"[a-zß-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^a-zß-öø-ÿ0-9]+")
_OTHER_CHARACTER = re.compile(r"[^!-~À-ÖØ-öø-ÿ]")


class WordIds:
    """Encodes texts; the slot of a word holds its hash and where its ids start and how many there are."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        symbols = byte_symbols()
        self.symbols = {i: "".join(symbols[b] for b in chr(i).encode()) for i in range(256)}
        self._clear(SLOT_BITS)

    def _clear(self, bits: int) -> None:
        self.bits, self.words, self.used, self.ids = bits, 0, 0, np.zeros(1 << 20, np.int32)
        self.hashes = np.zeros(1 << bits, np.uint64)  # 0: a free slot
        self.starts, self.sizes = np.zeros(1 << bits, np.int64), np.zeros(1 << bits, np.int64)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, bounds): text i has ids[bounds[i] : bounds[i + 1]]."""
        words = split_words(texts)
        hashes = np.maximum(words.hashes, np.uint64(1))
        if 2 * (self.words + len(hashes)) > len(self.hashes):
            self._clear(max(SLOT_BITS, (2 * len(hashes)).bit_length()))
        at = self._slots(hashes)
        new = np.flatnonzero(self.hashes[at] == 0)
        if len(new):
            new = new[np.unique(hashes[new], return_index=True)[1]]
            spans = zip(words.starts[new].tolist(), words.ends[new].tolist(), strict=True)
            self._learn(hashes[new], [texts.data[a:b].tobytes().decode() for a, b in spans])
            at = self._slots(hashes)
        sizes = self.sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(ends[-1]) + np.repeat(self.starts[at] - ends[:-1], sizes)
        return self.ids[places], ends[words.bounds]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash, or the free one that it would take."""
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        todo = np.arange(len(hashes))
        while len(todo):
            held = self.hashes[at[todo]]
            todo = todo[(held != hashes[todo]) & (held != 0)]
            at[todo] = (at[todo] + 1) % len(self.hashes)
        return at

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Enter distinct new words. Where two want the same free slot, one of them looks again."""
        coded = [self._word(word) for word in words]
        sizes = np.array([len(ids) for ids in coded])
        new = np.array([i for ids in coded for i in ids], np.int32)
        while self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(new)] = new
        todo = hashes
        while len(todo):
            at = self._slots(todo)
            self.hashes[at] = todo
            todo = todo[self.hashes[at] != todo]
        at = self._slots(hashes)
        self.starts[at], self.sizes[at] = self.used + np.cumsum(sizes) - sizes, sizes
        self.words, self.used = self.words + len(words), self.used + len(new)

    def _word(self, word: str) -> list[int]:
        if "<|" in word or _OTHER_CHARACTER.search(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        return [token.id for piece in _PIECES.findall(word.lower()) for token in self.model.tokenize(piece.translate(self.symbols))]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)
