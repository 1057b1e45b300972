"""Byte-pair encoding of whole texts with a published word-level vocabulary, and decoding.

Each batch collects the words not seen before and merges them together through an index from
merge rank to all positions where that pair of symbols stands. Ranks are applied in ascending
order; each merge updates the lists of the pairs next to it. Words are cached per task.

The vocabulary file is that of the `tokenizers` library: text is composed (NFC) and lower-cased,
split into words, digits and symbol runs, and white space is dropped. Strings of special tokens
in a text become these tokens. Decoding joins the vocabulary strings of the ids by spaces, since
the file declares no decoder. Null texts count as empty and have no ids.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.words import text_slices

WORD_FILE = "word_bpe_49k.json"
CACHED_WORDS = 300_000

# The vocabulary's split pattern: contractions, letter runs, single digits, runs of anything else.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(0x100 + hidden.index(b)) for b in range(256)]


class Codec:
    """Encodes and decodes texts with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        vocabulary, end = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.strings = {i: s for s, i in [*vocabulary.items(), *self.special.items()]}
        # Rank r merges the pair of symbols pairs[r] = left << 16 | right into merged[r].
        merges = parts["model"]["merges"]
        self.pairs = [vocabulary[left] << 16 | vocabulary[right] for left, right in merges]
        self.merged = [vocabulary[left + right] for left, right in merges]
        self.ranks = {pair: rank for rank, pair in enumerate(self.pairs)}
        self._by_pair = np.argsort(self.pairs)
        self._sorted_pairs = np.array(self.pairs)[self._by_pair]
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._inner = np.array([vocabulary[s] for s in byte_symbols()])
        self._last = np.array([vocabulary[s + end] for s in byte_symbols()])
        self._words: dict[str, list[int]] = {}

    def encode(self, texts: Iterable[str | None]) -> list[list[int]]:
        """The token ids of each text."""
        split = [self._split(text or "") for text in texts]
        known = self._words
        if len(known) > CACHED_WORDS:
            known.clear()
        known |= {s: [i] for s, i in self.special.items()}
        new = list({word for words in split for word in words if word not in known})
        known.update(zip(new, self.merge(new), strict=True))
        return [[i for word in words for i in known[word]] for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        strings = self.strings
        return " ".join([strings[i] for i in ids])

    def _split(self, text: str) -> list[str]:
        if "<" in text and len(parts := self._special.split(text)) > 1:
            return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self._split(part))]
        text = unicodedata.normalize("NFC", text)
        # Letter by letter where needed: str.lower() of a whole word has a special rule for a final sigma.
        return _PIECES.findall("".join(map(str.lower, text)) if "Σ" in text else text.lower())

    def merge(self, words: list[str]) -> list[list[int]]:
        """Merge the symbols of all words at once, pair by pair in rank order."""
        if not words:
            return []
        coded = [word.encode() for word in words]
        data = np.frombuffer(b"".join(coded), np.uint8)
        ends = np.cumsum([len(word) for word in coded])
        start = self._inner[data]
        start[ends - 1] = self._last[data[ends - 1]]
        following = np.arange(1, len(data) + 1)
        following[ends - 1] = -1
        preceding = np.arange(-1, len(data) - 1)
        preceding[ends[:-1]] = -1

        # The occurrence index: from the rank of a pair to all positions where the pair stands.
        at = np.flatnonzero(following >= 0)
        pairs = start[at] << 16 | start[at + 1]
        found = np.minimum(np.searchsorted(self._sorted_pairs, pairs), len(self.pairs) - 1)
        known = self._sorted_pairs[found] == pairs
        at, first_ranks = at[known], self._by_pair[found[known]]
        order = np.argsort(first_ranks, kind="stable")
        active, firsts = np.unique(first_ranks[order], return_index=True)
        lists = np.split(at[order], firsts[1:]) if len(active) else []
        places = {rank: list_.tolist() for rank, list_ in zip(active.tolist(), lists, strict=True)}

        symbols, after, before = start.tolist(), following.tolist(), preceding.tolist()
        queue = list(places)  # ascending, hence a heap
        ranks = self.ranks
        while queue:
            rank = heappop(queue)
            pair, merged = self.pairs[rank], self.merged[rank]
            for here in sorted(places.pop(rank)):
                other = after[here]
                if other < 0 or symbols[here] << 16 | symbols[other] != pair:
                    continue  # an earlier merge used one of the two symbols
                symbols[here], symbols[other] = merged, -1
                after[here] = beyond = after[other]
                after[other] = -1
                if beyond >= 0:
                    before[beyond] = here
                    new = ranks.get(merged << 16 | symbols[beyond])
                    if new is not None:
                        if new in places:
                            places[new].append(here)
                        else:
                            places[new] = [here]
                            heappush(queue, new)
                back = before[here]
                if back >= 0:
                    new = ranks.get(symbols[back] << 16 | merged)
                    if new is not None:
                        if new in places:
                            places[new].append(back)
                        else:
                            places[new] = [back]
                            heappush(queue, new)
        left = np.array(symbols)
        kept = left >= 0
        bounds = np.concatenate([[0], np.cumsum(kept)[ends - 1]]).tolist()
        ids = left[kept].tolist()
        return [ids[a:b] for a, b in pairwise(bounds)]


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_FILE)


def encode_documents(docs: DataFrame, path: str | None = None, text_bytes: int = 1 << 20) -> DataFrame:
    """(doc_id, token_ids) of every row of docs."""
    path = path or vocabulary_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches, text_bytes):
            ids = pa.array(codec(path).encode(batch.column(1).to_pylist()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, token_ids array<int>")


def round_trip_digests(docs: DataFrame, path: str | None = None, text_bytes: int = 1 << 20) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): each text encoded, and decoded again.

    The digests are of the decimal ids joined by spaces and of the decoded text in UTF-8, so two
    runs or two tokenizer versions can be compared without storing the tokens.
    """
    path = path or vocabulary_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = codec(path)
        numbers = {i: str(i) for i in words.strings}
        for batch in _small(batches, text_bytes):
            encoded = words.encode(batch.column(1).to_pylist())
            columns = [
                batch.column(0),
                pa.array([len(ids) for ids in encoded], pa.int64()),
                pa.array([sha256(" ".join([numbers[i] for i in ids]).encode()).hexdigest() for ids in encoded], pa.string()),
                pa.array([sha256(words.decode(ids).encode()).hexdigest() for ids in encoded], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _small(batches: Iterator[pa.RecordBatch], text_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text, since the ids of a text take far more room than it does."""
    for batch in batches:
        for texts in text_slices(batch.column(1), text_bytes):
            yield batch.slice(texts.first, len(texts))
