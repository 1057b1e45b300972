"""Packed sequences: every token in its place, little padding, ids as the tokenizers library gives them."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirescope.llm.bpe import vocabulary_path
from hirescope.llm.packing import Packer, pack_documents, piece_lengths
from hirescope.llm.token_ids import word_ids
from hirescope.llm.words import text_slices


def read_back(pieces, capacity):
    """(ids of each document, lengths of sequences), after checking that both have no gap."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] == len(p["token_ids"]) > 0
        documents[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    texts = {}
    for doc_id, parts in documents.items():
        ids = []
        for p in sorted(parts, key=lambda p: p["start"]):
            assert p["start"] == len(ids)
            ids += p["token_ids"]
        assert {p["doc_tokens"] for p in parts} == {len(ids)}
        texts[doc_id] = ids
    lengths = []
    for parts in sequences.values():
        end = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == end
            end += p["length"]
        assert end <= capacity
        lengths.append(end)
    return texts, lengths


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def test_documents_are_packed_whole(documents, tokenizer):
    texts = ["word " * n for n in (0, 1, 3, 60, 63, 64, 65, 200, 1000)] + [None, "", " \n", "Ünï cödé <|endoftext|> ΑΣ 'll 12"] + ["a b c"] * 50
    docs = documents(enumerate(texts)).repartition(3)
    found, lengths = read_back(pack_documents(docs, capacity=64, slack=16).collect(), 64)
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    padding = sum(64 - n for n in lengths if n & (n - 1))
    assert padding <= sum(lengths) / 16


def test_no_documents(documents):
    assert pack_documents(documents([])).count() == 0


@pytest.mark.parametrize(("capacity", "slack"), [(4096, 256), (100, 10), (1, 1)])
def test_pieces_fill_sequences(capacity, slack):
    """Each rest is cut into pieces that leave no more room than allowed in a sequence of their class."""
    cuts = piece_lengths(capacity, slack)
    assert [sum(lengths) for lengths in cuts] == list(range(capacity))
    assert all(capacity % n <= capacity // slack for lengths in cuts for n in lengths)


def test_little_padding_at_production_size():
    packer, draw = Packer(0, 4096, piece_lengths()), np.random.default_rng(3)
    sizes = draw.lognormal(6.5, 1.2, 20_000).astype(int) + 1
    for i, size in enumerate(sizes):
        packer.add(i, np.zeros(size, np.int32))
    packer.finish()
    assert packer.tokens == sizes.sum()
    lengths = np.bincount([row[4] for row in packer.closed], [row[2] for row in packer.closed]).astype(int)
    assert sum(4096 - n for n in lengths if n & (n - 1)) < sizes.sum() / 256


def test_ids_equal_the_library(tokenizer):
    import pyarrow as pa

    draw = np.random.default_rng(9)
    letters = [*map(chr, range(256)), "'s", "'ll", "<|endoftext|>", " ", " ", "́", "Σ", "ſ", "한"]
    texts = ["".join(draw.choice(letters, draw.integers(0, 14))) for _ in range(5000)] + [None]
    for part in text_slices(pa.array(texts, pa.string()), 2000):
        ids, bounds = word_ids(vocabulary_path()).encode(part)
        for i in range(len(part)):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == tokenizer.encode(texts[part.first + i] or "", add_special_tokens=False).ids
