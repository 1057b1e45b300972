"""Each job against a plain computation of its result, with odd rows. All texts are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hirescope.llm import bpe, components, fingerprints, jaccard_join, licenses, mixing, passages, quality, queries, topk_search, toxicity, warc
from hirescope.llm.words import split_words, text_slices

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "si", "to") for b in ("den", "fal", "gor", "hum", "jit", "pel", "vos")]


def prose(seed, size):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(size))


def test_words_are_split_like_the_pattern():
    texts = ["ab  CD\n", None, "", "x\x0by é ü", " ", "a" * 5000, prose(1, 300)]
    found = []
    for part in text_slices(pa.array(texts), slice_bytes=64):
        words = split_words(part)
        for first, end in zip(words.bounds, words.bounds[1:], strict=False):
            found.append([part.data[a:b].tobytes() for a, b in zip(words.starts[first:end], words.ends[first:end], strict=True)])
    assert found == [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for t in texts]


@pytest.mark.parametrize("blocks", [(4096, 1024), (16, 8)])
def test_top_k_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk_search, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", blocks[1])
    chosen = np.random.default_rng(0)
    vectors = {i: np.round(chosen.normal(0, 0.2, 6), 1).astype(np.float32) for i in range(120)}
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    odd = [(200, None), (201, [0.1, None]), (202, [float("nan")]), (203, [float("inf")]), (204, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = topk_search.top_k(table, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect()
    weights = {i: np.floor(256 * v.astype(float)).astype(int) for i, v in vectors.items()} | {204: np.zeros(6, int)}
    expected = []
    for q in sorted(i for i in weights if i % 10 == 0):
        best = sorted((-int(weights[q] @ w), i) for i, w in weights.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected
    assert topk_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_fingerprints_follow_edits(documents):
    lines = [prose(i, 12) for i in range(40)]
    whole = fingerprints.fingerprint("\n".join(lines))
    assert np.array_equal(whole, fingerprints.fingerprint("\n".join(reversed(lines))))
    moved = fingerprints.combine(whole, inserted=fingerprints.fingerprint("new"), deleted=fingerprints.fingerprint(lines[3]))
    assert np.array_equal(moved, fingerprints.fingerprint("\n".join([*lines[:3], "new", *lines[4:]])))

    texts = {7: "\n".join(lines), 9: None, 12: "\n".join(lines), 30: prose(99, 400), 31: "é" * 7}
    rows = fingerprints.compare_edits(documents(texts.items()).repartition(3)).orderBy("doc_id").collect()
    ids = list(texts)
    for k, row in enumerate(rows):
        text, after = texts[ids[k]] or "", texts[ids[(k + 1) % len(ids)]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (row.doc_id, row.n_chars, row.edited_sha256) == (ids[k], len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.edited_fingerprint == fingerprints.encoded(fingerprints.fingerprint(edited))
    assert rows[0].fingerprint == rows[2].fingerprint != rows[3].fingerprint
    assert rows[3].near_edited > 0.3 > rows[3].near_next
    assert fingerprints.compare_edits(documents([])).count() == 0


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.0\r\n</p>" * 4000
    pages = [(1, "u1", long), (2, None, ""), (3, "u\r\n3", long), (4, "u4", None), (5, "u5", "x"), (6, "u6", "x"), (None, "u7", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(table, f"file://{tmp_path}/archives", captured_at="2024-01-01T00:00:00Z")
    chunks = warc.read_archives(archives, chunk_bytes=1000).orderBy("page_id", "chunk_no").collect()
    payloads = {}
    for c in chunks:
        payloads[c.page_id] = payloads.get(c.page_id, b"") + bytes(c.data)
        if c.record_type == "response":
            assert c.payload_digest == base64.b32encode(hashlib.sha1(payloads[c.page_id]).digest()).decode()
    last = {c.page_id: (c.record_type, c.refers_to, c.payload_bytes) for c in chunks if c.is_last}
    size = len(long.encode())
    assert payloads[1] == long.encode() and payloads[3] == b""
    assert last[1] == ("response", None, size) and last[3] == ("revisit", 1, size)
    assert last[2] == ("response", None, 0) and last[4] == ("revisit", 2, 0)
    assert last[None] == ("response", None, 1) and last[5] == last[6] == ("revisit", None, 1)
    assert warc.archive_records(spark, table.limit(0)).count() == 0


def test_tokens_equal_the_library(documents):
    from tokenizers import Tokenizer

    texts = ["Hello, World's  don't 123 <|endoftext|>x", "", "ΟΔΟΣ Σ", "İst ẞ", "a\x1cb\x85c", "漢字かな 👩‍👩 ½²", "aaaaaaa aaaaaa", "é é", prose(5, 2000)]
    library = Tokenizer.from_file(bpe.vocabulary_path())
    rows = bpe.encode_documents(documents([*enumerate(texts), (99, None)])).orderBy("doc_id").collect()
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)] + [[]]
    assert [r.token_ids for r in rows] == expected
    digests = bpe.round_trip_digests(documents(enumerate(texts))).orderBy("doc_id").collect()
    for row, ids in zip(digests, expected, strict=False):
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.decoded_sha256) == (len(ids), hashlib.sha256(decoded.encode()).hexdigest())


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def test_jaccard_groups_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)  # so that large groups are dealt into blocks
    chosen = random.Random(3)
    texts = [None, "", " \n", "one", "ONE", "one two three", "one two three"]
    for size in (5, 9, 12, 15, 20, 40, 90, 300):
        base = prose(size, size).split()
        for _ in range(30):
            copy = list(base)
            for _ in range(chosen.randrange(0, max(2, size // 25))):
                copy[chosen.randrange(size)] = chosen.choice(WORDS)
            texts.append(" ".join(copy[: size - chosen.randrange(0, 1 + size // 10)]))
    ids = chosen.sample(range(1000), len(texts))
    sets, group = {i: shingle_set(t) for i, t in zip(ids, texts, strict=True)}, {i: i for i in ids}
    for a in ids:
        for b in ids:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = jaccard_join.jaccard_groups(documents(zip(ids, texts, strict=True))).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), group[i]) for i in ids}
    assert jaccard_join.jaccard_groups(documents([])).count() == 0


def test_pipeline_drops_a_copy_without_its_end(spark, documents):
    text = prose(7, 100)
    docs = documents([(1, text), (2, " ".join(text.split()[:82])), (3, " ".join(text.split()[:60]))])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]


def test_components_of_a_long_chain(spark):
    order = random.Random(0).sample(range(300), 300)
    links = spark.createDataFrame([*zip(order, order[1:], strict=False), (1000, 1001)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 300)} | {1001: 1000}


def test_repeated_passages_are_found_and_cut(documents):
    passage = prose(50, 70).split()
    changed = [*passage[:30], "other", *passage[31:]]
    texts = {
        1: f"{prose(1, 80)} {' '.join(passage)} {prose(2, 40)}",
        2: f"{prose(3, 30)} {' '.join(passage)}\n{prose(4, 90)}",
        3: f"{' '.join(changed)} {prose(5, 60)}",
        4: prose(6, 500),
        5: f"{prose(7, 60)} {' '.join(passage[:20])} {prose(8, 60)}",
        6: None,
        7: "",
    }
    docs = documents(texts.items())
    found = passages.repeated_passages(docs)
    spans = {r.doc_id: (r.first_word, r.end_word, r.source_id, r.source_first) for r in found.collect()}
    assert spans == {2: (30, 100, 1, 80), 3: (0, 70, 1, 80)}
    cut = passages.without_passages(docs, found)
    assert cut.columns == docs.columns
    left = {r.doc_id: r for r in cut.collect()}
    assert left[2].text == f"{prose(3, 30)} {prose(4, 90)}" and left[3].text == prose(5, 60)
    assert left[2].n_chars == len(left[2].text)
    assert {i: r.text for i, r in left.items() if i not in (2, 3)} == {i: t for i, t in texts.items() if i not in (2, 3)}


@pytest.mark.parametrize(("size", "apart"), [(60, (40, 40)), (60, (100, 90)), (100, (60, 75)), (400, (90, 90))])
def test_passages_around_different_texts(documents, size, apart):
    head, foot = prose(60, size), prose(61, size)
    texts = {i: f"{prose(62 + i, 30)} {head} {prose(70 + i, apart[i])} {foot} {prose(80 + i, 30)}" for i in (0, 1)}
    found = passages.repeated_passages(documents(texts.items())).orderBy("first_word").collect()
    starts = [30, 30 + size + apart[1]]
    assert len(found) == 2
    for row, start in zip(found, starts, strict=True):  # chance can make a few neighbouring words equal
        assert abs(row.first_word - start) <= 4 and abs(row.end_word - start - size) <= 4


def test_passage_made_of_common_phrases(documents):
    passage = prose(90, 80).split()
    size = passages.SEED_WORDS
    texts = {i: " ".join(passage[i : i + size]) for i in range(len(passage) - size + 1)}
    texts |= {i: f"{prose(i, 50)} {' '.join(passage)} {prose(i + 1, 50)}" for i in (500, 900)}
    found = passages.repeated_passages(documents(texts.items())).collect()
    assert {(r.doc_id, r.first_word, r.end_word, r.source_id) for r in found} == {(900, 50, 130, 500)}
    # The same phrases in front of the passage, in its own source.
    twice = {500: f"{' '.join(texts[i] for i in range(0, 76, 3))} {texts[500]}", 900: texts[900]}
    found = passages.repeated_passages(documents(twice.items())).collect()
    assert (50, 130, 130 + 50) in {(r.first_word, r.end_word, r.source_first) for r in found}


def test_passages_with_scattered_changes(documents):
    chosen, texts = random.Random(4), {}
    for i in range(200):
        passage = prose(1000 + i, 60).split()
        changed = list(passage)
        for at in chosen.sample(range(3, 57), 8):
            changed[at] = f"other{at}"
        texts[i] = f"{prose(2000 + i, 70)} {' '.join(passage)} {prose(3000 + i, 70)}"
        texts[1000 + i] = f"{prose(4000 + i, 70)} {' '.join(changed)} {prose(5000 + i, 70)}"
    found = passages.repeated_passages(documents(texts.items())).collect()
    assert len({r.doc_id for r in found if r.source_id == r.doc_id - 1000}) >= 180


def test_license_notices(documents):
    notice = licenses.NOTICES[1][1]
    texts = [(1, f"{prose(1, 30)}. Released under the MIT License. {prose(2, 5)}"), (2, f"{prose(3, 400)} {notice.upper()}"), (3, "the license"), (4, None)]
    rows = licenses.find_licenses(documents(texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, "MIT", 30, 1.0), (2, "MIT", 400, 1.0)]


def plain(text):
    return [w for w in (w.strip(".,;:!?()[]\"'") for w in text.lower().split()) if w]


def test_licenses_equal_brute_force(documents):
    """Every notice in a text of its own, whole and with its first or last words changed."""
    texts = {}
    for i, (_, notice, _) in enumerate(licenses.NOTICES):
        words = notice.split()
        for k, changed in enumerate((words, ["other", *words[1:]], [*words[:-1], "other"], words[: len(words) // 2])):
            texts[10 * i + k] = f"{prose(i, 20)} {' '.join(changed)} {prose(i + 500, 20)}"
    runs = lambda words: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
    expected = {}
    for doc_id, text in texts.items():
        words, best = plain(text), {}
        for license_id, notice, mark in licenses.NOTICES:
            wanted, size = runs(plain(notice)), len(plain(notice))
            for at in range(len(words) - size + 1):
                window = words[at : at + size]
                share = len(wanted & runs(window)) / len(wanted)
                if share >= 0.8 and f" {mark} ".replace("  ", "") in f" {' '.join(window)} ":
                    best[license_id] = max(best.get(license_id, (0, 0)), (share, -at))
        expected |= {(doc_id, name): (-at, share) for name, (share, at) in best.items()}
    found = {(r.doc_id, r.license_id): (r.first_word, r.share) for r in licenses.find_licenses(documents(texts.items())).collect()}
    assert found == expected
    assert all([name for doc_id, name in found if doc_id == 10 * i] == [notice[0]] for i, notice in enumerate(licenses.NOTICES))


def test_extended_license_is_reported_once(documents):
    shared, clause = (next(n[1] for n in licenses.NOTICES if n[0] == name) for name in ("BSD-2-Clause", "BSD-3-Clause"))
    rows = licenses.find_licenses(documents([(1, f"{shared} {prose(1, 9)}"), (2, f"{shared} {prose(2, 9)} {clause}")])).collect()
    assert sorted((r.doc_id, r.license_id) for r in rows) == [(1, "BSD-2-Clause"), (2, "BSD-3-Clause")]


def test_mix_meets_targets(spark):
    parts = {"x": WORDS[:20], "y": WORDS[20:40]}
    chosen = random.Random(1)
    rows = [(i, " ".join(chosen.choices(parts["x" if i % 5 else "y"], k=50)), "x" if i % 5 else "y") for i in range(500)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "x")], "doc_id long, text string, domain string")
    mixed = mixing.mixed_rates(docs, docs.select("text", "domain"), targets={"x": 0.5, "y": 0.5}).select("document.*", "tokens", "rate", "copies").collect()
    totals = {d: sum(r.rate * (r.tokens or 0) for r in mixed if r.domain == d) for d in parts}
    assert len(mixed) == 502 and min(r.rate for r in mixed) >= 1
    assert abs(totals["x"] / sum(totals.values()) - 0.5) < 0.02
    assert abs(sum(r.copies for r in mixed) / sum(r.rate for r in mixed) - 1) < 0.05


def test_mix_knows_domains_with_a_single_text(spark):
    rows = [(i, f"common {WORDS[i % 40]} n{i}", "common") for i in range(9000)]
    rare = [(9000 + i, f"rare{i} " * 20, f"rare{i}") for i in range(5)]
    docs = spark.createDataFrame(rows + rare, "doc_id long, text string, domain string")
    mixed = mixing.mixed_rates(docs, docs.select("text", "domain")).where("document.doc_id >= 9000").orderBy("document.doc_id").collect()
    assert [r.posterior.index(max(r.posterior)) for r in mixed] == [1, 2, 3, 4, 5]


def test_mix_weighs_sources(spark, tmp_path):
    rows = [(i, prose(i, 50), "en", "large" if i % 5 else "small") for i in range(1000)]
    odd = [(2000, prose(2000, 50), "en", None), (2001, None, "en", "small"), (2002, "", None, None)]
    spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    mixed = {r.doc_id: r for r in queries.domain_mix(spark, str(tmp_path)).collect()}
    small, large = (sum(mixed[i].rate * mixed[i].tokens for i in range(1000) if (i % 5 == 0) == is_small) for is_small in (True, False))
    assert len(mixed) == 1003 and mixed[2001].rate == mixed[2002].rate == 1
    assert abs(small / (small + large) - 0.2**0.7 / (0.2**0.7 + 0.8**0.7)) < 0.005


def test_mix_meets_source_and_domain_targets_at_once(spark):
    chosen = random.Random(2)
    parts = {"x": WORDS[:20], "y": WORDS[20:40]}
    rows = []
    for i in range(1200):
        domain, source = chosen.choice("xxxy"), chosen.choice(["hot", "hot", "hot", "b", "c"])
        # Extra columns with the names that the job uses itself.
        rows.append((i, " ".join(chosen.choices(parts[domain], k=chosen.randint(5, 60))), domain, source, "t", "r", "g"))
    rows += rows[:3] * 20 + [(2000, None, "x", "b", "t", "r", "g"), (2001, prose(1, 30), None, None, "t", "r", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, origin string, tokens string, rate string, posterior string")
    weights = {"hot": 0.2, "b": 0.5, "c": 0.3}
    mixed = mixing.mixed_rates(docs, docs.select("text", "domain"), {"x": 0.4, "y": 0.6}, F.col("origin"), weights).collect()
    assert len(mixed) == len(rows) and sorted(r.document.doc_id for r in mixed) == sorted(r[0] for r in rows)
    assert all(r.tokens == (len(r.document.text.split()) if r.document.text else None) and r.document.rate == "r" for r in mixed)

    # Sums over single documents, although rates are fitted on groups of them.
    known = [r for r in mixed if r.tokens]
    used = np.array([r.tokens * r.rate for r in known])
    reached = used @ np.array([[*r.posterior, *(float(r.document.origin == s) for s in weights)] for r in known]) / used.sum()
    sourced = reached[2:].sum()
    assert min(r.rate for r in known) >= 1
    assert np.abs(reached[:2] - [0.4, 0.6]).max() < 0.005
    assert np.abs(reached[2:] / sourced - list(weights.values())).max() < 0.005


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert mixing.mixed_sources(docs).count() == 0
    unlabelled = spark.createDataFrame([(1, "one two", None, None), (2, None, None, "a")], docs.schema)
    assert [(r.rate, r.copies) for r in mixing.mixed_sources(unlabelled).collect()] == [(1.0, 1), (1.0, 1)]


def test_quality_on_held_out_texts():
    texts = [prose(i, 60) if i % 2 else " ".join(w.upper() + "!!" for w in prose(i, 60).split()) for i in range(300)] + ["", None]
    (part,) = text_slices(pa.array(texts), 1 << 30)
    parts, rows = quality.features(part), []
    for i in range(200):
        buckets, counts = np.unique(np.concatenate([b[f[i] : e[i]] for b, f, e in parts]), return_counts=True)
        rows.append((i % 2, buckets, (counts / counts.sum()).astype(np.float32)))
    scores = quality.train(rows).score(part)
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in range(200, 300)) and np.isfinite(scores).all()
    assert (quality.train([]).score(part) == 0.5).all()


def test_toxicity_on_held_out_texts(documents):
    texts = []
    for i in range(400):
        words = prose(i, 90).split()
        if i % 4 == 0:
            words[i % 90 : i % 90 + 1] = ["grumblewort", f"snark{WORDS[i % 50]}"]  # made-up insults
        texts.append(" ".join(words))
    labels = np.array([int(i % 4 == 0) for i in range(400)])
    model = toxicity.train(pa.array(texts[:300]), labels[:300])
    rows = documents([*enumerate(texts[300:]), (900, None), (901, "")]).select("doc_id", toxicity.scorer(model)("text").alias("p")).collect()
    scores = {r.doc_id: r.p for r in rows}
    right = sum((scores[i] >= toxicity.THRESHOLD) == (labels[300 + i] == 1) for i in range(100))
    assert right >= 95 and scores[900] == scores[901] == 0


def test_common_seeds_need_no_task_of_their_own(documents, monkeypatch):
    """Whether many, some or no seeds count as common, the same passages are found."""
    shared, often = prose(7000, 60), prose(7001, 55)
    texts = {i: f"{prose(7100 + i, 40)} {often} {prose(7200 + i, 40)} {shared if i % 5 == 0 else ''}" for i in range(40)}
    docs, found = documents(texts.items()).repartition(4), []
    for share in (1, 20, 100_000):
        monkeypatch.setattr(passages, "COMMON_SHARE", share)
        found.append(sorted(map(tuple, passages.repeated_passages(docs).collect())))
    assert found[0] == found[1] == found[2]
    assert len({row[0] for row in found[0]}) == 39


def test_simple_groups_of_matches_are_one_chain():
    draw = np.random.default_rng(8)
    sizes = draw.integers(1, 7, 3000)
    groups = [(np.sort(draw.integers(0, 120, n)), np.sort(draw.integers(0, 120, n)) if n % 2 else draw.integers(0, 120, n)) for n in sizes]
    places, sources = (np.concatenate(side) for side in zip(*groups, strict=True))
    whole = passages.is_one_chain(places, sources, np.cumsum(sizes) - sizes)
    assert 500 < whole.sum() < 2500
    for one, (own, other) in zip(whole, groups, strict=True):
        if one:
            assert [chain.tolist() for chain in passages.chains(own, other)] == [list(range(len(own)))]
