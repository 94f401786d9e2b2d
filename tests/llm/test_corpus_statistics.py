"""Repeated passages and importance resampling against plain versions of their results.

All texts here are made up for the tests.
"""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from meterflow.llm import importance, queries, suffixes

KINDS = "doc_id long, text string, key string, doc long, bucket int"


def _texts():
    draw = random.Random(5)
    vocabulary = [draw.choice(["éa", "the", "of", "Water", "main", "ß", "x1"]) + str(draw.randint(0, 40))
                  for _ in range(200)]
    line = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    passage, long = line(60), line(3000)
    return [None, "", "a", passage, "x" * 5000, "ab" * 90, long, long[100:] + line(5), passage, passage[1:],
            passage[:99], line(30) + passage + line(30) + passage, "na! " * 200, "DON'T stop, don't; 1a_b",
            *[line(draw.randint(1, 90)) + passage[k:k + 120] for k in range(0, 200, 9)]]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns clash with names that operators use inside."""
    rows = [(i, t, "k", 0, 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows[::-1], KINDS).repartition(3)


def _without_repeats(texts, width):
    seen, out = set(), []
    for text in texts:
        text = (text or "").encode()
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - width + 1):
            gone[p:p + width] |= text[p:p + width] in seen
            seen.add(text[p:p + width])
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((len(text), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), kept))
    return out


@pytest.mark.parametrize("width", [100, 30])
def test_repeats_are_those_of_all_substrings(docs, width, monkeypatch):
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", 5000)  # several buckets even here
    rows = suffixes.remove_repeats(docs, width).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in rows] == _without_repeats(
        _texts(), width)


def test_sorted_suffixes_find_equal_beginnings():
    draw = np.random.default_rng(2)
    for period in range(1, 9):
        text = np.tile(draw.integers(97, 99, period), 600)[:600].astype(np.uint8)
        text[draw.integers(0, 600, 6)] = 65
        starts, order = draw.permutation(560)[:300], draw.permutation(300)
        first = {}
        for s, o in zip(starts, order):
            own = text[s:s + 40].tobytes()
            first[own] = min(first.get(own, 999), o)
        want = [o > first[text[s:s + 40].tobytes()] for s, o in zip(starts, order)]
        assert suffixes.repeated(text, starts, order, 40).tolist() == want


def test_only_suffixes_of_a_group_are_compared():
    draw = np.random.default_rng(3)
    text = np.tile(draw.integers(97, 100, 90), 9).astype(np.uint8)
    text[draw.integers(0, 810, 9)] = 65
    starts, order, group = draw.permutation(780)[:500], draw.permutation(500), draw.integers(0, 3, 500)
    own = [(g, text[s:s + 30].tobytes()) for s, g in zip(starts, group)]
    first = {}
    for begins, o in zip(own, order):
        first[begins] = min(first.get(begins, 999), o)
    want = [o > first[begins] for begins, o in zip(own, order)]
    assert 0 < sum(want) < 500
    assert suffixes.repeated(text, starts, order, 30, group).tolist() == want


def test_near_copies_are_told_apart():
    draw = np.random.default_rng(4)
    text = np.tile(draw.integers(97, 123, 150), 80).astype(np.uint8)
    changed = draw.random(len(text)) < 0.01
    text[changed] = draw.integers(97, 123, changed.sum())
    starts = np.arange(len(text) - 100)
    seen, want = set(), []
    for s in starts:
        want.append(text[s:s + 100].tobytes() in seen)
        seen.add(text[s:s + 100].tobytes())
    assert 0 < sum(want) < len(starts)
    assert suffixes.repeated(text, starts, starts, 100).tolist() == want


def test_rows_equal_in_id_and_text_are_one_document(spark):
    text = "once upon a time " * 3 + "there was a pump that ran all night and never stopped until morning came"
    rows = [(None, text), (1, text), (1, text), (2, "short"), (2, text + "!")]
    found = suffixes.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [
        (0, 0), (1, len(text)), (1, len(text)), (2, 0), (2, len(text))]


def test_empty_tables(spark):
    none = spark.createDataFrame([], KINDS)
    assert suffixes.remove_repeats(none).count() == 0
    assert importance.resample(none, none).count() == 0


def _features(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), words + [" ".join(p) for p in zip(words, words[1:])]


def _drawn(rows, target, percent):
    bucket = lambda gram: zlib.crc32(gram.encode()) % 10000
    features = {i: _features(t) for i, t in rows}
    s = collections.Counter(bucket(g) for _, grams in features.values() for g in grams)
    t = collections.Counter(bucket(g) for text in target for g in _features(text)[1])
    many, few = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * many / ((s[b] + 1) * few)))
    out = {}
    for i, (n, grams) in features.items():
        weight = sum(gain(bucket(g)) for g in grams) // len(grams) if grams else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long = sorted((i for i, (n, _) in features.items() if n >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(long[:percent * len(long) // 100], 1):
        out[i][3] = rank
    return out


def test_resampling_matches_a_plain_version(spark, docs):
    target = [None, "", "the water main of x1", _texts()[3]]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (25, 100):
        found = importance.resample(docs, table, percent).collect()
        assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == _drawn(
            enumerate(_texts()), target, percent)


def test_equal_keys_of_different_ngrams_are_told_apart(monkeypatch):
    monkeypatch.setattr(importance.xxhash, "xxh64_intdigest", lambda gram: 5)
    text = np.frombuffer(b"one two one six ", np.uint8)
    table = importance.Interned(8, 1000)
    slots = table.add(text, np.array([0, 4, 8, 12]), np.array([3, 7, 11, 15]))
    assert slots[0] == slots[2] and len(set(slots.tolist())) == 3
    assert table.count[slots].tolist() == [2, 1, 2, 1]
    assert table.bucket[slots].tolist() == [zlib.crc32(w) % 1000 for w in (b"one", b"two", b"one", b"six")]


def test_queries_return_their_columns(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("b1", "the water main of x1")], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id: r for r in queries.repeated_passages(spark, str(tmp_path)).collect()}
    for i, (size, removed, spans, rest) in enumerate(_without_repeats(_texts(), 100)):
        assert tuple(kept[i])[1:] == (size, removed, spans, hashlib.sha256(rest).hexdigest())
    drawn = queries.target_like_documents(spark, str(tmp_path))
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {t for _, t in drawn.dtypes} == {"bigint"}
