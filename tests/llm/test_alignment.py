"""Links between the ids of two tokenizers against a plain version.  All texts are made up."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from meterflow.llm import alignment, queries


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _texts():
    draw = random.Random(4)
    bits = ["water", " ", "  ", "\n", "\t", "é", "1", "23", "!", "\xa0", "'s", "日本", "\x85", "meters", "ﬁ", "a"]
    mixed = ["".join(draw.choice(bits) for _ in range(40)) for _ in range(60)]
    return [None, "", " ", "  lead", "trail  ", "▁ piece", "a<|endoftext|> b", "</s> <s> <unk> <0x41>",
            "the same words again and again " * 300, "the same words", "the same words", *mixed]


def _plain(texts, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_level, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    byte_level.encode_special_tokens = True
    order = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in order]
    letter = {chr(b): b for b in order} | {chr(256 + i): b for i, b in enumerate(hidden)}
    out = []
    for text in texts:
        raw = (" " + (text or "")).encode()
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        bytes_a = [bytes(letter[c] for c in byte_level.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                   else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
            out.append((0, 0, 0, [], ""))
            continue
        ends_a, ends_b = (np.cumsum([len(t) for t in s]).tolist() for s in (bytes_a, bytes_b))
        links = [(i, j) for i, e, s in zip(a, ends_a, [0, *ends_a]) for j, f, t in zip(b, ends_b, [0, *ends_b])
                 if max(s, t) < min(e, f)]
        common = sorted({*ends_a} & {*ends_b})
        groups = ";".join("|".join(",".join(str(i) for i, e in zip(ids, ends) if low < e <= high)
                                   for ids, ends in ((a, ends_a), (b, ends_b)))
                          for low, high in zip([0, *common], common))
        out.append((len(a), len(b), len(common), links, hashlib.sha256(groups.encode()).hexdigest()))
    held = collections.Counter(p for row in out for p in {*row[3]})
    top = collections.defaultdict(int)
    for (a, _), n in held.items():
        top[a] = max(top[a], n)
    return [(n_a, n_b, n_groups, len(links), sum(held[p] == top[p[0]] for p in links),
             sum(held[p] for p in links), digest) for n_a, n_b, n_groups, links, digest in out]


def test_every_column_matches_a_plain_version(spark, files, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "_ENCODED", 500)  # several blocks even here
    monkeypatch.setattr(alignment, "_BYTES", 3000)
    texts = _texts()
    rows = [(i, t, "k", 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, pair string, block int").repartition(2).write.parquet(
        str(tmp_path / "documents.parquet"))
    found = queries.tokenizer_links(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == _plain(texts, files)


def test_counts_of_pairs(spark, files):
    docs = spark.createDataFrame([(1, "water water"), (1, "water"), (None, None)], "doc_id long, text string")
    documents, pairs = alignment.align(docs, *files)
    assert sorted((r.n_links, r.count_sum) for r in documents.collect()) == [(0, 0), (1, 2), (2, 4)]
    assert [(r["count"], r.best) for r in pairs.collect()] == [(2, True)]


def test_empty_table(spark, files):
    documents, pairs = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert documents.count() == pairs.count() == 0


def test_bitmaps_keep_sets():
    draw = np.random.default_rng(1)
    for n in (0, 1, 2047, 2048, 20_000, 32_768):
        slots = np.sort(draw.permutation(32_768)[:n])
        packed = alignment.pack_bits(slots)
        assert len(packed) <= 4096
        assert alignment.unpack_bits(packed).tolist() == slots.tolist()
        assert alignment.count_bits(packed) == n
