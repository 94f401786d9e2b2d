"""Which subword ids of two tokenizers cover the same text, and how often across a corpus.

Documents get a slot within a block.  A pair of ids has one posting for each
block: a compressed bitmap of the documents that link them, and one bitmap
plane for each binary digit of the number of links.  Merging and counting bits
gives corpus-wide counts; each posting then returns its pair's count to its documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm import subwords
from meterflow.llm import textbytes as tb
from meterflow.session import scratch_dir

#: Documents and text bytes that share a block of bitmaps.
_SLOTS, _BYTES = 1 << 15, 1 << 24
#: Text bytes that are encoded in one go.
_ENCODED = 1 << 20
_pairs: dict[tuple[str, str], "TokenizerPair"] = {}

BLOCK_SCHEMA = ("block long, doc_id long, slot int, n_a long, n_b long, n_groups long, n_links long, "
                "groups_sha256 string, pair long, documents binary, planes array<binary>, n_docs long")


class TokenizerPair:
    """Encodes texts with a byte-level BPE file and a piece BPE model, and links their ids."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        self.a = subwords.encoder(byte_file)
        self.b = SentencePieceProcessor(model_file=piece_file)
        shown = self.a.tokenizer.id_to_token
        plain = {c: b for b, c in subwords.byte_characters().items()}
        a_bytes = [bytes(plain[c] for c in shown(i) or "") for i in range(len(self.a.id_bytes))]
        b_bytes = [b"" if self.b.is_control(i) or self.b.is_unknown(i) else bytes([int(p[3:5], 16)]) if self.b.is_byte(i)
                   else p.replace("▁", " ").encode()
                   for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]]
        self.vocabulary = [_Spelling(a_bytes), _Spelling(b_bytes)]
        #: Every id as it stands in the written groups, for either tokenizer.
        self.written = [b"%d%s" % (i, sign) for size, last in ((len(a_bytes), b"|"), (len(b_bytes), b";"))
                        for sign in (b",", last) for i in range(size)]

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str],
                                               np.ndarray, np.ndarray]:
        """For each text its numbers of a ids, b ids and groups, and the groups' hash.

        Then for each link its text's place and its pair, a id times the b ids plus b id.
        """
        n = len(texts)
        spaced = [" " + t if t else "" for t in texts]
        data, bounds = tb.flat(pa.array(spaced, pa.string()))
        ids, at = self.a.encode_bytes(data, bounds)
        pieces = self.b.encode(texts, num_threads=1)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        both = [(ids.astype(np.int64), np.diff(at)),
                (np.fromiter(chain.from_iterable(pieces), np.int64, int(sizes.sum())), sizes)]
        good = np.diff(bounds) > 0
        for spelling, (own, count) in zip(self.vocabulary, both):
            good &= spelling.gives(own, count, data, bounds)
        (a, n_a), (b, n_b) = ((own[np.repeat(good, count)], count * good) for own, count in both)
        # Where tokens end, counted in bytes over all texts that are left.
        end_a, end_b = np.cumsum(self.vocabulary[0].sizes[a]), np.cumsum(self.vocabulary[1].sizes[b])
        text_ends = np.cumsum(np.diff(bounds) * good)
        ends = np.zeros(int(text_ends[-1]) + 1 if n else 1, np.uint8)
        ends[end_a] |= 1
        ends[end_b] |= 2
        cut = np.flatnonzero(ends)
        kind = ends[cut]
        at_a, at_b, at_both = kind & 1 > 0, kind & 2 > 0, kind == 3
        # Between two neighbouring ends lies one a id and one b id: a link.
        link = a[np.cumsum(at_a) - at_a] * len(self.vocabulary[1].sizes) + b[np.cumsum(at_b) - at_b]
        text = np.searchsorted(text_ends, cut)
        group = np.cumsum(at_both) - at_both
        n_groups = np.bincount(text[at_both], minlength=n)
        # Written order: a group's a ids, then its b ids.
        in_a = np.bincount(group[at_a], minlength=group[-1] + 1 if len(group) else 0)
        in_b = np.bincount(group[at_b], minlength=len(in_a))
        code = np.empty(len(a) + len(b), np.int64)
        size_a, size_b = (len(v.sizes) for v in self.vocabulary)
        code[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group[at_a]]] = a + size_a * at_both[at_a]
        code[np.arange(len(b)) + np.cumsum(in_a)[group[at_b]]] = b + 2 * size_a + size_b * at_both[at_b]
        digests, start = [], 0
        for many in (n_a + n_b).tolist():
            words = b"".join(map(self.written.__getitem__, code[start:start + many].tolist()))
            digests.append(hashlib.sha256(words[:-1]).hexdigest() if many else "")
            start += many
        return n_a, n_b, n_groups, digests, text, link


class _Spelling:
    """The bytes that each id stands for."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)

    def gives(self, ids: np.ndarray, count: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which texts in ``data`` their ids, ``count`` of each, give back byte by byte."""
        before = np.append(0, np.cumsum(self.sizes[ids]))
        ends = np.append(0, np.cumsum(count))
        made = np.diff(before[ends])
        good = made == np.diff(bounds)
        own = ids[np.repeat(good, count)]
        whole = self.pool[tb.runs(self.starts[own], self.sizes[own])]
        differs = np.append(0, np.cumsum(whole != data[np.repeat(good, np.diff(bounds))]))
        good[good] = np.diff(differs[np.append(0, np.cumsum(made[good]))]) == 0
        return good


def tokenizer_pair(byte_file: str, piece_file: str) -> TokenizerPair:
    """The pair of tokenizers, kept for later tasks of the same Python worker."""
    if (byte_file, piece_file) not in _pairs:
        _pairs[byte_file, piece_file] = TokenizerPair(byte_file, piece_file)
    return _pairs[byte_file, piece_file]


def pack_bits(slots: np.ndarray) -> bytes:
    """A set of slots below 2**15, in order: two bytes each, or one bit each if that is shorter."""
    if len(slots) < _SLOTS // 16:
        return slots.astype("<u2").tobytes()
    bits = np.zeros(_SLOTS, bool)
    bits[slots] = True
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_bits(packed: bytes) -> np.ndarray:
    """The slots in ``packed``."""
    if len(packed) < _SLOTS // 8:
        return np.frombuffer(packed, "<u2").astype(np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little"))


def count_bits(packed: bytes) -> int:
    """How many slots are in ``packed``."""
    if len(packed) < _SLOTS // 8:
        return len(packed) // 2
    return int(np.bitwise_count(np.frombuffer(packed, np.uint64)).sum())


class _Block:
    """Rows of the documents in a block, and the occurrences of pairs in them."""

    def __init__(self, number: int):
        self.number = number
        self.docs: list[pa.RecordBatch] = []
        self.held = self.size = 0
        self.links: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, texts: list[str], size: int, tokenizers: TokenizerPair) -> None:
        n_a, n_b, n_groups, digests, text, link = tokenizers.align(texts)
        n = len(texts)
        self.docs.append(_batch(
            n, block=np.full(n, self.number), doc_id=doc_ids, slot=np.arange(self.held, self.held + n, dtype=np.int32),
            n_a=n_a, n_b=n_b, n_groups=n_groups, n_links=np.bincount(text, minlength=n),
            groups_sha256=pa.array(digests, pa.string())))
        self.links.append(link * _SLOTS + self.held + text)
        self.held += n
        self.size += size

    def rows(self) -> Iterator[pa.RecordBatch]:
        """A row for each document, then one for each pair."""
        yield from self.docs
        both, links = np.unique(np.concatenate(self.links), return_counts=True)
        pair, slot = both // _SLOTS, both % _SLOTS
        cuts = np.append(np.flatnonzero(np.diff(pair, prepend=-1)), len(pair)).tolist()
        documents, planes = [], []
        for s, e in zip(cuts[:-1], cuts[1:]):
            documents.append(pack_bits(slot[s:e]))
            digits = int(links[s:e].max()).bit_length()
            # All linked once: the plane is the bitmap itself and isn't repeated.
            planes.append([pack_bits(slot[s:e][links[s:e] >> k & 1 > 0]) for k in range(digits)]
                          if digits > 1 else [])
        n = len(documents)
        yield _batch(n, block=np.full(n, self.number), pair=pair[cuts[:-1]],
                     documents=pa.array(documents, pa.binary()),
                     planes=pa.array(planes, pa.list_(pa.binary())),
                     n_docs=np.array([count_bits(d) for d in documents], np.int64))


_KINDS = {"block": pa.int64(), "doc_id": pa.int64(), "slot": pa.int32(), "n_a": pa.int64(),
          "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string(),
          "pair": pa.int64(), "documents": pa.binary(), "planes": pa.list_(pa.binary()), "n_docs": pa.int64()}


def _batch(n: int, **columns) -> pa.RecordBatch:
    return pa.record_batch({c: columns.get(c, pa.nulls(n, kind)) for c, kind in _KINDS.items()})


def _index(byte_file: str, piece_file: str):
    """Task that aligns documents and writes them and their pairs' postings, block by block."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer_pair(byte_file, piece_file)
        block = _Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for i, j in tb.row_ranges(batch.column(1), _ENCODED):
                part = batch.slice(i, j - i)
                if block.held + j - i > _SLOTS or block.size >= _BYTES:
                    yield from block.rows()
                    block = _Block(block.number + 1)
                texts = [t or "" for t in part.column(1).to_pylist()]
                block.add(part.column(0), texts, part.column(1).nbytes, tokenizers)
        if block.docs:
            yield from block.rows()

    return task


def _return_scores(postings: pa.Table) -> pa.Table:
    """What each document of a block gets from its pairs."""
    total, best = np.zeros(_SLOTS, np.int64), np.zeros(_SLOTS, np.int64)
    for batch in postings.to_batches(1 << 14):
        for count, top, documents, planes in zip(
                batch.column("count").to_pylist(), batch.column("best").to_pylist(),
                batch.column("documents").to_pylist(), batch.column("planes").to_pylist()):
            for k, plane in enumerate(planes or [documents]):
                slots = unpack_bits(plane)
                total[slots] += count << k
                if top:
                    best[slots] += 1 << k
    slots = np.flatnonzero(total)
    return pa.table({"block": np.full(len(slots), postings["block"][0].as_py() if len(postings) else 0),
                     "slot": slots.astype(np.int32), "n_best": best[slots], "count_sum": total[slots]})


def align(docs: DataFrame, byte_file: str, piece_file: str) -> tuple[DataFrame, DataFrame]:
    """Align the ids of a byte-level BPE (a) and a piece BPE (b) over all documents.

    A space goes before each text, as the piece model adds one itself.  An a id and
    a b id are linked once for each pair of occurrences whose bytes overlap; groups
    are the shortest runs of ids that end together.  Texts that are null or empty, or
    that the ids of either tokenizer don't give back byte by byte, have no ids.
    Strings of special tokens are plain text.  Rows that share an id count as
    documents of their own.

    Returns two tables.  Documents: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is in as many documents as any pair of its a id),
    ``count_sum`` (over links, the number of documents that hold the pair) and
    ``groups_sha256``.  Pairs: ``a``, ``b``, ``count`` and ``best``.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "alignment")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _index(byte_file, piece_file), BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    postings = blocks.where("pair is not null")
    pieces = len(tokenizer_pair(byte_file, piece_file).vocabulary[1].sizes)
    counts = postings.groupBy("pair").agg(F.sum("n_docs").alias("count")).withColumn(
        "a", F.expr(f"pair div {pieces}"))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts.join(most, "a").select(
        "pair", "a", (F.col("pair") % pieces).alias("b"), "count",
        (F.col("count") == F.col("most")).alias("best")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    scores = (postings.select("block", "pair", "documents", "planes")
              .join(pairs.select("pair", "count", "best"), "pair")
              .groupBy("block").applyInArrow(_return_scores,
                                             "block long, slot int, n_best long, count_sum long"))
    none = F.lit(0).cast("long")
    return (blocks.where("pair is null").join(scores, ["block", "slot"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"), pairs.drop("pair"))
