"""Near-duplicate documents by SimHash fingerprints and vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm import textbytes as tb
from meterflow.llm.components import connected_components
from meterflow.llm.sizes import if_small
from meterflow.session import scratch_dir

#: Fingerprints drawn to place the vantage points; all are searched.
SAMPLE = 20_000


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of lower-cased ``text``: bit set if set in over half its shingles' hashes."""
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    stops = ends[-n:]
    digest = xxhash.xxh64_intdigest
    h = np.array([digest(joined[s:e], 42) for s, e in zip(starts[:n].tolist(), stops.tolist())],
                 np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 14):
        part = h[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long with the 64 bits) and ``mark``, a hash, of every whole text.

    Words are runs of anything but ASCII white space, A to Z in lower case.  A
    text with fewer words than ``shingle`` has one shingle of all its words; one
    without words, or null, has fingerprint 0.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in tb.row_ranges(batch.column(1)):
                data, bounds = tb.flat(batch.column(1).slice(i, j - i))
                text = tb.lower_ascii(data).tobytes()
                found = [fingerprint(text[s:e], shingle)
                         for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i),
                     pa.array(np.array(found, np.uint64).view(np.int64)),
                     batch.column(2).slice(i, j - i)],
                    ["doc_id", "fingerprint", "mark"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.xxhash64("text").alias("mark")).mapInArrow(
        task, "doc_id long, fingerprint long, mark long")


@dataclass(frozen=True)
class Tree:
    """A vantage-point tree over the bits in ``mask``; ``nodes`` has (point, radius, near, far)."""

    mask: int
    reach: int
    nodes: tuple[tuple[int, int, int, int], ...]

    def shards(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of ``points`` and the shards that each must be compared in.

        A point goes to either side of a boundary if it lies within ``reach`` of
        it: by the triangle inequality no pair within reach is ever parted.
        """
        todo, at, leaf = [(0, np.arange(len(points)))], [], []
        while todo:
            k, own = todo.pop()
            if k < 0 or not self.nodes:
                at.append(own)
                leaf.append(np.full(len(own), -k))
                continue
            vantage, radius, near, far = self.nodes[k]
            far_off = np.bitwise_count((points[own] ^ np.uint64(vantage)) & np.uint64(self.mask))
            far_off = far_off.astype(np.int64)
            todo.append((near, own[far_off - self.reach <= radius]))
            todo.append((far, own[far_off + self.reach > radius]))
        return np.concatenate(at), np.concatenate(leaf)


def grow(sample: np.ndarray, mask: int, reach: int, leaf: int) -> Tree:
    """A tree whose leaves hold about ``leaf`` of the sampled fingerprints."""
    nodes: list[list[int]] = []
    leaves = 0
    todo = [(sample, None, 0)]
    while todo:
        own, parent, side = todo.pop()
        # The point whose distances to the others spread most parts them best.
        tries = own[:: max(1, len(own) // 8)][:8]
        far_off = np.bitwise_count((own ^ tries[:, None]) & np.uint64(mask)).astype(np.int64)
        best = int(np.argmax(far_off.std(1))) if len(own) else 0
        radius = int(np.median(far_off[best])) if len(own) else 0
        near = far_off[best] <= radius if len(own) else np.zeros(0, bool)
        if near.all() and radius and len(own):
            radius -= 1
            near = far_off[best] <= radius
        if len(own) <= leaf or near.all() or not near.any() or (
                (far_off[best] - reach <= radius).all() and (far_off[best] + reach > radius).all()):
            leaves += 1
            here = -leaves
        else:
            here = len(nodes)
            nodes.append([int(tries[best]), radius, 0, 0])
            todo += [(own[near], here, 2), (own[~near], here, 3)]
        if parent is not None:
            nodes[parent][side] = here
    return Tree(mask, reach, tuple(map(tuple, nodes)))


def forest(sample: np.ndarray, max_bits: int, agree: int, leaf: int) -> list[Tree]:
    """Trees that together bring every pair within ``max_bits`` into a common shard.

    With ``agree`` = 0 it is one tree over all 64 bits.  Otherwise the bits fall
    into ``max_bits + agree`` blocks.  A pair within ``max_bits`` is equal in
    ``agree`` blocks at least, so a tree over each choice of as many blocks finds
    it at distance 0, where no boundary has to be searched from both sides.
    """
    if not agree:
        return [grow(sample, (1 << 64) - 1, max_bits, leaf)]
    edges = np.linspace(0, 64, max_bits + agree + 1).astype(int).tolist()
    blocks = [(1 << e) - (1 << s) for s, e in zip(edges, edges[1:])]
    return [grow(sample, sum(x), 0, leaf) for x in combinations(blocks, agree)]


def stars(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each point of a shard to the smallest one that it reaches there."""
    points = np.unique(points)
    paired = np.zeros(len(points), bool)
    for i in range(0, len(points), 256):
        near = np.bitwise_count(points[i:i + 256, None] ^ points) <= max_bits
        paired[i:i + 256] = near.sum(1) > 1
    left, a, b = points[paired], [], []
    while len(left):
        edge, root, left = left[:1], left[0], left[1:]
        while len(edge) and len(left):
            near = np.zeros(len(left), bool)
            for i in range(0, len(edge), 256):
                near |= (np.bitwise_count(left[:, None] ^ edge[i:i + 256]) <= max_bits).any(1)
            edge, left = left[near], left[~near]
            a.append(edge)
            b.append(np.full(len(edge), root))
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def links(points: DataFrame, max_bits: int = 4, agree: int = 1, shard: int = 2000) -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints that span all groups linked by up to ``max_bits`` bits.

    ``points`` has each fingerprint once.  Trees deal them to shards.  A shard
    with more than ``shard`` of them, as around much-edited copies, is split into
    parts, and every two parts are compared in a task of their own; so no task
    holds a whole group and no pair is missed.
    """
    held = points.select("fingerprint")
    total = held.count()
    share = min(1.0, 2.0 * SAMPLE / max(total, 1))
    drawn = held.sample(share, seed=7).limit(SAMPLE).toArrow().column(0).to_numpy()
    leaf = max(1, int(len(drawn) * min(1.0, shard / 8 / max(total, 1))))
    trees = forest(np.sort(drawn.view(np.uint64)), max_bits, agree, leaf)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for k, tree in enumerate(trees):
                at, leaf = tree.shards(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf * len(trees) + k), pa.array(own[at].view(np.int64))],
                    ["shard", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values = lists.values.to_numpy().view(np.uint64)
            ends = lists.offsets.to_numpy()
            for s, e in zip(ends[:-1], ends[1:]):
                a, b = stars(values[s:e], max_bits)
                if len(a):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    dealt = held.mapInArrow(deal, "shard long, fingerprint long")
    folder = scratch_dir(points.sparkSession, "shards")
    dealt.write.parquet(folder)
    dealt = points.sparkSession.read.parquet(folder)
    parts = (dealt.groupBy("shard").count().where("count > 1")
             .select("shard", F.ceil(F.col("count") / shard).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    met = (dealt.join(parts, "shard").withColumn("own", own)
           .select("shard", "fingerprint", "own",
                   F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
           .groupBy("shard", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
           .agg(F.collect_list("fingerprint").alias("points")))
    return met.select("points").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4,
                    agree: int = 1) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Documents
    are linked if their fingerprints differ in at most ``max_bits`` bits, and a
    group is all that links reach.  Documents without words have fingerprint 0
    and are linked like any others.  ``agree`` sets how finely the search parts
    the fingerprints (see ``forest``); it changes the work, not the result: 1
    suits up to some ten million of them, 2 some billions.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a long) and
    ``component_id``, the smallest id of the group.  Rows without an id belong
    to groups but never name them; a group of only such rows has a null one.
    """
    return _grouped(docs, shingle, max_bits, agree).select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def _grouped(docs: DataFrame, shingle: int, max_bits: int, agree: int) -> DataFrame:
    """``fingerprints`` with the ``first`` row of each one's group: its ``doc_id`` and ``mark``."""
    spark = docs.sparkSession
    folder = scratch_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(folder)
    marked = spark.read.parquet(folder)
    points = marked.groupBy("fingerprint").agg(
        F.min(F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "mark")).alias("least"))
    reached = connected_components(links(points, max_bits, agree)).select(
        F.col("node").alias("fingerprint"), "component")
    points = points.join(reached, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    named = points.groupBy("component").agg(F.min("least").alias("first"))
    groups = points.join(named, "component").select("fingerprint", "first")
    return marked.join(groups, "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each near-duplicate group, with all columns.

    It is that with the smallest ``doc_id``; rows without an id come last.  A hash
    of the text decides between different texts that share an id.
    """
    groups = _grouped(docs, shingle, max_bits, 1)
    first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("mark") == F.col("first.mark"))
    own = docs.alias("own")

    def rows_of(marked: DataFrame, how: str, rows: DataFrame) -> DataFrame:
        same = F.col("own.doc_id").cast("long").eqNullSafe(F.col("other.doc_id")) & (
            F.xxhash64("own.text") == F.col("other.mark"))
        return rows.join(marked.alias("other"), same, how)

    others = if_small(groups.where(~first).select("doc_id", "mark").distinct())
    kept = rows_of(others, "left_anti", own)
    twice = groups.where(first).groupBy("doc_id", "mark").count().where("count > 1").drop("count")
    if twice.isEmpty():
        return kept
    twice = if_small(twice)
    return rows_of(twice, "left_anti", kept).unionByName(
        rows_of(twice, "left_semi", kept).dropDuplicates(["doc_id", "text"]))
