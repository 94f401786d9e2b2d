"""Files of token ids: frequency-ranked, byte-aligned, in document order.

Ids are replaced by their rank in the whole corpus, so frequent ids need one
byte.  A block keeps the bytes of all its ranks in ``data``; ``control`` holds
two bits for each rank, its number of bytes less one.  Blocks are rows of
Parquet files, which Spark writes to any shared store and commits as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm import subwords
from meterflow.llm import textbytes as tb

BLOCK_SCHEMA = ("part int, before long, n_ids long, doc_ids array<long>, lengths array<long>, "
                "control binary, data binary")
#: Bytes of the four ranks that a control byte describes.
WIDTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of ranks."""
    raw = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    width = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = width - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), raw[np.arange(4) < width[:, None]].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``encode_ranks`` turned into these bytes."""
    width = WIDTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    ends = np.cumsum(width)
    values = np.frombuffer(data + bytes(3), np.uint8).astype(np.uint32)
    starts = ends - width
    ranks = values[starts]
    for more in range(1, int(width.max(initial=1))):
        wide = np.flatnonzero(width > more)
        ranks[wide] |= values[starts[wide] + more] << np.uint32(8 * more)
    return ranks


def count_ids(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """How often each id occurs in all texts: ``id`` and ``n``."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = subwords.encoder(tokenizer_file, special=True)
        total = np.zeros(len(coder.id_bytes), np.int64)
        for batch in batches:
            for i, j in tb.row_ranges(batch.column(0)):
                ids, _ = coder.encode(batch.column(0).slice(i, j - i))
                total += np.bincount(ids, minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])

    return (docs.select("text").mapInArrow(task, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Write all texts' ids, each followed by ``end_id``, to ``folder`` by ascending ``doc_id``.

    A null or empty text has only the end id.  Documents without an id come
    first; those with equal ids stand next to each other.  ``folder/ranks``
    holds the ids by rank, at most one row for each entry of the vocabulary.
    """
    spark = docs.sparkSession
    counts = count_ids(docs, tokenizer_file).collect()
    by_rank = [end_id] + [r.id for r in sorted(counts, key=lambda r: (-r.n, r.id))
                          if r.id != end_id]
    spark.createDataFrame(pa.table({"rank": range(len(by_rank)), "id": by_rank})
                          ).coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(max(by_rank) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        coder = subwords.encoder(tokenizer_file, special=True)
        for batch in batches:
            for i, j in tb.row_ranges(batch.column(1)):
                own = batch.slice(i, j - i)
                ids, bounds = coder.encode(own.column(1))
                ranks = np.insert(rank_of[ids], bounds[1:], rank_of[end_id])
                control, data = encode_ranks(ranks)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "before": before, "n_ids": len(ranks),
                    "doc_ids": own.column(0).to_pylist(),
                    "lengths": (np.diff(bounds) + 1).tolist(), "control": control, "data": data,
                }], _block_kind())
                before += len(ranks)

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(task, BLOCK_SCHEMA)
     .write.option("compression", "zstd").parquet(f"{folder}/blocks"))


def _block_kind() -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                      ("doc_ids", longs), ("lengths", longs),
                      ("control", pa.binary()), ("data", pa.binary())])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of ``folder``, decoded from its blocks.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids``, little-endian unsigned 32-bit integers with the end id.
    """
    ranks = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toArrow()
    id_of = ranks.column("id").to_numpy().astype("<u4")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = id_of[decode_ranks(row["control"], row["data"], row["n_ids"])]
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(ends), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + starts),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([ids[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()),
                ], ["part", "doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row for each written partition, so the running total is small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")))
    rows = blocks.mapInArrow(task, "part int, doc_id long, start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")
