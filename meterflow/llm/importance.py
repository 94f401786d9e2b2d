"""Draw documents whose words resemble a target collection, by importance resampling."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm import textbytes as tb
from meterflow.llm.sizes import if_small
from meterflow.session import scratch_dir

#: Bytes of words: digits, lower-case letters and everything outside ASCII.
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_BLOCK = 1 << 22


class Interned:
    """An open-addressed table of the different n-grams of one batch.

    Keys are 64-bit xxHashes.  Where two n-grams meet with equal keys, their bytes
    decide, and the later one moves on.  Every slot stores its n-gram's bucket and
    how often it occurs.
    """

    def __init__(self, room: int, buckets: int):
        self.size = 1 << max(8, (2 * room - 1).bit_length())
        self.buckets = buckets
        self.key = np.zeros(self.size, np.uint64)
        self.start = np.zeros(self.size, np.int64)
        self.length = np.full(self.size, -1, np.int32)  # -1: free
        self.bucket = np.zeros(self.size, np.int32)
        self.count = np.zeros(self.size, np.int64)

    def add(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Enter all occurrences, slices of ``text``, and return the slot of each."""
        quick = tb.hashes(text, starts, ends)  # finds most repeats, so few need an xxHash
        _, first, which = np.unique(quick, return_index=True, return_inverse=True)
        odd = np.flatnonzero(~_equal(text, starts, ends - starts, starts[first[which]],
                                     (ends - starts)[first[which]]))
        which[odd] = len(first) + np.arange(len(odd))
        first = np.append(first, odd)
        raw = text.tobytes()
        slots = np.empty(len(first), np.int64)
        starts_, lengths = starts[first], (ends - starts)[first]
        grams = [raw[s:s + n] for s, n in zip(starts_.tolist(), lengths.tolist())]
        keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
        slot = (keys >> np.uint64(64 - self.size.bit_length() + 1)).astype(np.int64)
        left = np.arange(len(first))
        while len(left):
            free = left[self.length[slot[left]] < 0]
            self.key[slot[free]], self.start[slot[free]] = keys[free], starts_[free]
            self.length[slot[free]] = lengths[free]
            at = slot[left]  # of several that took one slot, the last is there now
            same = self.key[at] == keys[left]
            same[same] = _equal(text, starts_[left[same]], lengths[left[same]],
                                self.start[at[same]], self.length[at[same]])
            slots[left[same]] = at[same]
            left = left[~same]
            slot[left] = (slot[left] + 1) & (self.size - 1)
        crc = np.fromiter(map(zlib.crc32, grams), np.uint32, len(grams))
        self.bucket[slots] = crc % self.buckets
        found = slots[which]
        times = np.bincount(which, minlength=len(slots))
        self.count += np.bincount(slots, weights=times, minlength=self.size).astype(np.int64)
        return found


def _equal(text, starts, lengths, others, other_lengths) -> np.ndarray:
    """Whether slices of ``text`` are equal to others, byte by byte."""
    same = lengths == other_lengths
    check = np.flatnonzero(same & (starts != others))
    n = lengths[check].astype(np.int64)
    if len(check):
        differs = text[tb.runs(starts[check], n)] != text[tb.runs(others[check], n)]
        same[check] = np.add.reduceat(differs, np.cumsum(n) - n, dtype=np.int64) == 0
    return same


def _features(texts: pa.Array, longest: int,
              buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, Interned, np.ndarray]]:
    """Row and slot of every n-gram of 1 to ``longest`` words, their table, and the rows' words."""
    data, bounds = tb.flat(texts)
    data = tb.lower_ascii(data)
    starts, ends = tb.words(data, bounds, _WORD[data])
    row = np.searchsorted(bounds, starts, "right") - 1
    sizes = ends - starts
    # Words laid out with one space after each, so that every n-gram is one slice.
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.full(int((sizes + 1).sum()), 32, np.uint8)
    text[tb.runs(begins, sizes)] = data[tb.runs(starts, sizes)]
    table = Interned(longest * len(starts), buckets)
    rows, slots = [], []
    for n in range(longest):
        own = np.flatnonzero(row[:len(row) - n] == row[n:]) if n else np.arange(len(row))
        if len(own):
            slots.append(table.add(text, begins[own], begins[own + n] + sizes[own + n]))
            rows.append(row[own])
    none = [np.zeros(0, np.int64)]
    return (np.concatenate(rows or none), np.concatenate(slots or none), table,
            np.bincount(row, minlength=len(texts)))


def bucket_counts(texts: DataFrame, buckets: int, longest: int = 2) -> np.ndarray:
    """How many n-grams of all whole texts fall into each hash bucket."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for i, j in tb.row_ranges(batch.column(0), _BLOCK):
                table = _features(batch.column(0).slice(i, j - i), longest, buckets)[2]
                used = table.length >= 0
                total += np.bincount(table.bucket[used], weights=table.count[used],
                                     minlength=buckets).astype(np.int64)
        yield pa.record_batch({"bucket": np.arange(buckets), "n": total})

    sums = texts.select("text").mapInArrow(task, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():  # one row for each bucket, whatever the input
        out[bucket] = n
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target, in thousandths of a natural logarithm."""
    many, few = int(raw.sum()) + len(raw), int(target.sum()) + len(raw)
    return np.array([math.floor(1000 * math.log((t + 1) * many / ((s + 1) * few)))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 2) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, their floored mean gain."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in tb.row_ranges(batch.column(1), _BLOCK):
                row, slot, table, words = _features(batch.column(1).slice(i, j - i), longest, len(gains))
                gain = gains[table.bucket]  # one look-up for each slot, then one for each occurrence
                total = np.bincount(row, weights=gain[slot], minlength=j - i).astype(np.int64)
                count = np.bincount(row, minlength=j - i)
                yield pa.record_batch({"doc_id": batch.column(0).slice(i, j - i), "n_words": words,
                                       "n_features": count, "weight": total // np.maximum(count, 1)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        task, "doc_id long, n_words long, n_features long, weight long")


def gumbel(doc_id: Column, seed: int) -> Column:
    """Repeatable noise of a document, in thousandths: the highest sums make a weighted draw."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digits, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents so that their words are spread as in ``target``.

    Both tables have ``text``.  Words are runs of ASCII letters and digits and of
    anything outside ASCII, A to Z in lower case; features are single words and
    pairs of neighbours.  Documents of fewer than ``least_words`` words are never
    drawn.  A null or empty text has no features and weight 0.  Ties go to the
    smaller ``doc_id``, a null one first; rows that share an id share their noise
    and are each drawn or not.

    Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score`` (weight
    plus noise) and ``rank`` among the drawn, from 1, else null.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = weigh(docs, gains).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))
    path = scratch_dir(docs.sparkSession, "weights")  # read three times, so written once
    scored.withColumn("long", F.col("n_words") >= least_words).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    # Scores are whole numbers: count each, and rank documents within theirs only.
    each = if_small(scored.where("long").groupBy("score").agg(F.count("*").alias("n")))
    better = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = each.select(F.lit(True).alias("long"), "score",
                         F.coalesce(F.sum("n").over(better), F.lit(0)).alias("before"))
    drawn = each.agg(F.floor(F.coalesce(F.sum("n"), F.lit(0)) * percent / 100).alias("drawn"))
    place = F.row_number().over(Window.partitionBy("long", "score").orderBy("doc_id", "n_features"))
    rank = F.when(F.col("long"), F.col("before") + place)
    most = drawn.first()[0]
    return (scored.join(before, ["long", "score"], "left")
            .withColumn("rank", rank)
            .select("doc_id", "n_features", "weight", "score",
                    F.when(F.col("rank") <= most, F.col("rank")).alias("rank")))
