"""Pack tokenised documents into training sequences of a fixed capacity."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from meterflow.llm import subwords
from meterflow.llm import textbytes as tb

#: Text bytes that a task encodes in one go; what it needs besides is some 40 times as much.
_ENCODED = 1 << 20
PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                "offset long, ids binary")


def near_equal_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A window for each size, so that no window's sum exceeds ``capacity``.

    Starts from the fewest windows that could hold everything and adds one
    whenever the fullest is over capacity.
    """
    count = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = differencing(sizes, count)
        most = np.bincount(window, weights=sizes, minlength=count).max(initial=0)
        if most <= capacity:
            return window
        count += max(1, int((most - capacity) * count / capacity / 4))


def differencing(sizes: np.ndarray, count: int) -> np.ndarray:
    """Multiway Karmarkar-Karp: a window from 0 to ``count`` - 1 for each size.

    Every size begins as a partial partition with one filled window.  The two
    partitions with the largest difference between their fullest and emptiest
    windows are merged, fullest onto emptiest, until one partition is left.
    """
    if count == 1 or not len(sizes):
        return np.zeros(len(sizes), np.int64)
    # A partition: loads of its filled windows, falling, and the tree node of each.
    left, right = [-1] * len(sizes), [-1] * len(sizes)
    heap = [(-int(x), i, np.array([x], np.int64), np.array([i])) for i, x in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        _, _, a, own = heapq.heappop(heap)
        _, tie, b, more = heapq.heappop(heap)
        both = max(0, len(a) + len(b) - count)  # windows filled on either side
        onto = slice(len(a) - both, len(a))
        nodes = np.arange(made, made + both)
        left.extend(own[onto].tolist())
        right.extend(more[len(b) - both:][::-1].tolist())
        made += both
        loads = np.concatenate([a[:len(a) - both], a[onto] + b[len(b) - both:][::-1],
                                b[:len(b) - both]])
        node = np.concatenate([own[:len(a) - both], nodes, more[:len(b) - both]])
        order = np.argsort(-loads, kind="stable")
        loads, node = loads[order], node[order]
        spread = int(loads[0] - (loads[-1] if len(loads) == count else 0))
        heapq.heappush(heap, (-spread, tie, loads, node))
    window = np.full(made, -1)
    window[heap[0][3]] = np.arange(len(heap[0][3]))
    for node in range(made - 1, len(sizes) - 1, -1):
        window[left[node]] = window[right[node]] = window[node]
    return window[:len(sizes)]


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
         longest_cut: int = 512, windows: int = 128) -> DataFrame:
    """Cut documents into pieces and fill sequences of at most ``capacity`` ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A
    document's ids are those of its text and then ``end_id``; a null or empty
    text has only that one.  As many full sequences as a document fills are
    cut from its start.  What remains is cut into pieces of at most
    ``longest_cut`` ids, gathered until about ``windows`` sequences are full,
    and dealt to near-equal windows by multiway differencing.  Each task packs
    the documents it reads, so nothing is shuffled and a lost task is repeated
    alone.  Rows with equal or null ids are packed like any others.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence
    and ``ids`` (little-endian unsigned 32-bit integers).
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple] = []
        waiting = 0
        for batch in batches:
            for i, j in tb.row_ranges(batch.column(1), _ENCODED):
                full: list[tuple] = []
                for doc, ids in _documents(batch.slice(i, j - i), tokenizer_file, end_id):
                    whole = len(ids) // capacity * capacity
                    for start in range(0, whole, capacity):
                        full.append((doc, start, capacity, len(ids), sequence, 0,
                                     ids[start:start + capacity].tobytes()))
                        sequence += 1
                    for start in range(whole, len(ids), longest_cut):
                        part = ids[start:start + longest_cut]
                        held.append((doc, start, len(part), len(ids), part.tobytes()))
                        waiting += len(part)
                    if waiting >= windows * capacity:
                        rows, sequence = _fill(held, capacity, sequence)
                        full += rows
                        held, waiting = [], 0
                if full:
                    yield _rows(full)
        if held:
            yield _rows(_fill(held, capacity, sequence)[0])
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(task, PIECE_SCHEMA)


def _documents(batch: pa.RecordBatch, tokenizer_file: str, end_id: int):
    ids, bounds = subwords.encoder(tokenizer_file, special=True).encode(batch.column(1))
    for k, doc in enumerate(batch.column(0).to_pylist()):
        yield doc, np.append(ids[bounds[k]:bounds[k + 1]], ids.dtype.type(end_id)).astype("<u4")


def _fill(pieces: list[tuple], capacity: int, sequence: int) -> tuple[list[tuple], int]:
    window = near_equal_windows(np.array([p[2] for p in pieces]), capacity)
    filled: dict[int, int] = {}
    rows = []
    for (doc, start, length, total, ids), w in zip(pieces, window.tolist()):
        rows.append((doc, start, length, total, sequence + w, filled.get(w, 0), ids))
        filled[w] = filled.get(w, 0) + length
    return rows, sequence + int(window.max()) + 1


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)
