"""Remove passages that occur earlier in the corpus, found by sorting suffixes in blocks.

The suffixes of all texts are too many to sort at once.  They are dealt to
buckets by what they begin with, and one bucket is sorted at a time, a few bytes
of each suffix at once.  A suffix that is alone with its first bytes has its place
and needn't be read further.  Of others, the bytes in which all agree are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm import textbytes as tb

#: Text bytes whose suffixes make up a bucket, on average.
BUCKET_BYTES = 1 << 23
#: Suffixes sorted together; a bucket has more only if they all begin alike.
SORTED_AT_ONCE = 1 << 19
_BLOCK = 1 << 19
_GRAM = 20
_WHERE = (1 << 20) - 1
_FACTOR = 0x9E3779B97F4A7C15 | 1


def repeated(text: np.ndarray, starts: np.ndarray, order: np.ndarray, width: int,
             group: np.ndarray | None = None) -> np.ndarray:
    """Whether the ``width`` bytes at each start also stand at one of lower ``order``.

    With ``group``, numbers from 0 on, only suffixes of one group are compared.
    """
    padded = np.append(text, np.zeros(width + 8, np.uint8))
    word = np.ndarray(len(text) + width, ">u8", padded, strides=(1,)).astype(np.uint64)

    def ahead(at, depth):
        """Eight bytes from each depth on; those beyond ``width`` are 0."""
        beyond = (8 * np.maximum(depth + 8 - width, 0)).astype(np.uint64)
        return word[at + depth] >> beyond << beyond

    out = np.zeros(len(starts), bool)
    own, depth = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    group = depth if group is None else group
    while len(own):
        # Groups are in order and agree up to their depth: sort each by as many bytes as fit a number.
        more = min(7, (64 - int(group.max()).bit_length()) // 8)
        lead = (group.astype(np.uint64) << np.uint64(8 * more)) | (
            ahead(starts[own], depth) >> np.uint64(64 - 8 * more))
        by = np.argsort(lead)
        lead = lead[by]
        fresh = np.append(True, lead[1:] != lead[:-1])
        shared = ~(fresh & np.append(fresh[1:], True))  # a suffix alone in its group has its place
        by, fresh = by[shared], fresh[shared]
        if not len(by):
            break
        own, depth = own[by], np.minimum(depth[by] + more, width)
        first, group = np.flatnonzero(fresh), np.cumsum(fresh) - 1
        at, head = starts[own], starts[own[first]][group]
        left = np.flatnonzero(depth < width)
        while len(left):
            left = left[ahead(at[left], depth[left]) == ahead(head[left], depth[left])]
            depth[left] += 8
            left = left[depth[left] < width]
        equal = depth >= width  # these are the same as the first of their group
        least = np.minimum.reduceat(np.where(equal, order[own], order.max()), first)[group]
        out[own[equal]] = (order[own] > least)[equal]
        depth = np.minimum.reduceat(depth, first)[group]
        own, depth, group = own[~equal], depth[~equal], group[~equal]
    return out


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _FACTOR, np.uint64), np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def runs_of_suffixes(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes that belong in one bucket: start, number, key, again.

    The key is the least hash among the short strings within a suffix's first
    ``width`` bytes.  Equal beginnings have equal keys, and so do most neighbours.
    ``again`` tells whether that string occurs in the run more than once; only then
    can the run itself repeat a beginning.  Suffixes shorter than ``width`` are left out.
    """
    sizes = np.diff(bounds)
    long = sizes >= width
    if not long.any():
        return (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))
    gram = min(_GRAM, width)
    up, down = _powers(_BLOCK + 2 * width)
    if len(data) > len(up):
        raise ValueError(f"at most {len(up)} bytes at a time")
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    least = (sums[gram:] - sums[:-gram]) * down[:len(data) - gram + 1]
    least ^= least >> np.uint64(32)
    least *= np.uint64(0xD6E8FEB86659FD93)
    # The lower bits tell where the hash lies, so that the leftmost of equal ones is least.
    least = (least & ~np.uint64(_WHERE)) | np.arange(len(least), dtype=np.uint64)
    span, have = width - gram + 1, 1
    while have < span:
        more = min(have, span - have)
        least = np.minimum(least[:-more], least[more:])
        have += more
    edge = np.zeros(len(data) + 1, np.int8)
    begins = bounds[:-1][long]
    np.add.at(edge, begins, 1)
    np.add.at(edge, begins + sizes[long] - width + 1, -1)
    counts = np.cumsum(edge[:len(least)], dtype=np.int8) > 0
    moved = np.append(True, least[1:] != least[:-1])
    moved[begins] = True
    least >>= np.uint64(_WHERE.bit_length())
    fresh = np.append(True, least[1:] != least[:-1])
    fresh[begins] = True
    starts = np.flatnonzero(fresh & counts)
    number, moves = (np.diff(np.append(before[starts], before[-1])) for before in (
        np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(moved & counts))))
    return starts, number, least[starts], moves > 1


def _order(doc: np.ndarray, twin: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Ranks of places in the corpus; the same place has the same rank."""
    by = np.lexsort((start, twin, doc))
    moved = np.ones(len(by), bool)
    moved[1:] = ((np.diff(doc[by]) != 0) | (np.diff(twin[by]) != 0) | (np.diff(start[by]) != 0))
    out = np.empty(len(by), np.int64)
    out[by] = np.cumsum(moved)
    return out


def _copies(text: np.ndarray, begins: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which of the stretches, laid end to end, equal one of lower order byte by byte."""
    sizes = np.diff(begins)
    hashed = tb.hashes(text, begins[:-1], begins[1:])
    by = np.lexsort((order, hashed))
    fresh = np.append(True, hashed[by][1:] != hashed[by][:-1])[:len(by)]
    first = np.empty(len(by), np.int64)
    first[by] = by[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    maybe = np.flatnonzero((order[first] < order) & (sizes[first] == sizes))
    out = np.zeros(len(by), bool)
    for i in range(0, len(maybe), 1 << 15):
        part = maybe[i:i + (1 << 15)]
        differs = (text[tb.runs(begins[part], sizes[part])]
                   != text[tb.runs(begins[first[part]], sizes[part])])
        out[part] = np.add.reduceat(differs, np.cumsum(sizes[part]) - sizes[part]) == 0
    return out


def _deal(width: int, buckets: int):
    """Task that sends runs of suffixes to their buckets, copies within it without their text."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i, j in tb.row_ranges(batch.column("text"), _BLOCK):
                rows = batch.slice(i, j - i)
                data, bounds = tb.flat(rows.column("text"))
                doc, twin = (rows.column(c).to_numpy() for c in ("doc", "twin"))
                for skip in range(0, max(len(data), 1), _BLOCK):  # only a long text has several
                    part = data[skip:skip + _BLOCK + width - 1]
                    ends = bounds if j - i > 1 else np.array([0, len(part)])
                    start, number, key, again = runs_of_suffixes(part, ends, width)
                    row = np.searchsorted(ends, start, "right") - 1
                    sizes = number + width - 1
                    held.append((key, again, doc[row], twin[row], start - ends[row] + skip, number, sizes,
                                 part[tb.runs(start, sizes)]))
                    size += len(part)
                if size >= BUCKET_BYTES:
                    yield from _blobs(held, buckets)
                    held, size = [], 0
        if held:
            yield from _blobs(held, buckets)

    return task


def _blobs(held: list[tuple], buckets: int) -> Iterator[pa.RecordBatch]:
    key, again, doc, twin, start, number, sizes, text = map(np.concatenate, zip(*held))
    if not len(key):
        return
    begins = np.append(0, np.cumsum(sizes))
    sizes = np.where(_copies(text, begins, _order(doc, twin, start)), 0, sizes)
    bucket = ((key >> np.uint64(12)) % np.uint64(buckets)).astype(np.int64)
    by = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.append(True, np.diff(bucket[by]) != 0)).tolist() + [len(by)]
    packed = pa.ipc.IpcWriteOptions(compression="zstd")
    small = pa.Codec("zstd", 3)
    numbers, blobs = [], []
    for a, b in zip(cuts[:-1], cuts[1:]):
        own = by[a:b]
        rows = pa.record_batch({
            "key": (key[own] & np.uint64(0xFFFFFFFF)).astype(np.uint32), "doc": doc[own],
            "twin": twin[own].astype(np.uint32), "start": start[own],
            "number": number[own].astype(np.int32), "size": sizes[own].astype(np.int32),
            "again": again[own].astype(np.uint8)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=packed) as out:
            out.write_batch(rows)
        numbers.append(int(bucket[own[0]]))
        blobs.append((sink.getvalue().to_pybytes(),
                      small.compress(text[tb.runs(begins[own], sizes[own])].tobytes(), asbytes=True),
                      int(sizes[own].sum())))
    rows, texts, lengths = zip(*blobs)
    yield pa.record_batch({"bucket": pa.array(numbers, pa.int32()), "runs": pa.array(rows, pa.binary()),
                           "text": pa.array(texts, pa.binary()), "length": pa.array(lengths, pa.int64())})


def _sort_bucket(width: int):
    """Task that finds the suffixes of one bucket whose beginning occurs earlier."""
    def task(bucket: pa.Table) -> pa.Table:
        runs = pa.concat_tables(pa.ipc.open_stream(x.as_buffer()).read_all() for x in bucket["runs"])
        key, doc, twin, start, number, size, again = (
            runs[c].to_numpy().astype(np.int64)
            for c in ("key", "doc", "twin", "start", "number", "size", "again"))
        text = np.concatenate([np.frombuffer(pa.decompress(t.as_buffer(), n.as_py(), "zstd"), np.uint8)
                               for t, n in zip(bucket["text"], bucket["length"])])
        begins = np.cumsum(size) - size
        order = _order(doc, twin, start)
        found = [(doc[size == 0], twin[size == 0], start[size == 0], (start + number)[size == 0])]
        own = np.flatnonzero(size > 0)
        own = own[np.argsort(key[own], kind="stable")]
        for part in _key_ranges(key, again, number, own):
            part = part[np.argsort(order[part], kind="stable")]
            laid = text[tb.runs(begins[part], size[part])]
            ends = np.append(0, np.cumsum(size[part]))
            copy = _copies(laid, ends, order[part])
            found.append((doc[part[copy]], twin[part[copy]], start[part[copy]],
                          (start + number)[part[copy]]))
            left = np.flatnonzero(~copy)
            left = left[_repeats(key[part[left]], again[part[left]])]
            n = number[part[left]]
            run = np.repeat(part[left], n)
            at = start[run] + tb.runs(np.zeros(len(n), np.int64), n)
            alike = np.unique(key[part[left]], return_inverse=True)[1]
            hit = repeated(laid, tb.runs(ends[left], n), _order(doc[run], twin[run], at), width,
                           np.repeat(alike, n))
            run, at = run[hit], at[hit]
            new = np.append(True, (np.diff(run) != 0) | (np.diff(at) != 1))[:len(at)]
            last = np.append(new[1:], True)[:len(at)]
            found.append((doc[run[new]], twin[run[new]], at[new], at[last] + 1))
        doc, twin, start, stop = map(np.concatenate, zip(*found))
        return pa.table({"doc": doc, "twin": twin, "start": start, "stop": stop + width - 1})

    return task


def _repeats(key: np.ndarray, again: np.ndarray) -> np.ndarray:
    """Which runs can hold a repeated beginning: alone, or with others of their key."""
    _, which, count = np.unique(key, return_inverse=True, return_counts=True)
    return (count[which] > 1) | (again > 0)


def _key_ranges(key: np.ndarray, again: np.ndarray, number: np.ndarray,
                own: np.ndarray) -> Iterator[np.ndarray]:
    """Parts of ``own``, which is sorted by key, that split no key; runs without repeats are dropped."""
    own = own[_repeats(key[own], again[own])]
    fresh = np.flatnonzero(np.append(True, np.diff(key[own]) != 0)[:len(own)])
    before = np.append(0, np.cumsum(number[own]))[fresh]
    cut = fresh[np.flatnonzero(np.diff(before // SORTED_AT_ONCE, prepend=-1))]
    for a, b in zip(cut, np.append(cut[1:], len(own))):
        yield own[a:b]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as short as they get, as they are shuffled next."""
    small = pa.Codec("zstd", 3)
    for batch in batches:
        texts = [(t.as_py() or "").encode() for t in batch.column("text")]
        yield batch.drop_columns("text").append_column(
            "packed", pa.array([small.compress(t, asbytes=True) for t in texts], pa.binary())).append_column(
            "size", pa.array(map(len, texts), pa.int64()))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, size, cuts in zip(batch.column("packed"), batch.column("size").to_pylist(),
                                    batch.column("cuts").to_pylist()):
            text = pa.decompress(text.as_buffer(), size, "zstd", asbytes=True)
            spans: list[list[int]] = []
            for cut in sorted((c["start"], c["stop"]) for c in cuts or ()):
                if spans and cut[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], cut[1])
                else:
                    spans.append(list(cut))
            kept, at = [], 0
            for a, b in spans:
                kept.append(text[at:a])
                at = b
            kept = b"".join([*kept, text[at:]])
            out.append((len(text), len(text) - len(kept), spans, kept))
        sizes, removed, spans, kept = zip(*out) if out else ((), (), (), ())
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "spans": pa.array([[{"start": a, "stop": b} for a, b in s] for s in spans],
                              pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
            "kept": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame, width: int = 100) -> DataFrame:
    """Take out every byte covered by a ``width``-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in the
    same one.  Strings are judged on the texts as given, as UTF-8, and never
    cross documents.  A null text is empty.  Documents without an id come first.
    Of documents that share an id, the order follows their texts' checksum; rows
    equal in both count as one document and get the same result.

    Work is bounded by suffix buckets of about ``BUCKET_BYTES`` of text each.  Copies
    within a task's input leave it once, so a passage repeated everywhere sends
    at most one copy per 8 MB of text to its bucket.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` (start and
    stop, in bytes) and ``kept``, the remaining bytes, which may end within a
    character.
    """
    first = -(1 << 63)
    texts = docs.select("doc_id", "text",
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(first)).alias("doc"),
                        F.coalesce(F.crc32("text"), F.lit(0)).alias("twin"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cuts = (texts.select("text", "doc", "twin")
            .mapInArrow(_deal(width, 1 + size // BUCKET_BYTES),
                        "bucket int, runs binary, text binary, length long")
            .groupBy("bucket")
            .applyInArrow(_sort_bucket(width), "doc long, twin long, start long, stop long")
            .groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "stop")).alias("cuts")))
    whole = texts.select("doc_id", "doc", "twin", "text").mapInArrow(
        _packed, f"doc_id {dict(texts.dtypes)['doc_id']}, doc long, twin long, packed binary, size long")
    return whole.join(cuts, ["doc", "twin"], "left").select("doc_id", "packed", "size", "cuts").mapInArrow(
        _without, "doc_id long, n_bytes long, n_removed long, "
                  "spans array<struct<start: long, stop: long>>, kept binary")
