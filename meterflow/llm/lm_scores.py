"""Score every document with a word-frequency baseline and an attention model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm import attention, subwords
from meterflow.llm import textbytes as tb
from meterflow.session import scratch_dir

#: Key of the end of a text among word hashes, which are never 0.
END = 0
#: Words whose counts are broadcast (12 bytes each); the rest are joined.
HEAD_WORDS = 1_000_000
#: The most pairs of ids whose counts are broadcast; the rest are joined.
PAIRS = 2_000_000
#: Parts of the windows; after each, the copies of the attention model are averaged.
ROUNDS = 5
#: The most ids of a text that are scored by one stored row.
STRETCH = 16 * attention.BLOCK
_STEP = pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64(), "gain": pa.float64()}))
_MORE = "array<struct<place: bigint, share: float>>"
_GATHERED = "kind string, a long, b long, n long, ids array<int>"


def _clean(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts end to end with A to Z in lower case and any ASCII white space as a space."""
    data, bounds = tb.flat(texts)
    data = tb.lower_ascii(data)
    return np.where(tb.is_space(data), np.uint8(32), data), bounds


def _gather(docs: DataFrame, tokenizer_file: str, end_id: int, context: int) -> DataFrame:
    """Partial counts of words and of neighbouring ids, and the ids of all texts in stretches."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = subwords.encoder(tokenizer_file)
        words, pairs, held = [], [], 0
        for batch in batches:
            for i, j in tb.row_ranges(batch.column(0)):
                data, bounds = _clean(batch.column(0).slice(i, j - i))
                words += [tb.hashes(data, *tb.words(data, bounds)),
                          np.full(j - i, END, np.uint64)]
                ids, at = coder.encode_bytes(data, bounds)
                row = np.insert(ids.astype(np.int64), np.append(at[:-1], at[1:]), end_id)
                # A text reads: end, its ids, end; the step between two texts isn't one.
                last = np.cumsum(np.diff(at) + 2) - 1
                inner = np.delete(np.arange(len(row) - 1), last[:-1])
                pairs.append(row[inner] << 32 | row[inner + 1])
                yield _stretches(row, last, context)
                held += len(data)
                if held > 1 << 23:
                    yield from (_counts("word", words), _counts("pair", pairs))
                    words, pairs, held = [], [], 0
        if words:
            yield from (_counts("word", words), _counts("pair", pairs))

    return docs.select("text").mapInArrow(task, _GATHERED)


def _counts(kind: str, found: list[np.ndarray]) -> pa.RecordBatch:
    keys, n = np.unique(np.concatenate(found), return_counts=True)
    if kind == "pair":
        a, b = keys >> 32, keys & 0xFFFFFFFF
    else:
        a, b = keys.view(np.int64), np.zeros(len(keys), np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array([kind]).take(pa.array(np.zeros(len(n), np.int64))), pa.array(a), pa.array(b),
         pa.array(n), pa.nulls(len(n), pa.list_(pa.int32()))], ["kind", "a", "b", "n", "ids"])


def _stretches(row: np.ndarray, last: np.ndarray, context: int) -> pa.RecordBatch:
    """All texts in stretches, each with up to ``context`` ids before it; ``a`` says how many."""
    first = np.append(0, last[:-1] + 1)
    parts = -(-(last - first) // STRETCH)
    ahead = tb.runs(np.zeros(len(parts), np.int64), parts) * STRETCH
    start, before = np.repeat(first, parts) + ahead, np.minimum(ahead, context)
    sizes = np.minimum(start + STRETCH, np.repeat(last, parts)) + 1 - start + before
    bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
    ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(row[tb.runs(start - before, sizes)].astype(np.int32)))
    none = pa.nulls(len(ids), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(["text"] * len(ids)), pa.array(before), none, none, ids],
                                      ["kind", "a", "b", "n", "ids"])


def _padded(stretches: pa.RecordBatch, context: int) -> tuple[np.ndarray, np.ndarray]:
    """The stretches' ids end to end and how many each has, with -1 outside their text.

    Each has ``context`` ids before those scored, whose number is filled up to whole blocks.
    """
    ids, before = stretches.column("ids"), stretches.column("a").to_numpy()
    row, sizes = ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(np.int64)
    stop = np.cumsum(sizes)
    lengths = context + -(-(sizes - before - 1) // attention.BLOCK) * attention.BLOCK + 1
    place = tb.runs(stop - sizes + before - context, lengths)
    inside = (place >= np.repeat(stop - sizes, lengths)) & (place < np.repeat(stop, lengths))
    return np.where(inside, row.take(place, mode="clip"), np.int32(-1)), lengths


def _windows(stretches: DataFrame, context: int) -> DataFrame:
    """Windows that score each id of the stretches once.

    They repeat most of their neighbours' ids, so they are cut when they are read, not stored.
    """
    block = attention.BLOCK
    return (stretches.withColumn("at", F.explode(F.expr(f"sequence(0, size(follows) - 1, {block})")))
            .select(F.slice("ids", F.col("at") + 1, context + block + 1).alias("ids"),
                    F.slice("follows", F.col("at") + 1, block).alias("follows"),
                    F.expr(f"transform(filter(more, m -> m.place >= at and m.place < at + {block}), "
                           "m -> struct(m.place - at as place, m.share as share))").alias("more")))


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Lists of those lengths, one after another."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.array(values))


def _table(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _least_kept(counts: DataFrame, most: int) -> int:
    """The least ``n`` that at most ``most`` rows of ``counts`` reach."""
    held, bound = 0, (1 << 63) - 1
    sizes = counts.groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(
        F.count("*").alias("rows"), F.min("n").alias("n")).collect()
    for r in sorted(sizes, key=lambda r: -r.step):
        held += r.rows
        if held > most:
            break
        bound = r.n
    return bound


def score_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 50256,
                    context: int = attention.CONTEXT) -> DataFrame:
    """Score all texts by models learned from those that aren't held out.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; other columns are ignored.
    Texts count in lower case (A to Z), null ones as empty.  The baseline takes
    the chance of each word, and of the text's end, from its count in the training
    texts plus one.  The attention model reads subword ids (see ``attention``),
    with frequencies and weights from all training texts: each of their ids is
    learned from once.  It looks at ``context`` ids or more before each.

    Words and pairs of ids are looked up in broadcast tables of the most frequent;
    all others are joined, so there may be any number of them.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` and ``score``, both log10.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "language-model")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce("held_out", F.lit(False)).alias("held_out"))
    _gather(docs.where("not held_out"), tokenizer_file, end_id, context).write.option(
        "compression", "zstd").parquet(f"{folder}/gathered")
    gathered = spark.read.parquet(f"{folder}/gathered")
    count = lambda kind, *keys: gathered.where(F.col("kind") == kind).groupBy(*keys).agg(
        F.sum("n").alias("n"))
    count("word", "a").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    head = words.where(F.col("n") >= _least_kept(words, HEAD_WORDS)).toArrow()
    count("pair", "a", "b").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    counts, total_after = (_by_id(pairs, k, tokenizer_file) for k in "ba")
    counts[end_id] = max(1, counts[end_id])
    least = _least_kept(pairs, PAIRS)
    often, rare = pairs.where(F.col("n") >= least).toArrow(), pairs.where(F.col("n") < least)
    complete = rare.isEmpty()
    often = spark.sparkContext.broadcast(
        attention.Pairs(*(often.column(k).to_numpy() for k in "abn"), total_after))
    _with_shares(gathered.where("kind = 'text'"), often, None if complete else rare, folder,
                 context).write.option("compression", "zstd").parquet(f"{folder}/stretches")
    model = _fit(_windows(spark.read.parquet(f"{folder}/stretches"), context), counts, context)
    table = tb.HashTable(len(head) + 1)
    keys = head.column("a").to_numpy().view(np.uint64)
    n = np.zeros(len(table.keys), np.float32)
    n[table.add(keys[keys != END])] = head.column("n").to_numpy()[keys != END]
    ends = words.where(F.col("a") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shared = spark.sparkContext.broadcast((table, n, model))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = subwords.encoder(tokenizer_file)
        table, n, model = shared.value
        row = TaskContext.get().partitionId() << 40
        for whole in batches:
            for i, j in tb.row_ranges(whole.column(1)):
                batch = whole.slice(i, j - i)
                data, bounds = _clean(batch.column(1))
                starts, stops = tb.words(data, bounds)
                keys = tb.hashes(data, starts, stops)
                slot, found = table.find(keys)
                before = np.searchsorted(starts, bounds)
                sums = lambda x: np.diff(np.append(0, np.cumsum(x, dtype=np.float64))[before])
                rare_words = keys[~found].view(np.int64)
                places = np.append(0, np.cumsum(~found))[before].astype(np.int32)
                score, begins, *lacking = model.score(
                    often.value, *coder.encode_bytes(data, bounds), end_id)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row + np.arange(j - i)), batch.column(0), batch.column(2),
                    pa.array(np.diff(before) + 1),
                    pa.array(sums(found).astype(np.int64) + int(ends > 0)),
                    pa.array(sums(np.where(found, np.log10(n[slot] + 1), 0)) + np.log10(ends + 1)),
                    pa.array(score), pa.ListArray.from_arrays(pa.array(places), pa.array(rare_words)),
                    _steps(begins, a=lacking[0], b=lacking[1], gain=lacking[2].astype(np.float64))
                    if not complete else pa.nulls(j - i, _STEP),
                ], ["row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "rare", "steps"])
                row += j - i

    docs.select("doc_id", "text", "held_out").mapInArrow(
        task, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, logs double, "
              "score double, rare array<long>, steps array<struct<a: long, b: long, gain: double>>").write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    more = (scored.select("row", F.explode("rare").alias("a")).join(words, "a")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest")))
    if not complete:
        steps = (scored.select("row", F.explode("steps").alias("s")).select("row", "s.*")
                 .join(rare, ["a", "b"]).groupBy("row")
                 .agg(F.sum(F.log10(1 + F.col("gain") * F.col("n"))).alias("raised")))
        scored = scored.join(steps, "row", "left").withColumn(
            "score", F.col("score") + F.coalesce("raised", F.lit(0.0)))
    all_logs = F.col("logs") + F.coalesce("rest", F.lit(0.0))
    return scored.drop("rare").join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (all_logs - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1)))).alias("base_score"),
        "score")


def _by_id(pairs: DataFrame, side: str, tokenizer_file: str) -> np.ndarray:
    """How many of all pairs have each id on that side."""
    counts = np.zeros(len(subwords.encoder(tokenizer_file).id_bytes), np.int64)
    sums = pairs.groupBy(side).agg(F.sum("n").alias("n")).toArrow()  # at most one row for each id
    counts[sums.column(side).to_numpy()] = sums.column("n").to_numpy()
    return counts


def _steps(bounds: np.ndarray, **columns: np.ndarray) -> pa.ListArray:
    """Lists of steps between ids, cut at ``bounds``."""
    items = pa.StructArray.from_arrays([pa.array(x) for x in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), items)


def _with_shares(stretches: DataFrame, often: Broadcast, rare: DataFrame | None,
                 folder: str, context: int) -> DataFrame:
    """All stretches with the share of each scored id after the one before it, not counting itself.

    ``more`` has the places and shares of pairs that aren't in ``often``.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in (whole.slice(i, 256) for whole in batches for i in range(0, len(whole), 256)):
            ids, lengths = _padded(batch, context)
            scored = lengths - context - 1
            at = tb.runs(np.cumsum(lengths) - scored - 1, scored)
            first, then = np.maximum(ids[at], 0), np.maximum(ids[at + 1], 0)
            share, found = often.value.share(first, then, left_out=1)
            lacking = np.flatnonzero(~found & (ids[at] >= 0) & (ids[at + 1] >= 0))
            bounds = np.searchsorted(lacking, np.append(0, np.cumsum(scored)))
            a, b = first[lacking].astype(np.int64), then[lacking].astype(np.int64)
            place = tb.runs(np.zeros(len(scored), np.int64), scored)[lacking]
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(len(batch))), _lists(ids, lengths), _lists(share, scored),
                _steps(bounds, a=a, b=b, place=place, total=often.value.total[a])],
                ["row", "ids", "follows", "steps"])
            row += len(batch)

    found = stretches.select("a", "ids").mapInArrow(
        task, "row long, ids array<int>, follows array<float>, "
              "steps array<struct<a: long, b: long, place: long, total: long>>")
    if rare is None:
        return found.select("ids", "follows", F.expr(f"cast(null as {_MORE})").alias("more"))
    found.write.option("compression", "zstd").parquet(f"{folder}/looked-up")
    found = stretches.sparkSession.read.parquet(f"{folder}/looked-up")
    share = ((F.col("n") - 1) / F.greatest(F.col("total") - 1, F.lit(1))).cast("float")
    more = (found.select("row", F.explode("steps").alias("s")).select("row", "s.*")
            .join(rare.where("n > 1"), ["a", "b"]).groupBy("row")
            .agg(F.collect_list(F.struct("place", share.alias("share"))).alias("more")))
    return found.join(more, "row", "left").select("ids", "follows", "more")


def _shares(batch: pa.RecordBatch) -> np.ndarray:
    """The shares in ``follows``, with those of ``more`` put in their places."""
    share, more = _table(batch.column("follows")), batch.column("more")
    if more.null_count < len(more):
        items = more.flatten()
        share = share.copy()
        share[pc.list_parent_indices(more).to_numpy(),
              items.field("place").to_numpy()] = items.field("share").to_numpy()
    return share


def _fit(windows: DataFrame, counts: np.ndarray, context: int) -> attention.Model:
    """Learn from each window once, a part of them at a time: each task follows the gradient
    over its own, then means are taken."""
    model = attention.start(counts, context)
    cut = 1 << 16
    drawn = F.floor(F.rand(ROUNDS) * ROUNDS)
    for number in range(ROUNDS):
        shared = windows.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen, held = shared.value.copy(), 0, 0
            random = np.random.default_rng([number, TaskContext.get().partitionId()])
            for batch in batches:
                order = random.permutation(len(batch))
                seen += own.learn(_table(batch.column(0))[order], _shares(batch)[order])
                held += len(batch)
            if held:
                sums = own.sums(seen, held)
                bodies = [sums[i:i + cut].tobytes() for i in range(0, len(sums), cut)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(bodies)), pa.int32()),
                                                  pa.array(bodies, pa.binary())], ["part", "body"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                for body in batch.column("body"):
                    total = total + np.frombuffer(body.as_buffer(), "f4").astype(np.float64)
                part = batch.column("part")[:1]
            yield pa.RecordBatch.from_arrays([part, pa.array([total.tobytes()], pa.binary())],
                                             ["part", "body"])

        sums = windows.where(drawn == number).mapInArrow(learn, "part int, body binary").groupBy("part").applyInArrow(
            add, "part int, body binary").collect()
        if sums:
            model.merge(np.concatenate([np.frombuffer(r.body) for r in sorted(sums)]))
        shared.unpersist()
    return model
