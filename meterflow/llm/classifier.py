"""Judge documents' quality and toxicity by two views that teach each other."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm import textbytes as tb

TARGETS = ("quality", "toxic")
#: Metadata values are hashed to so many features, and sources to so many groups.
ABOUT, GROUPS = 512, 8
_INSIDE = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_SIGNS = np.isin(np.arange(256), [*b"#*$%&|<>!"])
_OPENING = 6  #: bytes; words that share them share a feature


def read_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text features: each text's row and key of different words and openings, and its shape.

    The shape has seven numbers: length, word length, signs, capitals, digits,
    repeats of the word before, and short lines.
    """
    raw, bounds = tb.flat(texts)
    data = tb.lower_ascii(raw)
    starts, ends = tb.words(data, bounds, _INSIDE[data])
    before = np.searchsorted(starts, bounds)
    text = np.repeat(np.arange(len(texts)), np.diff(before))
    words = tb.hashes(data, starts, ends)
    openings = tb.hashes(data, starts, np.minimum(ends, starts + _OPENING)) ^ np.uint64(1 << 40)
    sums = lambda x, at: np.diff(np.append(0, np.cumsum(x, dtype=np.int64))[at])
    n = np.maximum(np.diff(before), 1)
    again = np.append(False, (words[1:] == words[:-1]) & (text[1:] == text[:-1]))[:len(words)]
    shape = np.stack([
        np.log1p(np.diff(before)) / 5, np.diff(bounds) / n / 10, sums(_SIGNS[raw], bounds) / n,
        sums(raw != data, bounds) / n, sums((raw - np.uint8(48)) < 10, bounds) / n,
        sums(again, before) / n, sums(raw == 10, bounds) / n], 1)
    return np.append(text, text), np.append(words, openings), np.minimum(shape, 5).astype("f4")


@dataclass
class View:
    """A logistic model of one view, with the line that calibrates its margin."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.slope * (x @ self.weights[:-1] + self.weights[-1]) + self.shift


def chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, counts: np.ndarray | None = None, decay: float = 1e-4,
        steps: int = 300) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; the last weight is the constant.

    ``counts`` says how many documents each row stands for, by default one.
    """
    counts = np.ones(len(y), "f4") if counts is None else counts.astype("f4")
    total, ones = counts.sum(), (counts * y).sum()
    w = np.zeros(x.shape[1] + 1, "f4")
    w[-1] = np.log((ones + 0.5) / (total - ones + 0.5))
    if not 0 < ones < total:
        return w
    rate = 4 / (1 + np.einsum("ij,ij->i", x, x).mean())
    last = w.copy()
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - last)
        off = (counts * (chance(x @ ahead[:-1] + ahead[-1]) - y)).astype("f4")
        slope = np.append(off @ x / total + decay * ahead[:-1], off.sum() / total)
        last, w = w, ahead - np.float32(rate) * slope
    return w


def limits(margin: np.ndarray, y: np.ndarray, right: float = 0.95, least: int = 20) -> tuple[float, float]:
    """Margins up to which a view may call a document 0, and from which 1.

    Beyond them it has been ``right`` that often on at least ``least`` labelled rows.  It
    never calls a document by the less likely class.
    """
    found = []
    for sign, own in ((1, 1 - y), (-1, y)):
        order = np.argsort(sign * margin, kind="stable")
        good = np.cumsum(own[order]) >= right * np.arange(1, len(y) + 1)
        good[:least - 1] = False
        good[:-1] &= np.diff(margin[order]) != 0  # equal margins are called alike
        ends = np.flatnonzero(good)
        found.append(margin[order[ends[-1]]] if len(ends) else -sign * np.inf)
    return min(float(found[0]), 0.0), max(float(found[1]), 0.0)


class Pair:
    """The two views of one target, trained on labelled rows and on what they told each other."""

    def __init__(self, views: list[np.ndarray], y: np.ndarray):
        labelled = np.flatnonzero(~np.isnan(y))
        #: Every fifth labelled row is kept apart, to find how far a view can be
        #: trusted and how much it counts.
        self.checked, self.learned = labelled[::5], np.setdiff1d(labelled, labelled[::5])
        self.views, self.y = views, y
        self.train([None, None])

    def train(self, told: list[tuple[np.ndarray, np.ndarray, np.ndarray] | None]) -> None:
        """Fit both views; ``told`` has each one's further rows, their labels and counts.

        Together these weigh no more than a third of the labelled rows.
        """
        self.models = []
        for x, more in zip(self.views, told):
            rows, y, counts = x[self.learned], self.y[self.learned], np.ones(len(self.learned))
            if more is not None and more[2].sum():
                share = min(1.0, len(y) / 3 / more[2].sum())
                rows, y = np.concatenate([rows, more[0].astype("f4")]), np.append(y, more[1])
                counts = np.append(counts, share * more[2])
            self.models.append(View(fit(rows, y, counts)))
        self.limits = [limits(m.margin(x[self.checked]), self.y[self.checked])
                       for m, x in zip(self.models, self.views)]

    def join(self) -> tuple[list[View], np.ndarray]:
        """Both views, calibrated, and the weights that join them."""
        y, own = self.y[self.checked], [x[self.checked] for x in self.views]
        for m, x in zip(self.models, own):
            m.slope, m.shift = map(float, fit(m.margin(x)[:, None] / 4, y))
            m.slope /= 4
        joined = fit(np.stack([m.margin(x) for m, x in zip(self.models, own)], 1) / 4, y)
        joined[:2] /= 4
        return self.models, joined


def classify(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000, words: int = 800,
             rounds: int = 3) -> DataFrame:
    """Score every whole document for quality and toxicity.

    ``docs`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``,
    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0, 1 or null); other
    columns are ignored.  One view sees the text: its shape and the ``words``
    words and openings of words that tell most about the labels.  The other sees
    language, source and length.  They are trained on the driver on features of
    at most ``labelled_rows`` labelled documents.  Between ``rounds`` each view labels
    all other documents that it is sure of for the other to learn from; tasks
    sum these up by class and source, so the driver gets as few rows from any corpus.

    Returns one row per input row: ``doc_id``, ``quality`` and ``toxic`` (chances),
    and ``kept``: likely of good quality and not toxic.  Null texts count as
    empty, null metadata as a value of its own.  Without labels every document has
    even chances and is kept.
    """
    spark = docs.sparkSession
    value = lambda name, c: F.concat(F.lit(f"{name} "), F.coalesce(c.cast("string"), F.lit("-")))
    about = F.array(*[(F.crc32(v) % ABOUT).cast("int") for v in (
        value("source", F.col("source")), value("lang", F.col("lang")),
        value("size", F.floor(F.log2(F.col("n_chars") + 1))))])
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", about.alias("about"))
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        *(F.max(F.col(t).cast("int")).alias(t) for t in TARGETS))
    some = known.orderBy(F.xxhash64("doc_id")).limit(labelled_rows)
    drawn = docs.join(F.broadcast(some), "doc_id")

    keys = np.sort(_telling(drawn, words))
    rows = drawn.select("doc_id", "text", "about", *TARGETS).mapInArrow(
        _features(keys), "doc_id long, seen array<int>, shape array<float>, about array<int>, "
                         "quality int, toxic int").toArrow()
    views = [np.hstack([_dense(rows["seen"], len(keys)), _matrix(rows["shape"], 7)]),
             _dense(rows["about"], ABOUT)]
    pairs = [Pair(views, rows[t].to_numpy().astype(float)) for t in TARGETS]
    for _ in range(rounds - 1):
        told = _exchange(docs, rows["doc_id"].to_numpy(), keys, pairs)
        for pair, own in zip(pairs, told):
            pair.train(own)
    shared = spark.sparkContext.broadcast((keys, [pair.join() for pair in pairs]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, models = shared.value
        for batch, seen, about in _read(batches, keys):
            scores = []
            for own, joined in models:
                content, page = _margins(own, len(keys), seen, about)
                scores.append(chance(joined[0] * content + joined[1] * page + joined[2]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(s.astype(float)) for s in scores)], ["doc_id", *TARGETS])

    return docs.mapInArrow(task, "doc_id long, quality double, toxic double").withColumn(
        "kept", (F.col("quality") >= 0.5) & (F.col("toxic") <= 0.5))


def _read(batches: Iterator[pa.RecordBatch], keys: np.ndarray):
    """Ranges of rows with ``doc_id``, ``text`` and ``about``, and both views' features."""
    for whole in batches:
        for i, j in tb.row_ranges(whole.column(1)):
            batch = whole.slice(i, j - i)
            yield batch, _seen(batch.column(1), keys), batch.column(2).flatten().to_numpy().reshape(-1, 3)


def _margins(models: list[View], n_keys: int, seen: tuple[np.ndarray, np.ndarray, np.ndarray],
             about: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    (text, word, shape), (content, page) = seen, models
    w = content.weights
    own = np.bincount(text, weights=w[word], minlength=len(about)) + shape @ w[n_keys:-1] + w[-1]
    # A value counts once, also where two of a row's share a number.
    fresh = np.stack([np.ones(len(about), bool), about[:, 1] != about[:, 0],
                      (about[:, 2] != about[:, 0]) & (about[:, 2] != about[:, 1])], 1)
    other = (page.weights[:-1][about] * fresh).sum(1) + page.weights[-1]
    return content.slope * own + content.shift, page.slope * other + page.shift


def _exchange(docs: DataFrame, labelled: np.ndarray, keys: np.ndarray,
              pairs: list[Pair]) -> list[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """What the views tell each other about all documents but the ``labelled`` ones.

    For each target and pupil: mean features of the documents that its teacher is
    sure of, by class and group of sources, with the class and their number.
    """
    widths = [len(keys) + 7, ABOUT]
    shared = docs.sparkSession.sparkContext.broadcast(
        (np.sort(labelled), keys, [(p.models, p.limits) for p in pairs]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labelled, keys, models = shared.value
        # The last column counts documents.
        sums = [[np.zeros((2 * GROUPS, n + 1)) for n in widths] for _ in models]
        for batch, seen, about in _read(batches, keys):
            text, word, shape = seen
            free = ~np.isin(batch.column(0).fill_null(-1).to_numpy(), labelled)
            for own, (views, bounds) in zip(sums, models):
                for pupil, margin, (low, high) in zip((1, 0), _margins(views, len(keys), seen, about), bounds):
                    one = margin >= high
                    sure = free & (one != (margin <= low))
                    cell = about[:, 0] % GROUPS * 2 + one
                    into = own[pupil]
                    np.add.at(into, (cell[sure], -1), 1)
                    if pupil:
                        for k in range(3):
                            np.add.at(into, (cell[sure], about[sure, k]), 1)
                    else:
                        has = sure[text]
                        np.add.at(into, (cell[text[has]], word[has]), 1)
                        np.add.at(into[:, len(keys):-1], cell[sure], shape[sure])
        for target, own in enumerate(sums):
            for pupil, total in enumerate(own):
                cell, column = np.nonzero(total)
                yield pa.record_batch({
                    "target": np.full(len(cell), target), "pupil": np.full(len(cell), pupil), "cell": cell,
                    "column": column, "total": total[cell, column]})

    place = ["target", "pupil", "cell", "column"]
    found = docs.mapInArrow(task, ", ".join(f"{c} long" for c in place) + ", total double").groupBy(
        *place).agg(F.sum("total").alias("total")).toArrow()  # as many rows as cells have features
    sums = [[np.zeros((2 * GROUPS, n + 1)) for n in widths] for _ in pairs]
    target, pupil, cell, column, total = (found[c].to_numpy() for c in (*place, "total"))
    out = []
    for t, own in enumerate(sums):
        out.append([])
        for v, whole in enumerate(own):
            mine = (target == t) & (pupil == v)
            whole[cell[mine], column[mine]] = total[mine]
            used = np.flatnonzero(whole[:, -1])
            out[t].append((whole[used, :-1] / whole[used, -1:], used % 2, whole[used, -1]))
    return out


def _telling(drawn: DataFrame, most: int) -> np.ndarray:
    """Keys whose presence says most about either label, by their chi-squared value."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in tb.row_ranges(batch.column(0), 1 << 24):
                own = batch.slice(i, j - i)
                text, key, _ = read_text(own.column(0))
                order = np.lexsort((text, key))
                text, key = text[order], key[order]
                fresh = np.append(True, (text[1:] != text[:-1]) | (key[1:] != key[:-1]))[:len(key)]
                text, key = text[fresh], key[fresh]
                kinds, first = np.unique(key, return_index=True)
                marks = [np.ones(j - i, np.int64), *(
                    own.column(k).fill_null(0).to_numpy().astype(np.int64) for k in (1, 2))]
                sums = [np.add.reduceat(m[text], first) if len(first) else first for m in marks]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kinds.view(np.int64)), *map(pa.array, sums)], ["key", "n", *TARGETS])

    labelled = drawn.where(" and ".join(f"{t} is not null" for t in TARGETS))
    total = labelled.agg(F.count("*").alias("n"), *(F.sum(t).alias(t) for t in TARGETS)).first()
    if not total.n:
        return np.zeros(0, np.uint64)
    counts = (labelled.select("text", *TARGETS).mapInArrow(
        task, "key long, n long, quality long, toxic long").groupBy("key")
        .agg(*(F.sum(c).alias(c) for c in ("n", *TARGETS))).where("n >= 5"))
    surplus = [(F.col(t) - F.col("n") * (total[t] / total.n)) ** 2 / F.col("n")
               / max(total[t] / total.n * (1 - total[t] / total.n), 1e-9) for t in TARGETS]
    top = [counts.orderBy(x.desc(), "key").limit(most // 2).select("key") for x in surplus]
    return np.unique(top[0].union(top[1]).toArrow().column(0).to_numpy().view(np.uint64))


def _seen(texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's row and place in ``keys`` of every chosen key that it has, once."""
    text, key, shape = read_text(texts)
    if not len(keys):
        return text[:0], text[:0], shape
    table = tb.HashTable(max(len(keys), 1 << 14))
    place = np.zeros(len(table.keys), np.int64)
    place[table.add(keys)] = np.arange(len(keys))
    slot, found = table.find(key)
    pair = np.unique(text[found] * len(keys) + place[slot[found]])
    return pair // len(keys), pair % len(keys), shape


def _features(keys: np.ndarray):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, (text, word, shape), about in _read(batches, keys):
            ends = np.searchsorted(text, np.arange(len(about) + 1))
            seen = [word[s:e] for s, e in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(seen, pa.list_(pa.int32())),
                pa.array(list(shape), pa.list_(pa.float32())), pa.array(list(about), pa.list_(pa.int32())),
                *batch.columns[3:]], ["doc_id", "seen", "shape", "about", *TARGETS])

    return task


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _dense(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """A row for each list, 1 where it has the column's number."""
    out = np.zeros((len(lists), width + 1), "f4")
    own = lists.combine_chunks()
    sizes = own.value_lengths().to_numpy()
    out[np.repeat(np.arange(len(lists)), sizes), own.flatten().to_numpy()] = 1
    return out[:, :width]
