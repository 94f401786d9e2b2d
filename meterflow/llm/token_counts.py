"""Token counts of a document's sections, from one encoding of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm import subwords
from meterflow.llm import textbytes as tb

COUNT_SCHEMA = ("doc_id long, section long, start long, end long, n_tokens long, "
                "n_shared long, doc_tokens long")


def owners(bounds: np.ndarray, token_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token, and which tokens reach over a boundary.

    ``bounds`` has the n + 1 places where sections begin and end, ``token_ends``
    the places where tokens end; both tile the same stretch from 0.  A token
    belongs to the section with most of it, and to the first of equal ones.
    """
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(bounds, starts, "right") - 1
    last = np.maximum(np.searchsorted(bounds, token_ends, "left") - 1, first)
    owner, over = first.copy(), np.flatnonzero(last > first)
    if len(over):
        sizes = last[over] - first[over] + 1
        token, section = np.repeat(over, sizes), tb.runs(first[over], sizes)
        share = (np.minimum(token_ends[token], bounds[section + 1])
                 - np.maximum(starts[token], bounds[section]))
        order = np.lexsort((section, -share, token))
        owner[over] = section[order][np.cumsum(sizes) - sizes]
    return owner, last > first


def count_by_section(docs: DataFrame, tokenizer_file: str, separator: str = "\n") -> DataFrame:
    """Count the tokens of every section of every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Sections
    end with ``separator``, one ASCII character that belongs to the section it
    ends, so they tile the text.  Texts are encoded once and whole; a token
    that reaches over a boundary goes to the section with most of its
    characters, to the first if equal.  A document's counts thus add up to its
    tokens.  A null or empty text has one empty section.

    Returns ``doc_id``, ``section`` (from 0), ``start`` and ``end`` (code
    points), ``n_tokens``, ``n_shared`` (those of them that reach over a
    boundary) and ``doc_tokens``.
    """
    mark = separator.encode()
    if len(mark) != 1:
        raise ValueError("separator must be one ASCII character")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = subwords.encoder(tokenizer_file)
        for batch in batches:
            for i, j in tb.row_ranges(batch.column(1)):
                yield _count(batch.slice(i, j - i), coder, mark[0])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        task, COUNT_SCHEMA)


def _count(batch: pa.RecordBatch, coder: subwords.SubwordEncoder, mark: int) -> pa.RecordBatch:
    data, texts = tb.flat(batch.column(1))
    ids, tokens = coder.encode_bytes(data, texts)
    # Code points before each byte; tokens and sections are compared in these.
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    cuts = np.flatnonzero(data == mark) + 1
    inner = np.setdiff1d(cuts, texts)
    edges = np.sort(np.concatenate([texts[:-1], inner]), kind="stable")
    doc = np.searchsorted(texts[:-1], edges, "right") - 1
    doc[np.isin(edges, inner, invert=True)] = np.arange(len(texts) - 1)
    filled = np.concatenate([edges, texts[-1:]])
    wide = np.flatnonzero(np.diff(filled) > 0)  # sections of empty texts have no bytes
    n = np.zeros(len(edges), np.int64)
    shared = n.copy()
    if len(ids):
        owner, over = owners(points[np.append(filled[wide], filled[-1])],
                             points[np.cumsum(coder.id_bytes[ids])])
        n[wide] = np.bincount(owner, minlength=len(wide))
        shared[wide] = np.bincount(owner[over], minlength=len(wide))
    first = np.searchsorted(doc, np.arange(len(texts) - 1))
    base = points[texts[:-1]][doc]
    return pa.RecordBatch.from_arrays([
        batch.column(0).take(pa.array(doc)), pa.array(np.arange(len(doc)) - first[doc]),
        pa.array(points[edges] - base), pa.array(points[filled[1:]] - base),
        pa.array(n), pa.array(shared), pa.array(np.diff(tokens)[doc]),
    ], ["doc_id", "section", "start", "end", "n_tokens", "n_shared", "doc_tokens"])
