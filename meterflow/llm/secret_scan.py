"""Find credentials in text: keyword automaton, patterns at its hits, embedded checksums."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from meterflow.llm import textbytes as tb

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                              StructField("end", LongType())]))
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Kind:
    """A kind of secret: ``pattern`` is tried only where one of ``keywords`` stands.

    ``valid`` judges a match.  Without keywords the pattern searches the text.
    """

    name: str
    pattern: str
    valid: Callable[[re.Match], bool]
    keywords: tuple[str, ...] = ()


def crc_token(match: re.Match) -> bool:
    """Whether the last six characters are the CRC-32 of the secret part, in base 62."""
    body, check = match[1][:-6], match[1][-6:]
    value = 0
    for x in check:
        value = value * 62 + _DIGITS.index(x)
    return value == zlib.crc32(body.encode())


KINDS = (
    Kind("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*"""
         r"""["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12,
         ("password", "passwd", "secret", "token", "apikey", "api_key")),
    Kind("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18, ("akia",)),
    Kind("hex", r"[0-9a-f]{16,}", lambda m: True),
    Kind("host_token", r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])", crc_token,
         ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
    Kind("package_token", r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])", crc_token, ("npm_",)),
    Kind("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+"
         r"-----END (?:[A-Z]+ )*PRIVATE KEY-----", lambda m: True, ("-----begin ",)),
)


@cache
def _automaton():
    found = ahocorasick.Automaton()
    words: dict[str, list[int]] = {}
    for i, kind in enumerate(KINDS):
        for word in kind.keywords:
            words.setdefault(word, []).append(i)
    for word, kinds in words.items():
        found.add_word(word, (len(word), kinds))
    found.make_automaton()
    return found, [re.compile(k.pattern) for k in KINDS]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret in ``text``, by start, then in the order of KINDS.

    Matches of a kind don't overlap: the search goes on where the last match
    ended, whether that was valid or not.
    """
    automaton, patterns = _automaton()
    spans, past = [], [0] * len(KINDS)
    lower = text.encode().lower().decode()  # only A to Z change, so places stay
    for end, (length, kinds) in automaton.iter(lower):
        start = end - length + 1
        for i in kinds:
            if start >= past[i] and (m := patterns[i].match(text, start)):
                past[i] = m.end()
                if KINDS[i].valid(m):
                    spans.append((start, i, m.end()))
    for i, kind in enumerate(KINDS):
        if not kind.keywords:
            spans += [(m.start(), i, m.end()) for m in patterns[i].finditer(text) if kind.valid(m)]
    return [(KINDS[i].name, s, e) for s, i, e in sorted(spans)]


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each stretch of overlapping spans replaced by the name of its first kind."""
    out, past = [], 0
    for kind, start, end in spans:
        if start >= past:
            out += [text[past:start], f"<{kind}>"]
        past = max(past, end)
    return "".join(out) + text[past:]


def scan_secrets(docs: DataFrame, redacted: bool = False) -> DataFrame:
    """Add ``spans``, the secrets in every whole text, to ``docs``.

    With ``redacted`` the text comes back without them.  Places are code points
    of the original text, ends exclusive.  A null text stays null and has no
    spans.  ``docs`` needs a column ``text``; all other columns stay as they
    are, but one called ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    names = docs.columns

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                   ("end", pa.int64())]))
        for whole in batches:
            at = whole.schema.names.index("text")
            for i, j in tb.row_ranges(whole.column(at), 1 << 24):
                batch = whole.slice(i, j - i)
                texts = batch.column(at).to_pylist()
                found = [find_secrets(x) if x else [] for x in texts]
                columns = batch.columns
                if redacted:
                    columns[at] = pa.array([redact(x, s) if s else x for x, s in zip(texts, found)],
                                           columns[at].type)
                rows = [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, kind)],
                                                 [*names, "spans"])

    return docs.mapInArrow(task, StructType([*docs.schema, StructField("spans", SPANS)]))
