"""The whole pipeline on small made-up documents: odd, repeated and none."""

import random

import numpy as np
import pytest

import corpus_pipeline
from meterflow.llm import quality

KINDS = "doc_id long, text string, lang string, source string, n_chars long"


def _line(draw, n):
    return " ".join("".join(draw.choice("abcdefghijklmno") for _ in range(draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    question = _line(draw, 30)
    clean = [_line(draw, 60) for _ in range(12)]
    copy = clean[0] + " end"
    secret = clean[1] + " password = 'abcdefgh12345678'"
    return {"clean": clean[2:], "question": question, "copied": clean[0], "copy": copy, "secret": secret,
            "junk": "buy now " * 100, "leaked": _line(draw, 40) + " " + question}


def _run(spark, folder, rows, items):
    spark.createDataFrame(rows, KINDS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_each_stage_takes_effect_and_clean_documents_stay(spark, texts, tmp_path):
    own = [*texts["clean"], texts["copied"], texts["copy"], texts["secret"], texts["junk"], texts["leaked"], None, ""]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(own)]
    rows += [rows[0], rows[0], (None, texts["clean"][1] + " x", "en", "s", 1)]  # repeated rows, and one without an id
    pieces = _run(spark, tmp_path, rows, [("b1", texts["question"]), (None, None)]).collect()
    n = len(texts["clean"])
    assert {p.doc_id for p in pieces} == {*range(n), n, n + 2}
    ids = {}
    for p in sorted(pieces, key=lambda p: p.start):
        ids.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    assert all(len(ids[p.doc_id]) == p.doc_tokens for p in pieces)
    from meterflow.llm.queries import tokenizer_file
    from tokenizers import Tokenizer
    written = Tokenizer.from_file(tokenizer_file()).decode(ids[n + 2][:-1])
    assert "abcdefgh12345678" not in written and texts["secret"].split(" password")[0] in written


def test_empty_tables(spark, tmp_path):
    assert _run(spark, tmp_path, [], []).count() == 0


def test_order_puts_cheap_rules_that_reject_much_first(spark, texts):
    docs = spark.createDataFrame([(i, "short" if i % 2 else texts["clean"][0], "", "", 0) for i in range(400)], KINDS)
    rules = quality.BASIC_RULES + quality.SHAPE_RULES
    ordered = [r.name for r in quality.order_rules(docs, rules)]
    assert ordered[0] == "few_words" and sorted(ordered) == sorted(r.name for r in rules)
