"""Strings of special tokens in texts.  All texts are made up."""

import os

import numpy as np
import pytest

from meterflow.llm import packing, subwords, token_files
from meterflow.session import scratch_dir

END = "<|endoftext|>"
TEXTS = ["a <|endoftext|> b", END, END + END, f"  {END}  x", f"x{END}1", f"\n\n{END}\n y", "<|endoftext", "|>" + END[:-1],
         "<|endof", "text|> no"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def wanted(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [tokenizer.encode(t, add_special_tokens=False).ids for t in TEXTS]


def test_packed_and_written_ids_are_the_librarys_own(spark, tokenizer_file, wanted):
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    packed = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.pack(docs, tokenizer_file).collect()}
    assert packed == {i: [*ids, 1] for i, ids in enumerate(wanted)}
    folder = scratch_dir(spark, "special")
    token_files.write_token_files(docs, folder, tokenizer_file)
    read = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist()
            for r in token_files.read_token_files(spark, folder).collect()}
    assert read == {i: [*ids, 0] for i, ids in enumerate(wanted)}


def test_they_are_plain_text_otherwise(tokenizer_file):
    import pyarrow as pa

    ids, at = subwords.encoder(tokenizer_file).encode(pa.array([END]))
    assert at[-1] == len(ids) == 7
