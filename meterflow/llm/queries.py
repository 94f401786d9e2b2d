"""Jobs over a folder of corpus tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import alignment, classifier, decontaminate, importance, lm_scores, packing, quality
from meterflow.llm import secret_scan, sharding, simhash
from meterflow.llm import suffixes, token_counts, token_files
from meterflow.session import read_table, scratch_dir


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, and whether it passes all quality rules."""
    docs = quality.judge(read_table(spark, folder, "documents").select("doc_id", "text"),
                         quality.SHAPE_RULES).withColumn("words", quality.words_of(F.col("text")))
    text, words = F.col("text"), F.col("words")
    measured = docs.select(
        "doc_id", F.size(words).cast("long").alias("n_words"),
        quality.word_chars(words).alias("word_chars"), quality.symbols(text).alias("n_symbols"),
        quality.duplicate_lines(text).alias("n_dup_lines"),
        quality.repeated_words(words).alias("n_repeat_words"), "kept")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.col("kept")).alias("kept"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])),
                        ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    basic = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in basic),
        F.sha2(_written(F.filter("spans", lambda x: x["kind"].isin(*basic))), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which part of every document lies where in which training sequence."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, with near-equal bytes in all shards."""
    return sharding.shard_by_size(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.count_by_section(read_table(spark, folder, "documents"), tokenizer_file())


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Chances of good quality and of toxicity for every document, and whether to keep it."""
    return classifier.classify(read_table(spark, folder, "documents"),
                               read_table(spark, folder, "labels"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; one in seven is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return lm_scores.score_documents(docs.withColumn("held_out", held_out), tokenizer_file())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items."""
    marks = decontaminate.contamination(read_table(spark, folder, "documents"),
                                        read_table(spark, folder, "benchmark"))
    return marks.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files and read every document back from them."""
    files = scratch_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), files, tokenizer_file())
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier."""
    return suffixes.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document, and the quarter drawn to resemble the benchmark's words."""
    return importance.resample(read_table(spark, folder, "documents"),
                               read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the ids of two tokenizers line up in every document."""
    tables = os.environ["TOKENIZER_DIR"]
    documents, _ = alignment.align(read_table(spark, folder, "documents"), tokenizer_file(),
                                   os.path.join(tables, "piece_bpe_32k.model"))
    return documents.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                            "groups_sha256")
