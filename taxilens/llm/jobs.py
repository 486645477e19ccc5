"""The operators applied to the stored corpus tables: one ``(spark, root)`` function for each result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm import (
    decontamination,
    line_dedup,
    main_text,
    masked_lm,
    near_duplicates,
    packing,
    quality_gam,
    quality_rules,
    secret_scan,
    sharding,
    warc,
    whitening,
)
from taxilens.tables import read_table

SHARDS = 24
TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pseudo-likelihood under a masked model trained on all documents."""
    return masked_lm.pseudo_likelihood(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's near-duplicate group by two-word shingles, and which one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), shingle_words=2)


def line_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that another one has before it."""
    return line_dedup.without_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that contain benchmark items, with the items' ids."""
    return decontamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard, out of ``SHARDS`` with nearly equal bytes."""
    return sharding.sharded(read_table(spark, root, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens in training sequences: one row per piece."""
    return packing.packed_sequences(read_table(spark, root, "documents"), tokenizer_path())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's form counts and the verdict of the quality rules."""
    return quality_rules.quality_votes(read_table(spark, root, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text."""
    return main_text.page_texts(read_table(spark, root, "pages"))


def archived_page_index(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its web archive has it after writing and reading back."""
    return warc.archived_pages(read_table(spark, root, "pages"))


def quality_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, by a model that a third of the ids is held out from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, root, "labels").where(~held_out)
    return quality_gam.quality_scores(read_table(spark, root, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding's whitened coordinates along the four leading principal components."""
    return whitening.whitened(read_table(spark, root, "embeddings"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds passwords, tokens, keys or the like."""
    return secret_scan.secret_spans(read_table(spark, root, "documents"))
