"""From raw documents to packed training sequences, stage by stage.

Each stage is written as Parquet and read back before the next one starts, so a
stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.decontamination import contaminated
from taxilens.llm.jobs import tokenizer_path
from taxilens.llm.line_dedup import without_repeated_passages
from taxilens.llm.near_duplicates import near_duplicates
from taxilens.llm.packing import packed_sequences
from taxilens.llm.quality_rules import quality_votes
from taxilens.storage import StepTables
from taxilens.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that tells rows apart even where ids are null or repeat with other texts."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    kept = quality_votes(_keyed(docs), "_row").where("kept").select("_row").distinct()
    return _keyed(docs).join(kept, "_row", "left_semi").select(docs.columns)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that others have before them; those of which nothing is left go."""
    filled = F.trim(F.translate("text", "\r\n\t", "   ")) != ""
    left = without_repeated_passages(docs).where((F.col("n_removed") == 0) | filled)
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", n_chars).select(docs.columns)


def duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id out of each group of near duplicates."""
    ordered = _keyed(docs).withColumn("_place", F.struct("doc_id", "_row"))
    kept = near_duplicates(ordered, "_place").where("kept").select("_place._row").distinct()
    return _keyed(docs).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    found = contaminated(_keyed(docs), read_table(spark, sf_dir, "benchmark"), "_row").select("_row").distinct()
    return _keyed(docs).join(found, "_row", "left_anti").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return packed_sequences(docs, tokenizer_path())


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    steps = StepTables(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = steps.put(stage(spark, docs, sf_dir))
        steps.release(keep=[docs])
    return docs
