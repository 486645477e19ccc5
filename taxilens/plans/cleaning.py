"""The cleaned trip table: trimmed texts, one spelling per company, no repeated
rows, and implausible trips set aside with their reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.operators.joins import bounded_broadcast
from taxilens.plans.companies import normal_names_udf
from taxilens.plans.quality import implausible_reasons
from taxilens.schema import TRIP_COLUMNS

TRIMMED = ["pickup_region", "dropoff_region", "payment_type", "company"]
#: White space at either end, as Unicode has it.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def trimmed(trips: DataFrame) -> DataFrame:
    """The trips without outer white space in regions, payment types and companies; empty texts become NULL."""
    return trips.withColumns({c: F.nullif(F.regexp_replace(c, _OUTER_SPACE, ""), F.lit("")) for c in TRIMMED})


def preferred_spellings(trips: DataFrame) -> DataFrame:
    """(company, spelling) for every company name that another spelling of it outnumbers.

    Names are the same company if they differ only in case, white space or Unicode form.
    Most rows decide, then the smaller text. Names are counted before they are compared,
    so the table is as small as the list of names.
    """
    counts = (
        trips.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("normal_name", normal_names_udf()(F.col("company")))
    )
    chosen = counts.groupBy("normal_name").agg(F.min(F.struct(-F.col("n"), "company")).getField("company").alias("spelling"))
    return counts.join(chosen, "normal_name").where(F.col("company") != F.col("spelling")).select("company", "spelling")


def cleaned(trips: DataFrame) -> DataFrame:
    """All trips, trimmed and with one spelling per company, each with its ``reasons`` to be implausible."""
    rows = trimmed(trips.select(*TRIP_COLUMNS))
    spelled = rows.join(bounded_broadcast(preferred_spellings(rows)), "company", "left")
    return spelled.withColumn("company", F.coalesce("spelling", "company")).select(
        *TRIP_COLUMNS, implausible_reasons().alias("reasons")
    )


def build_clean_trip_table(trips: DataFrame, out_dir: str) -> DataFrame:
    """Writes the distinct plausible trips to ``<out_dir>/trips`` and the others to ``<out_dir>/quarantine``.

    Cleaning the result again changes nothing. Rows that share a trip id but differ all
    stay, since nothing tells which is right; the quarantine keeps repeats. Returns the
    cleaned table.
    """
    rows = cleaned(trips)
    rows.where(F.size("reasons") > 0).write.parquet(f"{out_dir}/quarantine")
    rows.where(F.size("reasons") == 0).drop("reasons").distinct().write.parquet(f"{out_dir}/trips")
    return trips.sparkSession.read.parquet(f"{out_dir}/trips")
