"""Ingest of raw fuel-price sheets (one per fuel grade) into typed prices.

A sheet is ';'-separated text: a header 'Year;Jan;...;Dec' whose month names
(matched case-insensitively) fix which column holds which month, then one
line per year. Lines whose first field is not a four-digit year, such as
blank lines and notes, are skipped. Cells may be written with any number of
decimals or be empty; the price is decimal(9,3), rounded half up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.operators.joins import bounded_broadcast
from taxilens.schema import MONTH_COLUMNS, PRICE

SHEET_NUMBER = "sheet_number"
_YEAR = r"^\d{4}\z"
_CELL = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"


def _distinct(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["sheet", "line_no"])


def sheet_header_months(lines: DataFrame) -> DataFrame:
    """(sheet, pos, month): the 0-based field position of each month named in
    each sheet's first line."""
    headers = _distinct(lines).groupBy("sheet").agg(F.min_by("line", "line_no").alias("header"))
    names = F.create_map(*[x for i, m in enumerate(MONTH_COLUMNS) for x in (F.lit(m), F.lit(i + 1))])
    return (
        headers.select("sheet", F.posexplode(F.split("header", ";")).alias("pos", "name"))
        .select("sheet", "pos", F.element_at(names, F.lower(F.trim("name"))).alias("month"))
        .where(F.col("month").isNotNull() & (F.col("pos") > F.lit(0)))
    )


def _year_lines(lines: DataFrame) -> DataFrame:
    fields = F.split("line", ";")
    return (
        _distinct(lines)
        .select("sheet", "line_no", fields.alias("fields"))
        .where(F.get(F.col("fields"), 0).rlike(_YEAR))
    )


def ingest_price_sheets(lines: DataFrame) -> DataFrame:
    """One typed price per (sheet, year, month); a repeated year keeps the
    line with the greater line_no.

    Each year line meets its sheet's twelve header positions through a
    broadcast of the small header table, giving exactly twelve rows per line.
    """
    header = bounded_broadcast(sheet_header_months(lines), max_rows=100_000)
    years = _year_lines(lines)
    cell = F.get(F.col("fields"), F.col("pos"))
    priced = years.join(header, "sheet").select(
        "sheet",
        F.get(F.col("fields"), 0).cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "line_no",
        F.when(cell.rlike(_CELL), cell.try_cast(PRICE)).alias("price"),
    )
    latest = Window.partitionBy("sheet", "year", "month").orderBy(F.col("line_no").desc())
    return (
        priced.withColumn("_r", F.row_number().over(latest))
        .where(F.col("_r") == F.lit(1))
        .select("sheet", "year", "month", "price")
    )


def price_sheet_validation_summary(lines: DataFrame) -> DataFrame:
    """Per sheet, its lines by kind, the years given more than once, and the monthly cells by what they hold."""
    rows = _distinct(lines)
    months = sheet_header_months(lines).groupBy("sheet").agg(F.collect_list("pos").alias("months"))
    first = rows.groupBy("sheet").agg(F.min("line_no").alias("header_no"))
    fields = F.split("line", ";")
    is_year = (F.col("line_no") != F.col("header_no")) & F.get(fields, 0).rlike(_YEAR)
    is_blank = (F.col("line_no") != F.col("header_no")) & (F.col("line") == "")
    cells = F.transform("months", lambda pos: F.coalesce(F.get(fields, pos), F.lit("")))
    priced = F.when(is_year, F.size(F.filter(cells, lambda c: c.rlike(_CELL))))
    # A month that the header doesn't name has no cell.
    empty = F.when(is_year, F.size(F.filter(cells, lambda c: c == "")) + 12 - F.size(cells))
    months = months.join(first, "sheet", "right").withColumn("months", F.coalesce("months", F.array().cast("array<int>")))
    counts = rows.join(bounded_broadcast(months), "sheet").groupBy("sheet").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_year).alias("year_lines"),
        F.count_if(is_blank).alias("blank_lines"),
        F.count_distinct(F.when(is_year, F.get(fields, 0))).alias("years"),
        F.coalesce(F.sum(priced), F.lit(0)).alias("priced_cells"),
        F.coalesce(F.sum(empty), F.lit(0)).alias("empty_cells"),
    )
    return counts.select(
        "sheet",
        "lines",
        "year_lines",
        "blank_lines",
        (F.col("lines") - 1 - F.col("year_lines") - F.col("blank_lines")).alias("other_lines"),
        (F.col("year_lines") - F.col("years")).alias("repeated_years"),
        "priced_cells",
        "empty_cells",
        (12 * F.col("year_lines") - F.col("priced_cells") - F.col("empty_cells")).alias("unparsed_cells"),
    )


def store_price_sheets(lines: DataFrame, out_dir: str) -> DataFrame:
    """Writes the sheets' prices to ``<out_dir>/prices`` and the counts of read and
    skipped lines to ``<out_dir>/line_counts``, and returns the prices."""
    price_sheet_validation_summary(lines).write.parquet(f"{out_dir}/line_counts")
    ingest_price_sheets(lines).write.parquet(f"{out_dir}/prices")
    return lines.sparkSession.read.parquet(f"{out_dir}/prices")


def infer_price_sheet_tables(lines: DataFrame, out_dir: str) -> DataFrame:
    """Stores each sheet as a table of its own and lists all columns.

    The first line that isn't empty names the columns; all later ones are rows. A
    column is int if all its values are whole numbers within 32 bits, double if all
    are plain decimal numbers, else string. Returns sheet, position, column_name,
    data_type, filled (cells with a value) and path.

    However many sheets there are, one job writes their rows, a folder each, and another
    the list of columns; ``read_price_sheet`` gives a sheet its names and types.
    """
    spark = lines.sparkSession
    filled = _distinct(lines).where("line <> ''")
    headers = filled.groupBy("sheet").agg(F.min("line_no").alias("header_no"), F.min_by("line", "line_no").alias("header"))
    headers = headers.withColumn("number", F.dense_rank().over(Window.orderBy("sheet")))
    body = filled.join(bounded_broadcast(headers.drop("header")), "sheet").where("line_no > header_no")
    rows = body.select("sheet", "line_no", F.split("line", ";").alias("cells"), F.col("number").alias(SHEET_NUMBER))
    rows.write.partitionBy(SHEET_NUMBER).parquet(f"{out_dir}/rows")

    cells = body.select("sheet", F.posexplode(F.split("line", ";")).alias("pos", "cell")).where("cell <> ''")
    whole = F.col("cell").rlike(r"^[+-]?\d+\z") & F.col("cell").try_cast("int").isNotNull()
    kinds = cells.groupBy("sheet", "pos").agg(
        F.count(F.lit(1)).alias("filled"), F.every(whole).alias("whole"), F.every(F.col("cell").rlike(_CELL)).alias("plain")
    )
    kind = F.when(F.col("whole"), "int").when(F.col("plain"), "double").otherwise("string")
    names = headers.select("sheet", "number", F.posexplode(F.split("header", ";")).alias("pos", "column_name"))
    names.join(kinds, ["sheet", "pos"], "left").select(
        "sheet",
        (F.col("pos") + 1).alias("position"),
        "column_name",
        kind.alias("data_type"),
        F.coalesce("filled", F.lit(0)).alias("filled"),
        F.concat(F.lit(f"{out_dir}/rows/{SHEET_NUMBER}="), "number").alias("path"),
    ).write.parquet(f"{out_dir}/columns")
    return spark.read.parquet(f"{out_dir}/columns")


def read_price_sheet(spark: SparkSession, out_dir: str, sheet: str) -> DataFrame:
    """One sheet that ``infer_price_sheet_tables`` stored, with its own column names and types.

    A name that is empty or taken has its position added. ValueError if there is no such sheet.
    """
    columns = spark.read.parquet(f"{out_dir}/columns").where(F.col("sheet") == sheet).orderBy("position").collect()
    if not columns:
        raise ValueError(f"no price sheet named {sheet!r}")
    taken: set[str] = set()
    typed = []
    for c in columns:
        name = c["column_name"]
        if not name or name.lower() in taken:
            name = f"{name}_{c['position']}"
        taken.add(name.lower())
        cell = F.get("cells", F.lit(c["position"] - 1))
        typed.append(F.when(cell != "", cell).cast(c["data_type"]).alias(name))
    number = int(columns[0]["path"].rsplit("=", 1)[1])
    return spark.read.schema(f"cells array<string>, {SHEET_NUMBER} int").parquet(f"{out_dir}/rows").where(F.col(SHEET_NUMBER) == number).select(*typed)


def read_wide_price_sheet(spark: SparkSession, path: str) -> DataFrame:
    """A delivered wide price sheet ('Year;Jan;...;Dec' plus one line per
    year) read with its header and inferred types, columns named in lower
    case as in the stored fuel_prices table. Inference reads the file once
    more; the sheet has one line per year, so that pass is small."""
    raw = spark.read.csv(path, sep=";", header=True, inferSchema=True)
    return raw.select(*[F.col(f"`{c}`").alias(c.strip().lower()) for c in raw.columns])


_MONTH_OF_NAME = "CASE lower(trim(name)) " + " ".join(
    f"WHEN '{m}' THEN {i + 1}" for i, m in enumerate(MONTH_COLUMNS)
) + " END"

# DuckDB statement of ingest_price_sheets over a price_sheet_lines view.
INGEST_PRICE_SHEETS_SQL = f"""
WITH l AS (SELECT DISTINCT sheet, line_no, line FROM price_sheet_lines),
h AS (SELECT sheet, line AS header FROM l QUALIFY row_number() OVER (PARTITION BY sheet ORDER BY line_no) = 1),
hp AS (SELECT sheet, pos, {_MONTH_OF_NAME} AS month
       FROM (SELECT sheet, unnest(generate_series(1, len(string_split(header, ';')))) AS pos,
                    unnest(string_split(header, ';')) AS name FROM h)
       WHERE pos > 1),
y AS (SELECT sheet, line_no, string_split(line, ';') AS f FROM l
      WHERE regexp_full_match(string_split(line, ';')[1], '\\d{{4}}')),
c AS (SELECT y.sheet, CAST(y.f[1] AS INTEGER) AS year, hp.month, y.line_no, y.f[hp.pos] AS cell
      FROM y JOIN hp ON hp.sheet = y.sheet WHERE hp.month IS NOT NULL)
SELECT sheet, year, CAST(month AS INTEGER) AS month,
       CASE WHEN regexp_full_match(cell, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN CAST(cell AS DECIMAL(9,3)) END AS price
FROM c QUALIFY row_number() OVER (PARTITION BY sheet, year, month ORDER BY line_no DESC) = 1
"""
