import pytest

from taxilens.sources import price_sheets

# Made-up sheets: a repeated year, a note, a blank line, an unreadable and a missing cell.
SHEETS = {
    "a": ["Year;Jan;Feb", "2001;1.5;3", "", "2001;2;", "note", "2002;x"],
    "b": ["Year;Jan;Jan", "2001;1;9999999999"],
}


def _lines(spark):
    rows = [(sheet, n, line) for sheet, lines in SHEETS.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows + rows[:2], "sheet string, line_no long, line string")


def test_lines_and_cells_are_counted_by_kind(spark, scratch_dir):
    prices = price_sheets.store_price_sheets(_lines(spark), f"{scratch_dir}/sheets")
    assert prices.where("sheet = 'a'").count() == 4
    counts = spark.read.parquet(f"{scratch_dir}/sheets/line_counts")
    assert counts.columns[1:] == [
        "lines", "year_lines", "blank_lines", "other_lines", "repeated_years", "priced_cells", "empty_cells", "unparsed_cells"
    ]
    # Ten months of each year line have no column and count as empty.
    assert tuple(counts.where("sheet = 'a'").first()) == ("a", 6, 3, 1, 1, 1, 3, 32, 1)


def test_each_sheet_becomes_a_table_with_inferred_types(spark, scratch_dir):
    columns = price_sheets.infer_price_sheet_tables(_lines(spark), f"{scratch_dir}/tables")
    found = {(r["sheet"], r["position"]): (r["column_name"], r["data_type"], r["filled"]) for r in columns.collect()}
    assert found == {
        ("a", 1): ("Year", "string", 4),
        ("a", 2): ("Jan", "string", 3),
        ("a", 3): ("Feb", "int", 1),
        ("b", 1): ("Year", "int", 1),
        ("b", 2): ("Jan", "int", 1),
        ("b", 3): ("Jan", "double", 1),
    }
    table = price_sheets.read_price_sheet(spark, f"{scratch_dir}/tables", "b")
    assert table.dtypes == [("Year", "int"), ("Jan", "int"), ("Jan_3", "double")]
    assert [tuple(r) for r in table.collect()] == [(2001, 1, 9999999999.0)]
    notes = price_sheets.read_price_sheet(spark, f"{scratch_dir}/tables", "a")
    assert notes.dtypes == [("Year", "string"), ("Jan", "string"), ("Feb", "int")]
    assert {tuple(r) for r in notes.collect()} == {("2001", "1.5", 3), ("2001", "2", None), ("note", None, None), ("2002", "x", None)}
    with pytest.raises(ValueError):
        price_sheets.read_price_sheet(spark, f"{scratch_dir}/tables", "c")


def test_more_sheets_need_no_more_jobs(spark, scratch_dir):
    def jobs(n: int) -> int:
        lines = spark.createDataFrame(
            [(f"sheet{i}", k, line) for i in range(n) for k, line in enumerate(("Year;Jan", "2001;2.5"))],
            "sheet string, line_no long, line string",
        )
        spark.sparkContext.setJobGroup(f"sheets{n}", "")
        price_sheets.infer_price_sheet_tables(lines, f"{scratch_dir}/{n}")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"sheets{n}"))

    assert jobs(12) == jobs(2)
