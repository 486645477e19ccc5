import os

from taxilens import jobs
from taxilens.__main__ import available, main
from tests.conftest import sf_dir


def test_cli_lists_and_writes_a_report(spark, scratch_dir, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "fuel_cost_impact" in listed and listed == available()
    out = os.path.join(scratch_dir, "fuel")
    assert main(["fuel_cost_impact", sf_dir("sf0.01"), out], spark=spark) == 0
    written = spark.read.parquet(out)
    want = jobs.fuel_cost_impact(spark, sf_dir("sf0.01"))
    assert written.exceptAll(want).count() == 0 and want.exceptAll(written).count() == 0
