import pytest

from taxilens import jobs
from taxilens.plans import calendar, companies, fleet, fuel, quality, reports, routes
from taxilens.sources import price_sheets
from tests.conftest import assert_same_rows, sf_dir


def _cases():
    out = []
    for mod in (reports, calendar, routes, companies, fleet, quality, fuel, price_sheets):
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[: -len("_SQL")].lower()
                if hasattr(jobs, name):
                    out.append((name, getattr(mod, attr)))
    return sorted(out)


CASES = _cases()


def test_every_core_report_has_reference_sql():
    names = {n for n, _ in CASES}
    assert {"trips_per_year", "fuel_cost_impact", "top_companies_by_pickup", "expected_cost_by_slot"} <= names


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, name, sql, sf):
    root = sf_dir(sf)
    assert_same_rows(getattr(jobs, name)(spark, root), sql, root)
