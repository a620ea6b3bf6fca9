"""Tables behind the search page, against SQL over the raw tables and direct computations."""

import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from tests.oracle import assert_same
from zipscope.operators import amenities, comparables, complaints, profile
from zipscope.plans import search_job
from zipscope.sources import schemas

CASES = {
    "backlog": (search_job.street_problem_backlog, complaints.STREET_PROBLEM_BACKLOG_SQL),
    "comparable_sales": (search_job.comparable_sale_prices, comparables.COMPARABLE_SALE_PRICES_SQL),
    "similar_zips": (search_job.cheaper_similar_zips, search_job.CHEAPER_SIMILAR_ZIPS_SQL),
    "care": (search_job.care_cost_by_distance, comparables.CARE_COST_BY_DISTANCE_SQL),
    "transfers": (search_job.subway_transfers_between_zips, search_job.SUBWAY_TRANSFERS_BETWEEN_ZIPS_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_tables_match_their_statements(spark, request, folder, name):
    job, sql = CASES[name]
    folder = request.getfixturevalue(folder)
    assert assert_same(job(spark, folder), sql, folder) > 0


def test_workers_get_the_package_from_the_job(sf0001, scratch):
    """A job started in another folder, with the package on the driver's path only."""
    root = str(Path(comparables.__file__).parents[2])
    job = f"""
import sys
sys.path.insert(0, {root!r})
from zipscope.plans import search_job
from zipscope.session import local_session
print("rows", search_job.comparable_sale_prices(local_session(cores=2), {sf0001!r}).count() > 0)
"""
    paths = os.pathsep.join(p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and Path(p).resolve() != Path(root))
    done = subprocess.run([sys.executable, "-c", job], cwd=scratch, env=os.environ | {"PYTHONPATH": paths}, capture_output=True, text=True, timeout=300)
    assert "rows True" in done.stdout, done.stderr[-2000:]


def test_kinds_without_a_name_are_like_no_other(spark):
    # Made-up sales: two of a kind, and two whose kind is unknown.
    rows = [(k, "10001", kind, day, "2000", "10") for k, (kind, day) in enumerate([("A", "2019-01-01"), ("A", "2019-01-02"), (None, "2019-01-01"), (None, "2019-01-02")])]
    sales = spark.createDataFrame(rows, "sale_id long, zip_code string, building_class_category string, sale_date string, sale_price string, land_square_feet string")
    sales = sales.selectExpr("*", "cast(sale_date as date) as d").drop("sale_date").withColumnRenamed("d", "sale_date")
    columns = [c for c in schemas.schema_of("property_sales").names if c not in sales.columns]
    sales = sales.selectExpr("*", *[f"cast(null as {schemas.schema_of('property_sales')[c].dataType.simpleString()}) as {c}" for c in columns])
    assert {r["sale_id"]: r["comparable_sales"] for r in comparables.comparable_prices(sales).collect()} == {0: 0, 1: 1, 2: 0, 3: 0}


def test_sliding_medians_match_a_plain_scan():
    rng = np.random.default_rng(7)
    for _ in range(60):
        days = np.sort(rng.integers(0, 90, rng.integers(1, 80)))
        prices = rng.integers(0, 9, len(days)).astype(float)  # few values, so that many are equal
        asked = np.unique(np.append(days, rng.integers(0, 200, 3)))
        counts, medians = comparables.sliding_medians(days, prices, asked, 10)
        for day, n, middle in zip(asked, counts, medians):
            near = prices[(days >= day - 10) & (days < day)]
            assert n == len(near) and (middle == np.median(near) if n else np.isnan(middle))


def test_trains_are_changed_as_rarely_as_possible(spark):
    # A made-up line of stations: A-B-C-D, with a station outside every ZIP where B and C meet.
    rows = [(1, "1", "A B"), (2, None, "B C"), (3, "3", "C D"), (4, "4", "D"), (5, "5", "X"), (6, "6", None), (7, "1", "A")]
    stations = spark.createDataFrame([(k, 0.0, 0.0, z, r) for k, z, r in rows], "station_id long, station_lat double, station_lon double, zip_code string, daytime_routes string")
    got = {(r["from_zip"], r["to_zip"]): r["transfers"] for r in amenities.transfers_between_zips(amenities.station_lines(stations)).collect()}
    assert got == {("1", "3"): 1, ("3", "1"): 1, ("1", "4"): 2, ("4", "1"): 2, ("3", "4"): 0, ("4", "3"): 0}


def test_report_lists_never_multiply_each_other(spark):
    places = spark.createDataFrame([("1", 5), ("2", 6)], "zip_code string, price_square_feet int")
    subway = spark.createDataFrame([("1", "B", 2), ("1", "A", 1), ("9", "A", 1)], "zip_code string, subway_routes string, subway_station_num long")
    hospital = spark.createDataFrame([("1", None, None, "inpatient", 3.0), ("1", "hospital", 2, None, None), ("2", None, None, None, None)], "zip_code string, hospital_type string, hospital_count long, patient_type string, average_payment double")
    timeline = spark.createDataFrame([("1", 2019, None, 0.0), ("1", 2003, 4.0, 0.0), ("1", 2020, 7.0, 40.0)], "zip_code string, sale_year int, price_square_feet double, price_growth_rate double")
    one, two = profile.zip_report(places, subway, hospital, timeline, 2020).orderBy("zip_code").collect()
    assert [tuple(r) for r in one["subway"]] == [("A", 1), ("B", 2)]
    assert [tuple(r) for r in one["hospitals"]] == [("hospital", 2, None, None), (None, None, "inpatient", 3.0)]
    assert [tuple(r) for r in one["prices"]] == [(2003, 4.0), (2019, None)]
    assert (one["forecast_price"], one["forecast_growth_rate"]) == (7.0, 40.0)
    assert (two["subway"], two["hospitals"], two["prices"], two["forecast_price"]) == ([], [], [], None)
