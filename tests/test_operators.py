"""Worked cases for single operators, on small rows built here (odd rows included)."""

import math

import pytest
from pyspark.sql import functions as F

from zipscope.functions.numeric import parse_numeric_text
from zipscope.functions.zips import zip5_int, zip5_text
from zipscope.operators import amenities, census, complaints, crime, features, geocode, health, housing, profile


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_income_bands_inclusive_upper_bounds(spark):
    df = spark.createDataFrame([(v,) for v in [25000.0, 25001.0, 50000.0, 75000.0, 100000.0, 100001.0, None]], "x double")
    got = [r[0] for r in df.select(census.income_level("x")).collect()]
    assert got == ["low", "lower-middle", "lower-middle", "middle", "higher-middle", "high", None]


def test_age_bands_and_null_age_dropped(spark):
    df = spark.createDataFrame(
        [(str(10000 + i), 100, 50, 50, 40000.0, a) for i, a in enumerate([35.0, 35.1, 45.0, 45.1, None])],
        "geo_id string, total_pop bigint, family_households bigint, nonfamily_households bigint, "
        "median_income double, median_age double",
    )
    got = rows(census.census_levels(df), "zip_code", "age_level")
    assert got == [("10000", "young"), ("10001", "middle"), ("10002", "middle"), ("10003", "old")]


def test_family_share_rounds_half_away_from_zero_before_banding(spark):
    df = spark.createDataFrame(
        [("a", 1, 139, 61, 1.0, 30.0), ("b", 1, 79, 121, 1.0, 30.0), ("c", 1, 78, 122, 1.0, 30.0),
         ("d", 0, 10, 10, 1.0, 30.0), ("e", 1, 0, 0, 1.0, 30.0), ("f", 1, 10, 10, None, 30.0), ("g", 1, None, 3, 1.0, 30.0)],
        "geo_id string, total_pop bigint, family_households bigint, nonfamily_households bigint, "
        "median_income double, median_age double",
    )
    got = rows(census.census_levels(df), "zip_code", "family_percent_level")
    assert got == [("a", "high"), ("b", "median"), ("c", "low")]


def test_population_density_zero_area_is_null(spark):
    df = spark.createDataFrame([("a", 5000, 2_000_000.0), ("b", 5000, 0.0), ("c", None, 10.0)], "z string, population bigint, area_land_meters double")
    got = rows(census.population_density(df), "z", "population_density")
    assert got == [("a", 2500.0), ("b", None), ("c", None)]


def test_population_counts_only_whole_zip_rows(spark):
    df = spark.createDataFrame(
        [("10001", None, None, "", 100), ("10001", None, None, "", 100), ("10001", 0, 4, "male", 30),
         ("10001", None, None, "female", 50), ("600", None, None, "", 7), ("10002", 5, 9, "", 3)],
        "zipcode string, minimum_age bigint, maximum_age bigint, gender string, population bigint",
    )
    assert rows(census.population_by_zip(df), "zip_code", "population") == [("10001", 200)]



@pytest.mark.parametrize(
    "raw, strict, padded",
    [("10025", "10025", "10025"), (" 10025 ", "10025", "10025"), ("10025-0412", "10025", "10025"),
     ("7229", None, "07229"), ("N/A", None, None), ("00000", "00000", "00000"), (None, None, None),
     ("100250", None, None), ("10025-04", None, None), ("１００２５", None, None)],
)
def test_text_zip_rule(spark, raw, strict, padded):
    # The last value uses full-width digits, made up for the test; they are not ZIP digits.
    df = spark.createDataFrame([(raw,)], "z string")
    r = df.select(zip5_text("z").alias("a"), zip5_text("z", pad_four_digits=True).alias("b")).first()
    assert (r["a"], r["b"]) == (strict, padded)


def test_integer_zip_rule(spark):
    df = spark.createDataFrame([(501,), (10025,), (0,), (123456,), (None,)], "z int")
    got = [r[0] for r in df.select(zip5_int("z", strict=True)).collect()]
    assert got == ["00501", "10025", None, None, None]


def test_numeric_text(spark):
    values = ["1,250,000", " 1000 ", "1000.50", " -  ", "", "0", "abc", None, "3,200,000,000", "1e5"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_numeric_text("s")).collect()]
    assert got == [1250000.0, 1000.0, 1000.5, None, None, 0.0, None, None, 3.2e9, None]


def test_price_per_sqft_truncates_twice(spark):
    sales = spark.createDataFrame(
        [(1, "a", 2014, 19.0, 10.0, 5.0), (2, "a", 2015, 29.0, 10.0, 6.0), (3, "a", 2016, 29.0, 10.0, None),
         (4, "a", 2016, 5.0, 0.0, 7.0), (5, "a", 2013, 900.0, 1.0, 100.0)],
        "sale_id bigint, zip_code string, sale_year int, sale_price double, land_square_feet double, building_age double",
    )
    got = rows(housing.avg_price_per_sqft(sales), "zip_code", "price_square_feet", "building_age")
    assert got == [("a", 1, 6)]


def test_yearly_panel_truncates_once_and_floors_price(spark):
    cols = "sale_id bigint, zip_code string, sale_year int, sale_price double, land_square_feet double, " + ", ".join(
        f"{c} double" for c in housing.PANEL_MEASURES[1:]
    )
    base = [1.0] * (len(housing.PANEL_MEASURES) - 1)
    sales = spark.createDataFrame(
        [(1, "a", 2015, 1900.0, 1000.0, *base), (2, "a", 2015, 2900.0, 1000.0, *base),
         (3, "a", 2015, 2900.0, 1000.0, *base), (4, "a", 2015, 1000.0, 1.0, *base),
         (5, None, 2015, 5000.0, 1.0, *base), (6, "a", None, 5000.0, 1.0, *base)],
        cols,
    )
    got = rows(housing.yearly_sales_panel(sales), "zip_code", "sale_year", "price_square_feet")
    assert got == [("a", 2015, 2)]


def test_next_year_label_does_not_skip_gap_years(spark):
    panel = spark.createDataFrame([("a", 2015, 100), ("a", 2016, 110), ("a", 2018, 150), ("b", 2016, None), ("b", 2015, 5)],
                                  "zip_code string, sale_year int, price_square_feet int")
    got = rows(housing.next_year_label(panel), "zip_code", "sale_year", "next_year_price")
    assert got == [("a", 2015, 110), ("a", 2016, None), ("a", 2018, None), ("b", 2015, None), ("b", 2016, None)]


def test_crime_index_two_precincts(spark):
    cols = "zip_code string, sale_year int, precinct int, misdemeanor double, non_major_felony double, major_felony double, violation double"
    sales = spark.createDataFrame(
        [("10001", 2018, 1, 40.0, 30.0, 20.0, 10.0), ("10002", 2018, 1, 40.0, 30.0, 20.0, 10.0),
         ("10009", 2018, 1, 40.0, 30.0, 20.0, 10.0), ("10002", 2018, 2, 30.0, 10.0, 10.0, 10.0),
         ("10003", 2018, 2, 30.0, 10.0, 10.0, 10.0), ("10003", 2018, 2, 30.0, 10.0, 10.0, 10.0),
         ("10001", 2017, 3, 1.0, 1.0, 1.0, 1.0), ("10001", 2018, None, 1.0, 1.0, 1.0, 1.0)],
        cols,
    )
    population = spark.createDataFrame([("10001", 1000), ("10002", 2000), ("10003", 100)], "zip_code string, population bigint")
    per_zip = crime.precinct_crimes(crime.populated_sales(sales, population))
    counts = crime.precinct_zip_counts(per_zip)
    assert rows(counts, "precinct", "zip_count") == [(1, 2), (2, 2)]
    got = rows(crime.crime_index(per_zip, counts), "zip_code", "crime_index")
    assert got == [("10001", 50.0), ("10002", 15.0), ("10002", 25.0), ("10003", 100.0)]


def test_crime_index_null_term_stays_null(spark):
    cols = "zip_code string, sale_year int, precinct int, misdemeanor double, non_major_felony double, major_felony double, violation double"
    sales = spark.createDataFrame([("10001", 2018, 9, 1.0, 1.0, 1.0, None)], cols)
    population = spark.createDataFrame([("10001", 0)], "zip_code string, population bigint")
    per_zip = crime.precinct_crimes(crime.populated_sales(sales, population))
    assert rows(crime.crime_index(per_zip, crime.precinct_zip_counts(per_zip)), "zip_code", "crime_index") == [("10001", None)]


def test_complaint_scores_keep_one_sided_zips(spark):
    reqs = [("a", "Noise")] * 3 + [("a", "Noise - Vehicle"), ("a", "Noise - Park"), ("a", "NOISE")] + \
        [("a", "Street Condition")] * 2 + [("b", "Street Condition")] * 5 + [("b", "Street Condition ")] + [(None, "Noise")]
    counts = spark.createDataFrame(reqs, "zip_code string, complaint_type string").groupBy("zip_code", "complaint_type").agg(
        F.count(F.lit(1)).alias("requests"))
    got = rows(complaints.complaint_scores(counts), "zip_code", "noise_count", "quiet_community", "good_street_condition")
    assert got == [("a", 4, 0.25, 0.5), ("b", None, None, 0.2)]


def test_latest_state_keeps_newest_version(spark):
    df = spark.createDataFrame(
        [(1, "Open", 1), (1, "Closed", 3), (1, "Closed", 3), (2, "Open", 5), (1, "Pending", 2)],
        "unique_key bigint, status string, received_at int",
    )
    assert rows(complaints.latest_state(df), "unique_key", "status") == [(1, "Closed"), (2, "Open")]


def test_medical_summary_pairs_and_one_sided(spark):
    fac = spark.createDataFrame([("a", "hospital", 2), ("a", "nursing_facility", 1), ("c", "hospital", 4)],
                                "zip_code string, hospital_type string, hospital_count bigint")
    pay = spark.createDataFrame([("a", "inpatient", 10.0), ("a", "outpatient", 5.0), ("b", "inpatient", 7.0)],
                                "zip_code string, patient_type string, average_payment double")
    got = rows(health.medical_summary(fac, pay), "zip_code", "hospital_type", "patient_type")
    assert len([g for g in got if g[0] == "a"]) == 4
    assert ("b", None, "inpatient") in got and ("c", "hospital", None) in got


def test_station_routes_and_route_counts(spark):
    subway = spark.createDataFrame([(1, 40.0, -74.0, "A C"), (1, 40.0, -74.0, "A"), (2, 40.1, -74.0, None),
                                    (3, 40.2, -74.0, "B  b")],
                                   "station_id bigint, station_lat double, station_lon double, daytime_routes string")
    routes = amenities.station_routes(subway)
    assert rows(routes, "station_id", "daytime_routes") == [(1, "A A C"), (2, None), (3, "B  b")]
    counts = amenities.route_counts(routes.withColumn("zip_code", F.lit("z")))
    assert rows(counts, "subway_routes", "subway_station_num") == [("A", 2), ("B", 1), ("C", 1), ("b", 1)]


def test_fill_with_mean(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, 2.0, None), (None, None, None)], "i int, d double, n double")
    filled = features.fill_with_mean(df, ["i", "d", "n"])
    assert filled.dtypes == df.dtypes
    assert [tuple(r) for r in filled.collect()] == [(1, 1.0, None), (2, 2.0, None), (1, 1.5, None)]


def test_null_fractions(spark):
    from zipscope.operators.quality import column_null_fractions

    df = spark.createDataFrame([(1,), (None,), (None,), (4,)], "x int")
    assert rows(column_null_fractions(df), "column_name", "missing_fraction") == [("x", 0.5)]


def test_recommend_scores_and_ties(spark):
    prof = spark.createDataFrame(
        [("b", 100, 1.0, 5, 5, 0.5, 0.5), ("a", 100, 1.0, 5, 5, 0.5, 0.5), ("c", 300, None, 1, 1, 0.1, None)],
        "zip_code string, price_square_feet int, crime_index double, citybike_station_num bigint, "
        "food_store_num bigint, quiet_community double, good_street_condition double",
    )
    got = [tuple(r) for r in profile.recommend_zips(prof).collect()]
    assert [g[:2] for g in got] == [(1, "a"), (2, "b"), (3, "c")]
    assert math.isclose(got[0][2], (2 * 1 + 1 * 0.5 + 1 + 1 + 1 + 0.5) / 7)
    assert math.isclose(got[2][2], (0 + 0.5 + 0 + 0 + 0 + 0.5) / 7)


CENTROIDS = [("10001", 40.75, -74.00), ("10002", 40.72, -73.99)]


def test_nearest_zip_worked_case(spark):
    cents = spark.createDataFrame(CENTROIDS, "zip_code string, lat double, lon double")
    pts = spark.createDataFrame([(1, 40.749, -74.00), (2, 40.79, -74.00), (3, 40.80, -74.00), (4, None, -74.0)],
                                "id int, latitude double, longitude double")
    got = {r["id"]: (r["zip_code"], r["distance_miles"]) for r in geocode.nearest_zip(pts, cents).collect()}
    assert got[1][0] == "10001" and abs(got[1][1] - 0.069) < 1e-3
    assert got[2][0] == "10001" and abs(got[2][1] - 2.764) < 1e-3
    assert got[3] == (None, None) and got[4] == (None, None)


def test_nearest_zip_tie_goes_to_smaller_zip(spark):
    cents = spark.createDataFrame([("20002", 40.0, -74.01), ("20001", 40.0, -74.01)], "zip_code string, lat double, lon double")
    pts = spark.createDataFrame([(1, 40.0, -74.0)], "id int, latitude double, longitude double")
    assert geocode.nearest_zip(pts, cents).first()["zip_code"] == "20001"


def _brute(points, cents, radius):
    out = {}
    for pid, lat, lon in points:
        best = None
        if lat is not None and lon is not None:
            for z, clat, clon in cents:
                p1, p2 = math.radians(lat), math.radians(clat)
                a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(clon) - math.radians(lon)) / 2) ** 2
                d = 2 * 3958.8 * math.asin(min(1.0, math.sqrt(a)))
                if d <= radius and (best is None or (d, z) < best):
                    best = (d, z)
        out[pid] = best[1] if best else None
    return out


@pytest.mark.parametrize("shuffle", [False, True])
def test_nearest_zip_equals_brute_force_everywhere(spark, shuffle):
    import random

    rng = random.Random(7)
    cents = [(f"{i:05d}", rng.uniform(-89.99, 89.99), rng.uniform(-180, 180)) for i in range(300)]
    # Dense clusters near a pole and across the antimeridian, where grid cells are tricky.
    cents += [(f"9{i:04d}", 89.95 + rng.uniform(0, 0.04), rng.uniform(-180, 180)) for i in range(20)]
    cents += [(f"8{i:04d}", rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179.95, 180)) for i in range(20)]
    points = []
    for i in range(3000):
        z, clat, clon = rng.choice(cents)
        points.append((i, max(-90.0, min(90.0, clat + rng.uniform(-0.06, 0.06))), ((clon + rng.uniform(-0.3, 0.3) + 180) % 360) - 180))
    points.append((-1, None, 10.0))
    cdf = spark.createDataFrame(cents, "zip_code string, lat double, lon double")
    pdf = spark.createDataFrame(points, "id int, latitude double, longitude double")
    got = {r["id"]: r["zip_code"] for r in geocode.nearest_zip(pdf, cdf, broadcast_candidates=not shuffle).collect()}
    assert got == _brute(points, cents, 3.0)


def test_geocode_plan_has_no_cartesian_product_or_python(spark):
    cents = spark.createDataFrame(CENTROIDS, "zip_code string, lat double, lon double")
    pts = spark.createDataFrame([(1, 40.749, -74.00)], "id int, latitude double, longitude double")
    plan = geocode.nearest_zip(pts, cents)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan and "Python" not in plan


def test_cleaning_helpers(spark):
    from zipscope.operators import cleaning

    df = spark.createDataFrame([("1", "2.5", "b"), ("x", None, "a")], "i string, d string, z string")
    cast = cleaning.cast_columns(df, ["i", "d"], "double")
    assert [tuple(r) for r in cast.collect()] == [(1.0, 2.5, "b"), (None, None, "a")]
    assert cleaning.drop_incomplete(cast, ["i"]).count() == 1
    other = spark.createDataFrame([("a", "3", "4")], "z string, i string, d string")
    assert cleaning.union_years([df, other, other]).count() == 4
    assert [r["z"] for r in cleaning.sort_by_zip(df, limit=1, zip_col="z").collect()] == ["a"]


def test_separate_scores_and_crime_fan_out(spark):
    counts = spark.createDataFrame([("10001", "Noise", 4), ("10002", "Street Condition", 5)],
                                   "zip_code string, complaint_type string, requests bigint")
    assert rows(complaints.noise_score(counts), "zip_code", "quiet_community") == [("10001", 0.25)]
    assert rows(complaints.street_score(counts), "zip_code", "good_street_condition") == [("10002", 0.2)]
    base = spark.createDataFrame([("10001",)], "zip_code string")
    for c in ["income_level", "age_level", "family_percent_level", "state_code", "city", "county", "state_name"]:
        base = base.withColumn(c, F.lit(None).cast("string"))
    for c in ["area_land_meters", "internal_point_lat", "internal_point_lon", "population_density"]:
        base = base.withColumn(c, F.lit(None).cast("double"))
    crime_rows = spark.createDataFrame([("10001", 10.0), ("10001", 20.0), ("10001", None)], "zip_code string, crime_index double")
    empty = spark.createDataFrame([], "zip_code string, citybike_station_num bigint, price_square_feet int, "
                                      "food_store_num bigint, quiet_community double, good_street_condition double")
    args = (base, empty, empty, crime_rows, empty, empty)
    assert rows(profile.zip_profile(*args), "zip_code", "crime_index") == [("10001", 15.0)]
    assert profile.zip_profile(*args, crime_rollup=None).count() == 3


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from zipscope.sources.tables import load_table

    raw = load_table(spark, sf001, "complaints")
    a = complaints.complaint_type_counts(complaints.latest_state(raw))
    b = complaints.complaint_type_counts(complaints.latest_state(raw.repartition(13, "received_at")))
    def keyed(df):
        return sorted((r["zip_code"] or "", r["complaint_type"], r["requests"]) for r in df.collect())

    assert keyed(a) == keyed(b)


def _zip_rule(value, pad):
    import re

    if value is None:
        return None
    t = value.strip(" ")
    if re.fullmatch(r"[0-9]{5}(-[0-9]{4})?", t):
        return t[:5]
    if pad and re.fullmatch(r"[0-9]{4}", t):
        return "0" + t
    return None


def _number_rule(value):
    import re

    if value is None:
        return None
    t = value.strip(" ").replace(",", "")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


def test_text_rules_equal_a_plain_python_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    chars = st.sampled_from(list("0123456789- ,.ab"))
    values = st.lists(st.one_of(st.none(), st.text(chars, max_size=11)), min_size=50, max_size=200)

    @settings(max_examples=5, deadline=None)
    @given(values)
    def check(batch):
        df = spark.createDataFrame([(v,) for v in batch], "s string")
        got = df.select(
            zip5_text("s").alias("a"), zip5_text("s", pad_four_digits=True).alias("b"), parse_numeric_text("s").alias("n")
        ).collect()
        for v, r in zip(batch, got):
            assert (r["a"], r["b"]) == (_zip_rule(v, False), _zip_rule(v, True)), v
            assert r["n"] == _number_rule(v), v

    check()


def _brute_daily_noise(rows):
    import datetime as dt

    out = {}
    for key, created, received, zip_raw, ctype in rows:
        earlier = [c for _, c, r, _, _ in rows if r < received and c is not None]
        m = max(earlier) if earlier else None
        if created is None or (m is not None and created < m - dt.timedelta(days=3)):
            continue
        z = _zip_rule(zip_raw, False)
        if z is None or ctype not in complaints.NOISE_TYPES:
            continue
        out.setdefault((z, created.date()), set()).add(key)
    return sorted((z, d, len(keys)) for (z, d), keys in out.items())


@pytest.mark.parametrize("step", [3600, 1])  # seconds: many hours with few arrivals, or few minutes with many
def test_daily_noise_equals_a_per_row_brute_force(spark, step):
    import datetime as dt
    import random

    rng = random.Random(3)
    t0 = dt.datetime(2019, 5, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        received = t0 + dt.timedelta(seconds=step * rng.randrange(0, 400))  # many equal arrival times
        age = rng.choice([0, 5, 30, 80, 200]) if step > 1 else 200 - i / 3 - rng.choice([0, 75])
        created = None if rng.random() < 0.05 else received - dt.timedelta(hours=age)
        rows.append((rng.randrange(0, 300), created, received, rng.choice(["10001", " 10002 ", "10003-1234", "N/A", None]),
                     rng.choice(["Noise", "Noise - Vehicle", "Noise - Park", "Street Condition"])))
    df = spark.createDataFrame(rows, "unique_key bigint, created_date timestamp, received_at timestamp, incident_zip string, complaint_type string")
    from zipscope.operators import noise

    got = sorted(tuple(r) for r in noise.daily_noise_counts(df).collect())
    assert got == _brute_daily_noise(rows)


def test_amenity_counts_fill_zero_and_hospital_keeps_empty_zips(spark):
    zips = spark.createDataFrame([("10001",), ("10002",)], "zip_code string")
    bikes = spark.createDataFrame([("10001", 3)], "zip_code string, citybike_station_num bigint")
    subway = spark.createDataFrame([("10009", 2)], "zip_code string, sub_station_num bigint")
    food = spark.createDataFrame([], "zip_code string, food_store_num bigint")
    got = rows(amenities.zip_amenity_counts(zips, bikes, subway, food), "zip_code", "bike_stations", "subway_stations", "food_stores")
    assert got == [("10001", 3, 0, 0), ("10002", 0, 0, 0)]
    summary = spark.createDataFrame([("10001", "hospital", 2, "inpatient", 5.0), ("10009", "hospital", 1, None, None)],
                                    "zip_code string, hospital_type string, hospital_count bigint, patient_type string, average_payment double")
    got = rows(health.hospital_by_zip(zips, summary), "zip_code", "hospital_type", "patient_type")
    assert got == [("10001", "hospital", "inpatient"), ("10002", None, None)]


def test_recommend_with_filter_and_custom_weights(spark):
    prof = spark.createDataFrame(
        [("10001", 100, 5.0, "County A"), ("10002", 300, 1.0, "County A"), ("10003", 50, 9.0, "County B")],
        "zip_code string, price_square_feet int, crime_index double, county string",
    )
    top = profile.recommend_zips(prof, {"crime_index": -1.0}, k=5, filters=F.col("county") == "County A")
    assert [(r["rank"], r["zip_code"], r["score"]) for r in top.collect()] == [(1, "10002", 1.0), (2, "10001", 0.0)]
    cheap = profile.recommend_zips(prof, {"price_square_feet": -1.0}, k=1)
    assert [r["zip_code"] for r in cheap.collect()] == ["10003"]


def test_property_identity_ignores_case_and_spacing(spark):
    # Made-up addresses for the test.
    sales = spark.createDataFrame(
        [(1, "10001", " 12  Main St"), (2, "10001", "12 main st "), (3, "10001", "14 Main St"), (4, "bad", "1 X St")],
        "sale_id bigint, zip_code string, address string",
    )
    got = rows(housing.approx_distinct_properties(sales), "zip_code", "properties")
    assert got == [("10001", 2)]


def test_nearest_zip_refuses_to_shadow_a_column(spark):
    cents = spark.createDataFrame(CENTROIDS, "zip_code string, lat double, lon double")
    pts = spark.createDataFrame([(1, "10001", 40.749, -74.00)], "id int, zip_code string, latitude double, longitude double")
    with pytest.raises(ValueError):
        geocode.nearest_zip(pts, cents)
    assert geocode.nearest_zip(pts, cents, zip_col="nearest_zip").first()["nearest_zip"] == "10001"


def test_every_spelling_of_a_complaint_type_counts(spark):
    from zipscope.operators import complaint_types

    # Made-up counts: rare and frequent spellings, other languages, a type without letters, and none at all.
    spellings = [("1", "NOISE", 9), ("1", "Noise", 1), ("1", " noise ", 1), ("2", "Ruido - Residencial", 2), ("2", "Noise - Residential", 3), ("2", "Rodent", 5), ("1", "RODENT", 4), ("1", "??", 1), ("3", None, 7), ("3", "Calle condición", 2)]
    counts = spark.createDataFrame(spellings, "zip_code string, complaint_type string, requests long")
    found = complaint_types.standard_types(counts)
    assert {r["complaint_type"]: r["standard_type"] for r in found.collect()} == {
        "NOISE": "Noise", "Noise": "Noise", " noise ": "Noise", "Ruido - Residencial": "Noise - Residential", "Noise - Residential": "Noise - Residential",
        "Rodent": "Rodent", "RODENT": "Rodent", "??": "??", "Calle condición": "Street Condition",
    }
    assert rows(complaints.complaint_scores(complaint_types.with_standard_types(counts, found)), "zip_code", "noise_count", "street_condition_count") == [("1", 11, None), ("2", 5, None), ("3", None, 2)]
    assert complaint_types.type_suggestions(counts, {}).where("complaint_type like 'Ruido%'").isEmpty()
