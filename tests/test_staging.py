"""Loads, sinks and staging jobs: declared schemas, replacement, partition overwrite, merges."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from zipscope.plans import profile_job, staging_job
from zipscope.sources.merged import merge_latest, merged_parts, read_merged
from zipscope.sources.sinks import read_table, write_and_read, write_table
from zipscope.sources.tables import SchemaMismatch, csv_scan, load_table


def test_mismatched_column_type_fails_the_load(spark, scratch):
    folder = os.path.join(scratch, "in")
    spark.createDataFrame([(1, 10025)], "sale_id bigint, zip_code int").write.parquet(f"{folder}/property_sales.parquet")
    with pytest.raises(SchemaMismatch):
        load_table(spark, folder, "property_sales")


def test_declared_schema_load_reads_only_needed_columns(spark, sf0001):
    plan = load_table(spark, sf0001, "complaints").select("unique_key").where("unique_key > 5")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<unique_key:bigint>" in plan
    assert "PushedFilters: [IsNotNull(unique_key), GreaterThan(unique_key,5)]" in plan


def test_csv_scan_checks_header_and_nulls_bad_values(spark, scratch):
    path = os.path.join(scratch, "x.csv")
    with open(path, "w") as f:
        f.write("zip_code,population\n10001,5\n10002,abc\n")
    df = csv_scan(spark, path, "zip_code string, population bigint")
    assert sorted(tuple(r) for r in df.collect()) == [("10001", 5), ("10002", None)]
    with pytest.raises(Exception):
        csv_scan(spark, path, "zip string, population bigint").collect()


def test_profile_job_rerun_replaces_tables(spark, sf0001, scratch):
    first = profile_job.run_profile_job(spark, sf0001, scratch)
    n = {k: v.count() for k, v in first.items()}
    second = profile_job.run_profile_job(spark, sf0001, scratch)
    assert {k: v.count() for k, v in second.items()} == n
    prof = second["profile"]
    assert prof.select("zip_code").distinct().count() == prof.count()


def test_staged_years_overwrite_only_present_partitions(spark, sf0001, scratch):
    out = staging_job.sales_staged_by_year(spark, sf0001, scratch)
    before = {r["sale_year"]: r["rows"] for r in out.collect()}
    path = f"{scratch}/sales_by_year"
    # Rewrite one year only: the other partitions must survive untouched.
    from zipscope.sources.sinks import overwrite_partitions

    one = spark.read.parquet(path).where("sale_year = 2019").collect()
    overwrite_partitions(spark.createDataFrame(one, spark.read.parquet(path).where("sale_year = 2019").schema), path, ["sale_year"])
    after = {r["sale_year"]: r["rows"] for r in spark.read.parquet(path).groupBy("sale_year").agg(F.count(F.lit(1)).alias("rows")).collect()}
    assert after == before


def test_merge_is_idempotent_and_keeps_newest(spark, scratch):
    target = os.path.join(scratch, "state")
    schema = "unique_key bigint, status string, received_at int"
    merge_latest(spark, spark.createDataFrame([(1, "Open", 1), (2, "Open", 1)], schema), target, "unique_key", "received_at")
    update = spark.createDataFrame([(1, "Closed", 2), (3, "Open", 2), (2, "Stale", 0)], schema)
    merge_latest(spark, update, target, "unique_key", "received_at")

    def current():
        return sorted(tuple(r) for r in read_merged(spark, target, "unique_key", "received_at").select("unique_key", "status", "received_at").collect())

    once = current()
    for _ in range(3):
        merge_latest(spark, update, target, "unique_key", "received_at")
    assert once == current() == [(1, "Closed", 2), (2, "Open", 1), (3, "Open", 2)]
    merge_latest(spark, update.limit(0), target, "unique_key", "received_at")
    assert current() == once


def test_a_merged_table_has_few_parts_after_many_merges(spark, scratch):
    target, want = os.path.join(scratch, "state"), {}
    first = spark.range(50_000).select(F.col("id").alias("key"), F.lit(0).alias("at"), F.uuid().alias("text"))
    merge_latest(spark, first, target, "key", "at")
    for k in range(1, 41):
        merge_latest(spark, spark.createDataFrame([(k % 7, k, "x"), (100_000 + k, k, "y")], "key long, at int, text string").coalesce(1), target, "key", "at")
        want |= {k % 7: k, 100_000 + k: k}
        assert len(merged_parts(spark, target)) < 7
    rows = {r["key"]: r["at"] for r in read_merged(spark, target, "key", "at").where("at > 0").collect()}
    assert rows == want and read_merged(spark, target, "key", "at").count() == 50_040
    # Small merges never touch the large first part, and earlier states can still be read.
    assert merged_parts(spark, target)[-1][:2] == (1, 1)
    assert read_merged(spark, target, "key", "at", upto=3).where("at > 0").count() == 4


def test_stopped_and_repeated_merges_do_no_harm(spark, scratch):
    target, schema = os.path.join(scratch, "state"), "key int, at int"
    for k in (1, 2, 3):
        merge_latest(spark, spark.createDataFrame([(k, k)], schema), target, "key", "at", merge=k)
    # A merge that was stopped while it wrote leaves a folder without the mark of success.
    os.makedirs(f"{target}/m0000000001-0000000004-{'0' * 32}")
    before = sorted(os.listdir(target))
    merge_latest(spark, spark.createDataFrame([(9, 9)], schema), target, "key", "at", merge=3)
    assert sorted(os.listdir(target)) == before
    merge_latest(spark, spark.createDataFrame([(1, 4)], schema), target, "key", "at", merge=4)
    assert sorted(tuple(r) for r in read_merged(spark, target, "key", "at").collect()) == [(1, 4), (2, 2), (3, 3)]


def test_quarantine_reasons_in_order(spark, sf001):
    got = staging_job.sales_quarantine(spark, sf001)
    assert {r["reason"] for r in got.collect()} <= {"zip", "year", "price"}
    assert got.count() == got.select("sale_id").distinct().count()


def test_approx_median_rank_within_one_percent(spark, odd_dir):
    from zipscope.operators.housing import price_per_sqft, typed_sales

    approx = {r["zip_code"]: (r["sales"], r["median_pps"]) for r in staging_job.approx_median_price_per_sqft_by_zip(spark, odd_dir).collect()}
    sales = typed_sales(load_table(spark, odd_dir, "property_sales")).where("zip_code IS NOT NULL AND sale_year > 2013")
    exact = {}
    for r in sales.select("zip_code", price_per_sqft().alias("pps")).where("pps IS NOT NULL").collect():
        exact.setdefault(r["zip_code"], []).append(r["pps"])
    assert set(approx) == set(exact)
    for z, values in exact.items():
        values.sort()
        n, median = approx[z]
        assert n == len(values)
        mid = (n - 1) / 2
        ranks = [i for i, v in enumerate(values) if v == median]
        assert ranks and min(abs(i - mid) for i in ranks) <= max(1.0, 0.01 * n)


def test_approx_distinct_properties_within_five_percent(spark, sf001):
    from zipscope.functions.zips import zip5_text
    from zipscope.operators.housing import normalized_address

    approx = {r["zip_code"]: r["properties"] for r in staging_job.approx_distinct_properties_by_zip(spark, sf001).collect()}
    raw = load_table(spark, sf001, "property_sales")
    exact = {
        r["z"]: r["n"]
        for r in raw.select(zip5_text("zip_code").alias("z"), normalized_address().alias("a"))
        .where("z IS NOT NULL").groupBy("z").agg(F.count_distinct("a").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    good = sum(1 for z in exact if abs(approx[z] - exact[z]) <= 0.05 * exact[z])
    assert good >= 0.95 * len(exact)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_census_bands_scan_the_census_once(spark, sf0001):
    plan = _plan(profile_job.ProfileInputs(spark, sf0001).levels)
    assert plan.count("FileScan parquet") == 1


def test_request_counts_never_read_the_long_text_columns(spark, sf0001):
    plan = _plan(profile_job.ProfileInputs(spark, sf0001).complaint_counts)
    assert "resolution_description" not in plan and "incident_address" not in plan
    assert "Python" not in plan


def test_profile_joins_are_not_cartesian(spark, sf0001):
    plan = _plan(profile_job.ProfileInputs(spark, sf0001).profile)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_csv_keeps_every_value(spark, scratch):
    # Made-up text of everything that CSV could change.
    texts = ["a,b", 'say "hi"', '"', '""', "\\", 'back\\"slash', "\\N", "null", "NaN", "", " ", "  both ends ", "two\nlines", "carriage\rreturn", "dos\r\nline", "\n", "#not a comment", "é 漢 😀", "\ttab", "x" * 70_000, "\x00", "1.0", None]
    schema = "key int, text string, more string, n bigint, x double, b boolean, day date, at timestamp"
    at = datetime(2019, 11, 3, 5, 30, 0, 123456, tzinfo=timezone.utc)
    rows = [(k, t, texts[-k - 1], 2**62 + k, 0.1 * k, k % 2 == 0, at.date(), at + timedelta(minutes=30 * k, microseconds=k)) for k, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, rows[0], (None,) * 8], schema)
    path = os.path.join(scratch, "export_csv")
    write_table(df, path, fmt="csv")
    back = csv_scan(spark, path, schema)
    assert back.schema == df.schema and back.count() == df.count()
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    with pytest.raises(Exception):
        write_table(df, path, fmt="csv")


def test_csv_of_one_task_is_read_by_several(spark, scratch):
    write_table(spark.range(120_000).coalesce(1), f"{scratch}/many.csv", fmt="csv")
    back = csv_scan(spark, f"{scratch}/many.csv", "id bigint")
    assert len(back.inputFiles()) == 3
    assert back.distinct().count() == 120_000


def test_service_requests_survive_csv(spark, odd_dir, scratch):
    raw = load_table(spark, odd_dir, "complaints")
    write_table(raw, f"{scratch}/complaints.csv", fmt="csv")
    loaded = staging_job.complaints_typed_load(spark, scratch)
    assert loaded.schema == raw.schema
    assert loaded.exceptAll(raw).count() == raw.exceptAll(loaded).count() == 0


@pytest.mark.parametrize("header", ["zip_code,people", "population,zip_code", "zip_code", "zip_code,population,more"])
def test_a_csv_file_with_another_header_fails_the_read(spark, scratch, header):
    folder = os.path.join(scratch, "t.csv")
    os.mkdir(folder)
    n = header.count(",")
    for name, first in (("a.csv", "zip_code,population"), ("b.csv", header)):
        with open(os.path.join(folder, name), "w") as f:
            f.write(f"{first}\n" + "1" + ",1" * (1 if name == "a.csv" else n) + "\n")
    df = csv_scan(spark, folder, "zip_code string, population bigint")
    for read in (df.collect, df.count, df.select("zip_code").collect):
        with pytest.raises(Exception, match="header|Header"):
            read()


def test_a_csv_value_of_another_type_stops_the_job(spark, scratch):
    with open(os.path.join(scratch, "gdp_yearly.csv"), "w") as f:
        f.write("gdp_year,gdp_growth_rate\n2018,2.9\n2019,about 2\n")
    with pytest.raises(Exception, match="about 2|MALFORMED"):
        load_table(spark, scratch, "gdp_yearly").collect()


def test_jobs_read_catalog_tables_by_name(spark, sf0001, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS city_raw LOCATION '{scratch}/city_raw'")
    for name in ("property_sales", "zip_areas"):
        load_table(spark, sf0001, name).write.mode("overwrite").option("path", f"{scratch}/{name}").saveAsTable(f"city_raw.{name}")
    assert staging_job.sales_typed_load(spark, "city_raw").exceptAll(staging_job.sales_typed_load(spark, sf0001)).count() == 0
    assert staging_job.sales_staged_by_year(spark, "city_raw").count() == staging_job.sales_staged_by_year(spark, sf0001).count()
    spark.table("city_raw.zip_areas").drop("county").write.option("path", f"{scratch}/other").saveAsTable("city_raw.gdp_yearly")
    with pytest.raises(SchemaMismatch, match="gdp_year"):
        load_table(spark, "city_raw", "gdp_yearly")


def test_sales_panel_reads_only_the_columns_it_uses(spark, sf0001):
    from zipscope.plans.forecast_job import ForecastInputs

    plan = _plan(ForecastInputs(spark, sf0001).panel)
    assert "address" not in plan and "neighborhood" not in plan and "building_class_category" not in plan
    assert "PushedFilters: [IsNotNull(sale_year)" in plan


def test_rerun_on_changed_input_holds_only_that_input(spark, sf0001, scratch):
    for name in ("property_sales", "complaints"):
        load_table(spark, sf0001, name).write.parquet(f"{scratch}/{name}.parquet")
    before = staging_job.complaints_latest_state(spark, scratch).count(), staging_job.sales_staged_by_year(spark, scratch).count()
    for name, part in (("property_sales", "sale_year = 2018"), ("complaints", "unique_key % 3 = 0")):
        load_table(spark, sf0001, name).where(part).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
    keys = load_table(spark, scratch, "complaints").select("unique_key").distinct().count()
    assert staging_job.complaints_latest_state(spark, scratch).count() == keys < before[0]
    assert [r["sale_year"] for r in staging_job.sales_staged_by_year(spark, scratch).collect()] == [2018]
    assert before[1] > 1


def test_a_published_table_is_its_newest_version(spark, scratch):
    for n in (1, 2):
        write_and_read(spark, spark.range(n), f"{scratch}/t")
    assert read_table(spark, f"{scratch}/t").count() == 2
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{scratch}/none")


def test_tables_load_the_same_from_csv(spark, sf0001, scratch):
    raw = load_table(spark, sf0001, "property_sales")
    write_table(raw, f"{scratch}/property_sales.csv", fmt="csv")
    assert staging_job.sales_staged_by_year(spark, scratch).exceptAll(staging_job.sales_staged_by_year(spark, sf0001)).count() == 0
    assert load_table(spark, scratch, "property_sales").schema == raw.schema


def test_long_integer_zips_stay_whole(spark):
    from zipscope.functions.zips import zip5_int

    rows = spark.createDataFrame([(501,), (10025,), (123456,), (None,)], "z int").select(zip5_int("z")).collect()
    assert [r[0] for r in rows] == ["00501", "10025", "123456", None]


def test_text_with_a_fraction_casts_to_whole_numbers(spark):
    from zipscope.operators.cleaning import cast_columns, union_years

    df = spark.createDataFrame([("2018.0",), ("7",), ("x",), (None,)], "y string")
    assert [r[0] for r in cast_columns(df, ["y"], "int").collect()] == [2018, 7, None, None]
    with pytest.raises(Exception, match="y"):
        union_years([df, df.withColumnRenamed("y", "year")]).collect()


def test_ranking_a_published_profile_reads_no_raw_table(spark):
    from zipscope.plans.profile_job import recommend_zips

    published = spark.createDataFrame([("10001", 1.0), ("10002", 3.0), ("10003", 2.0)], "zip_code string, crime_index double")
    best = recommend_zips(spark, "no such folder", {"crime_index": -1.0}, k=2, published=published)
    assert [r["zip_code"] for r in best.collect()] == ["10001", "10003"]
