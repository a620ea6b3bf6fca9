"""Tables behind the search page: like places, fair prices, ways to work and to care, and the ZIP report.

Each function takes ``(spark, input_dir)`` and returns one table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from zipscope.operators import amenities, comparables, complaints, profile
from zipscope.plans import forecast_job, profile_job
from zipscope.plans.profile_job import ProfileInputs
from zipscope.session import reliable_checkpoint, table_dir
from zipscope.sources.sinks import read_table, write_and_read


def street_problem_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Street problems opened, closed and still open per ZIP and day."""
    columns = ("complaint_type", "created_date", "closed_date", "incident_zip")
    return complaints.street_backlog(ProfileInputs(spark, input_dir).complaints_latest(*columns))


def comparable_sale_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every sale's price per square foot beside the median of like sales in the year before it."""
    return comparables.comparable_prices(ProfileInputs(spark, input_dir).sales_raw)


def cheaper_similar_zips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ten cheaper places like each New York ZIP."""
    return comparables.cheaper_similar_zips(reliable_checkpoint(ProfileInputs(spark, input_dir).profile))


CHEAPER_SIMILAR_ZIPS_SQL = comparables.cheaper_similar_zips_sql(profile_job.ZIP_LIVABILITY_PROFILE_SQL)


def care_cost_by_distance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Providers worth the trip from each New York ZIP, for every treatment."""
    src = ProfileInputs(spark, input_dir)
    return comparables.providers_worth_the_trip(src.raw("medicare_charges"), src.zip_areas, src.spine, src.state)


def subway_transfers_between_zips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fewest changes of train between any two ZIPs that trains connect."""
    return amenities.transfers_between_zips(reliable_checkpoint(amenities.station_lines(ProfileInputs(spark, input_dir).stations_geocoded)))


SUBWAY_TRANSFERS_BETWEEN_ZIPS_SQL = amenities.transfers_between_zips_sql(profile_job.STATIONS_GEOCODED_SQL)


def zip_report(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """All that the published tables say about a New York ZIP in one row; written as the report table.

    Reads the profile, subway, hospital and price tables as other jobs left them, and runs the
    job of a table that is not there yet.
    """
    place = lambda name: f"{output_dir.rstrip('/')}/{name}" if output_dir else table_dir(spark, name, input_dir)

    def published(name: str, job: Callable[..., object]) -> DataFrame:
        try:
            return read_table(spark, place(name))
        except FileNotFoundError:
            job(spark, input_dir, output_dir)
            return read_table(spark, place(name))

    report = profile.zip_report(
        published("profile", profile_job.run_profile_job),
        published("subway", profile_job.subway_route_table),
        published("hospital", profile_job.hospital_by_zip),
        published("price_timeline", forecast_job.run_forecast_job),
        forecast_job.FORECAST_YEAR,
    )
    return write_and_read(spark, report, place("zip_report"))
