"""The profile job: ZIP spine, census bands, amenities, prices, crime, complaints, health.

``ProfileInputs`` loads each raw table once with its declared schema and builds
every intermediate lazily, so one job run shares scans and plans between the
tables it publishes. The module-level functions take ``(spark, input_dir)`` and
return one published table each; those that publish write it (replacing an
earlier run) under the session's work folder and return the stored rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from zipscope.operators import amenities, census, complaints, crime, geocode, health, housing, profile
from zipscope.session import reliable_checkpoint, table_dir
from zipscope.sources.sinks import write_and_read
from zipscope.sources.tables import load_table


class ProfileInputs:
    """Raw tables of one input folder and the intermediates built from them."""

    def __init__(self, spark: SparkSession, input_dir: str, state: str = "NY"):
        self.spark = spark
        self.input_dir = input_dir
        self.state = state
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """A raw table with its declared schema (checked once per job)."""
        if name not in self._raw:
            self._raw[name] = load_table(self.spark, self.input_dir, name)
        return self._raw[name]

    # ZIP spine and census
    @cached_property
    def zip_areas(self) -> DataFrame:
        return self.raw("zip_areas")

    @cached_property
    def zip_points(self) -> DataFrame:
        return geocode.zip_points(self.zip_areas)

    @cached_property
    def zip_cells(self) -> DataFrame:
        return geocode.prepared_cells(self.zip_points)

    def geocoded(self, points: DataFrame, lat: str = "latitude", lon: str = "longitude", zip_col: str = "zip_code") -> DataFrame:
        """Nearest ZIP point within three miles, sharing one candidate table per job."""
        return geocode.nearest_zip(points, self.zip_points, lat, lon, zip_col=zip_col, cells=self.zip_cells)

    @cached_property
    def spine(self) -> DataFrame:
        return census.state_zip_areas(self.zip_areas, self.state)

    @cached_property
    def levels(self) -> DataFrame:
        return census.census_levels(self.raw("census_acs"))

    @cached_property
    def population(self) -> DataFrame:
        return census.population_by_zip(self.raw("zip_population"))

    @cached_property
    def base(self) -> DataFrame:
        return census.zip_base(self.spine, self.population, self.levels)

    # Transit and stores
    @cached_property
    def bikes_geocoded(self) -> DataFrame:
        return self.geocoded(amenities.bike_station_extract(self.raw("bike_stations")))

    @cached_property
    def bike_counts(self) -> DataFrame:
        return amenities.count_by_zip(self.bikes_geocoded, "citybike_station_num")

    @cached_property
    def station_routes(self) -> DataFrame:
        return amenities.station_routes(self.raw("subway_stations"))

    @cached_property
    def stations_geocoded(self) -> DataFrame:
        return self.geocoded(self.station_routes, "station_lat", "station_lon")

    @cached_property
    def subway_counts(self) -> DataFrame:
        return amenities.count_by_zip(self.stations_geocoded, "sub_station_num")

    @cached_property
    def subway_routes(self) -> DataFrame:
        return amenities.route_counts(self.stations_geocoded)

    @cached_property
    def food_stores(self) -> DataFrame:
        return self.raw("food_stores")

    @cached_property
    def food_counts(self) -> DataFrame:
        return amenities.food_stores_by_zip(self.food_stores)

    # Sales and crime
    @cached_property
    def sales_raw(self) -> DataFrame:
        return self.raw("property_sales")

    def sales(self, *columns: str) -> DataFrame:
        return housing.typed_sales(self.sales_raw, list(columns) or None)

    @cached_property
    def prices(self) -> DataFrame:
        sales = self.sales("zip_code", "sale_year", "sale_price", "land_square_feet", "building_age")
        return housing.avg_price_per_sqft(sales)

    @cached_property
    def precinct_crimes(self) -> DataFrame:
        return crime.precinct_crimes(crime.populated_sales(self.sales_raw, self.population))

    @cached_property
    def precinct_counts(self) -> DataFrame:
        return crime.precinct_zip_counts(self.precinct_crimes)

    @cached_property
    def crime(self) -> DataFrame:
        return crime.crime_index(self.precinct_crimes, self.precinct_counts)

    # Service requests
    def complaints_latest(self, *columns: str) -> DataFrame:
        """Current version of every request, carrying only ``columns`` (all when none given)."""
        raw = self.raw("complaints")
        if columns:
            raw = raw.select("unique_key", "received_at", *[c for c in columns if c not in ("unique_key", "received_at")])
        return complaints.latest_state(raw)

    @cached_property
    def complaint_counts(self) -> DataFrame:
        return complaints.complaint_type_counts(self.complaints_latest("incident_zip", "complaint_type"))

    @cached_property
    def complaint_scores(self) -> DataFrame:
        return complaints.complaint_scores(self.complaint_counts)

    # Health
    @cached_property
    def payments(self) -> DataFrame:
        return health.payments_by_zip(self.raw("medicare_charges"))

    @cached_property
    def facilities(self) -> DataFrame:
        return health.facility_counts(self.raw("health_facilities"))

    @cached_property
    def medical(self) -> DataFrame:
        return health.medical_summary(self.facilities, self.payments)

    @cached_property
    def hospital(self) -> DataFrame:
        return health.hospital_by_zip(self.spine, self.medical)

    # Profile
    @cached_property
    def profile(self) -> DataFrame:
        return self.profile_with(self.complaint_scores)

    def profile_with(self, scores: DataFrame) -> DataFrame:
        return profile.zip_profile(self.base, self.bike_counts, self.prices, self.crime, self.food_counts, scores)


def _publish(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None, input_dir: str) -> DataFrame:
    path = f"{output_dir.rstrip('/')}/{name}" if output_dir else table_dir(spark, name, input_dir)
    return write_and_read(spark, df, path)


def state_zip_areas(spark: SparkSession, input_dir: str) -> DataFrame:
    """ZIP spine of New York: land area, internal point and opaque geometry."""
    return ProfileInputs(spark, input_dir).spine


def census_levels(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Income, age and family-share bands per valid census ZIP; written for later jobs."""
    return _publish(spark, ProfileInputs(spark, input_dir).levels, "census_levels", output_dir, input_dir)


def population_by_zip(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Population per five-character ZIP from the whole-ZIP slices; written for later jobs, sorted by ZIP."""
    stored = _publish(spark, ProfileInputs(spark, input_dir).population, "population", output_dir, input_dir)
    return stored.orderBy("zip_code")


def subway_station_routes(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per subway station position with all its daytime routes joined."""
    return ProfileInputs(spark, input_dir).station_routes


def medicare_payments_by_zip(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean Medicare total payment per New York provider ZIP and patient type; one tagged table, written."""
    return _publish(spark, ProfileInputs(spark, input_dir).payments, "medicare_payments", output_dir, input_dir)


def medicare_payments_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows and mean Medicare total payment per New York ZIP, patient type and charge year."""
    return health.payments_by_year(ProfileInputs(spark, input_dir).raw("medicare_charges"))


def facility_counts_by_zip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Health facilities per ZIP and facility type, all states."""
    return ProfileInputs(spark, input_dir).facilities


def medical_summary(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Facility counts and payments per ZIP, keeping one-sided ZIPs; written as the medical summary table."""
    return _publish(spark, ProfileInputs(spark, input_dir).medical, "medical_summary", output_dir, input_dir)


def hospital_by_zip(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Medical rows for every New York ZIP; written as the hospital table, replacing an earlier run."""
    return _publish(spark, ProfileInputs(spark, input_dir).hospital, "hospital", output_dir, input_dir)


def bike_stations_geocoded(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every bike station with its nearest ZIP point within three miles."""
    return ProfileInputs(spark, input_dir).bikes_geocoded


def bike_stations_by_zip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bike stations per assigned ZIP."""
    return ProfileInputs(spark, input_dir).bike_counts


def subway_stations_by_zip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Subway station positions per assigned ZIP."""
    return ProfileInputs(spark, input_dir).subway_counts


def subway_route_table(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stations per ZIP and route; written as the subway table, replacing an earlier run."""
    return _publish(spark, ProfileInputs(spark, input_dir).subway_routes, "subway", output_dir, input_dir)


def zip_base(spark: SparkSession, input_dir: str) -> DataFrame:
    """New York spine with census bands and population density."""
    return ProfileInputs(spark, input_dir).base


def avg_price_per_sqft(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean truncated price per square foot of land and building age per ZIP, sales after 2013."""
    return ProfileInputs(spark, input_dir).prices


def precinct_zip_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct populated ZIPs with a 2018 sale per police precinct."""
    return ProfileInputs(spark, input_dir).precinct_counts


def crime_index_by_zip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct (ZIP, capped crime index) pairs for 2018 sales."""
    return ProfileInputs(spark, input_dir).crime


def complaint_type_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Requests per ZIP and complaint type, each request counted once in its latest version."""
    return ProfileInputs(spark, input_dir).complaint_counts


def complaint_scores(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quiet-community and street-condition scores per ZIP; written as the complaint table."""
    return _publish(spark, ProfileInputs(spark, input_dir).complaint_scores, "complaint", output_dir, input_dir)


def food_stores_by_zip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Retail food stores per ZIP."""
    return ProfileInputs(spark, input_dir).food_counts


def zip_amenity_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bike stations, subway stations and food stores for every ZIP of every state, zero when none."""
    src = ProfileInputs(spark, input_dir)
    return amenities.zip_amenity_counts(src.zip_areas, src.bike_counts, src.subway_counts, src.food_counts)


def run_profile_job(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> dict[str, DataFrame]:
    """Publish the profile, subway, hospital and complaint tables; return them as stored."""
    src = ProfileInputs(spark, input_dir)
    src.zip_cells  # size the shared geocoding candidates once, before the concurrent writes
    # The three tables are independent; their (small) Spark jobs run side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        pending = {
            name: pool.submit(_publish, spark, df, name, output_dir, input_dir)
            for name, df in [("complaint", src.complaint_scores), ("subway", src.subway_routes), ("hospital", src.hospital)]
        }
        stored = {name: job.result() for name, job in pending.items()}
    # Built from the stored complaint table rather than recomputing request state.
    stored["profile"] = _publish(spark, src.profile_with(stored["complaint"]), "profile", output_dir, input_dir)
    return stored


def zip_livability_profile(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole profile job; returns the stored profile table (one row per New York ZIP)."""
    return run_profile_job(spark, input_dir, output_dir)["profile"]


def county_profile_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """The New York ZIP profile rolled up per county."""
    return profile.county_summary(ProfileInputs(spark, input_dir).profile)


def recommend_zips(
    spark: SparkSession,
    input_dir: str,
    weights: dict[str, float] | None = None,
    k: int = 10,
    filters: Column | None = None,
    published: DataFrame | None = None,
) -> DataFrame:
    """Top ``k`` New York ZIPs for a user's preferences, or for the default ones.

    With a ``published`` profile table the raw tables are not read.
    """
    # The profile (one row per ZIP) is read twice: for the scaling bounds and for the ranking.
    rows = published if published is not None else reliable_checkpoint(ProfileInputs(spark, input_dir).profile)
    return profile.recommend_zips(rows, weights, k, filters)


# SQL statements of what the published tables hold, written for DuckDB over
# the raw tables registered as views under their own names. The nearest ZIP is
# found by brute force (every point against every ZIP point), which checks the
# grid join above.

_BIKE_NEAREST_SQL = geocode.nearest_zip_sql("SELECT * FROM bike_stations", ["station_id"], "latitude", "longitude")

BIKE_STATIONS_GEOCODED_SQL = f"""
SELECT b.station_id, b.latitude, b.longitude, b.name, b.region_id, n.zip_code, n.distance_miles
FROM bike_stations b LEFT JOIN ({_BIKE_NEAREST_SQL}) n ON b.station_id = n.station_id
"""

BIKE_STATIONS_BY_ZIP_SQL = f"""
SELECT zip_code, count(*) AS citybike_station_num FROM ({_BIKE_NEAREST_SQL}) n GROUP BY zip_code
"""

_STATION_NEAREST_SQL = geocode.nearest_zip_sql(
    amenities.SUBWAY_STATION_ROUTES_SQL, ["station_id", "station_lat", "station_lon"], "station_lat", "station_lon"
)

STATIONS_GEOCODED_SQL = f"""
SELECT r.*, n.zip_code FROM ({amenities.SUBWAY_STATION_ROUTES_SQL}) r
LEFT JOIN ({_STATION_NEAREST_SQL}) n ON r.station_id = n.station_id AND r.station_lat = n.station_lat AND r.station_lon = n.station_lon
"""

SUBWAY_STATIONS_BY_ZIP_SQL = f"""
SELECT zip_code, count(*) AS sub_station_num FROM ({_STATION_NEAREST_SQL}) n GROUP BY zip_code
"""

SUBWAY_ROUTE_TABLE_SQL = f"""
WITH r AS ({amenities.SUBWAY_STATION_ROUTES_SQL}),
n AS ({_STATION_NEAREST_SQL}),
t AS (SELECT n.zip_code, unnest(string_split(r.daytime_routes, ' ')) AS subway_routes
      FROM r JOIN n ON r.station_id = n.station_id AND r.station_lat = n.station_lat AND r.station_lon = n.station_lon
      WHERE r.daytime_routes IS NOT NULL)
SELECT zip_code, subway_routes, count(*) AS subway_station_num FROM t WHERE subway_routes <> '' GROUP BY ALL
"""

ZIP_LIVABILITY_PROFILE_SQL = f"""
WITH base AS ({census.ZIP_BASE_SQL}),
bikes AS ({BIKE_STATIONS_BY_ZIP_SQL}),
prices AS ({housing.AVG_PRICE_PER_SQFT_SQL}),
crime AS (SELECT zip_code, avg(crime_index) AS crime_index FROM ({crime.CRIME_INDEX_BY_ZIP_SQL}) c GROUP BY zip_code),
food AS ({amenities.FOOD_STORES_BY_ZIP_SQL}),
scores AS ({complaints.COMPLAINT_SCORES_SQL})
SELECT base.*, bikes.citybike_station_num, prices.price_square_feet, crime.crime_index, food.food_store_num,
       scores.quiet_community, scores.good_street_condition, 'United States' AS country
FROM base
LEFT JOIN bikes ON base.zip_code = bikes.zip_code
LEFT JOIN prices ON base.zip_code = prices.zip_code
LEFT JOIN crime ON base.zip_code = crime.zip_code
LEFT JOIN food ON base.zip_code = food.zip_code
LEFT JOIN scores ON base.zip_code = scores.zip_code
"""

COUNTY_PROFILE_SUMMARY_SQL = f"""
SELECT county, count(*) AS zips, avg(price_square_feet) AS avg_price_square_feet, avg(crime_index) AS avg_crime_index,
       CAST(sum(food_store_num) AS BIGINT) AS food_stores, CAST(sum(citybike_station_num) AS BIGINT) AS bike_stations
FROM ({ZIP_LIVABILITY_PROFILE_SQL}) p GROUP BY county
"""


def _scaled_sql(c: str, weight: float) -> str:
    s = f"(CAST({c} AS DOUBLE) - min(CAST({c} AS DOUBLE)) OVER ()) / (max(CAST({c} AS DOUBLE)) OVER () - min(CAST({c} AS DOUBLE)) OVER ())"
    if weight < 0:
        s = f"(1.0e0 - {s})"
    return (
        f"{abs(weight)}e0 * CASE WHEN {c} IS NULL OR min({c}) OVER () = max({c}) OVER () "
        f"OR min({c}) OVER () IS NULL THEN 0.5e0 ELSE {s} END"
    )


RECOMMEND_ZIPS_SQL = f"""
WITH p AS ({ZIP_LIVABILITY_PROFILE_SQL}),
s AS (SELECT zip_code, ({' + '.join(_scaled_sql(c, w) for c, w in profile.DEFAULT_WEIGHTS.items())})
             / {sum(abs(w) for w in profile.DEFAULT_WEIGHTS.values())}e0 AS score FROM p)
SELECT CAST(row_number() OVER (ORDER BY score DESC, zip_code) AS INTEGER) AS rank, zip_code, score
FROM s ORDER BY score DESC, zip_code LIMIT 10
"""

ZIP_AMENITY_COUNTS_SQL = f"""
SELECT z.zip_code, coalesce(b.citybike_station_num, 0) AS bike_stations,
       coalesce(s.sub_station_num, 0) AS subway_stations, coalesce(f.food_store_num, 0) AS food_stores
FROM zip_areas z
LEFT JOIN ({BIKE_STATIONS_BY_ZIP_SQL}) b ON z.zip_code = b.zip_code
LEFT JOIN ({SUBWAY_STATIONS_BY_ZIP_SQL}) s ON z.zip_code = s.zip_code
LEFT JOIN ({amenities.FOOD_STORES_BY_ZIP_SQL}) f ON z.zip_code = f.zip_code
"""
