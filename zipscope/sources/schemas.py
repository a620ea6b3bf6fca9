"""Declared schemas of the raw input tables.

Each input is read with its schema spelled out, so a renamed column or a
changed type stops the load instead of silently turning into NULLs.
ZIP codes stay text; numeric text columns of the sales table stay text and are
parsed by ``functions.numeric.parse_numeric_text``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}

RAW_SCHEMAS: dict[str, str] = {
    "zip_areas": (
        "zip_code string, state_code string, state_name string, city string, county string, "
        "area_land_meters double, area_water_meters double, internal_point_lat double, "
        "internal_point_lon double, zip_code_geom string"
    ),
    "census_acs": (
        "geo_id string, total_pop bigint, family_households bigint, nonfamily_households bigint, "
        "median_income double, median_age double, housing_units bigint, median_rent double"
    ),
    "zip_population": (
        "zipcode string, minimum_age bigint, maximum_age bigint, gender string, population bigint"
    ),
    "income_yearly": (
        "zip_code string, year int, median_age double, median_income double, family_percent double, "
        "vacant_housing_percent double, percent_income_spent_on_rent double"
    ),
    "gdp_yearly": "gdp_year int, gdp_growth_rate double",
    "complaints": (
        "unique_key bigint, created_date timestamp, closed_date timestamp, agency string, "
        "complaint_type string, descriptor string, incident_zip string, incident_address string, "
        "borough string, latitude double, longitude double, status string, "
        "resolution_description string, received_at timestamp"
    ),
    "property_sales": (
        "sale_id bigint, zip_code string, borough string, neighborhood string, "
        "building_class_category string, address string, sale_date date, sale_year int, precinct int, "
        "sale_price string, land_square_feet string, gross_square_feet string, building_age double, "
        "commercial_units bigint, total_units bigint, misdemeanor double, non_major_felony double, "
        "major_felony double, violation double"
    ),
    "medicare_charges": (
        "record_id bigint, patient_type string, charge_year int, provider_id bigint, "
        "provider_name string, provider_city string, provider_state string, provider_zipcode int, "
        "definition string, services bigint, average_covered_charges double, "
        "average_total_payments double, average_medicare_payments double"
    ),
    "health_facilities": (
        "facility_id bigint, hospital_type string, facility_name string, city string, state string, "
        "zip_code int, ownership string"
    ),
    "food_stores": (
        "license_number bigint, county string, operation_type string, establishment_type string, "
        "entity_name string, dba_name string, street string, city string, state string, zipcode string, "
        "square_footage bigint, latitude double, longitude double"
    ),
    "bike_stations": (
        "station_id bigint, name string, short_name string, latitude double, longitude double, "
        "region_id bigint, capacity bigint"
    ),
    "subway_stations": (
        "station_id bigint, station_name string, line string, station_lat double, station_lon double, "
        "daytime_routes string"
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of a raw table (all columns nullable)."""
    fields = []
    for item in RAW_SCHEMAS[name].split(","):
        column, type_name = item.split()
        fields.append(StructField(column, _TYPES[type_name], True))
    return StructType(fields)
