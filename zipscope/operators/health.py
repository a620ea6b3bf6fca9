"""Medicare payments, health facility counts and the per-ZIP medical summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.functions.zips import zip5_int
from zipscope.operators.census import STATE_ZIP_AREAS_SQL


def ny_charges(charges: DataFrame, state: str = "NY") -> DataFrame:
    """Charge rows of one provider state with a known ZIP, padded to five digits. Repeats kept."""
    return charges.where(
        (F.col("provider_state") == state) & F.col("provider_zipcode").isNotNull()
    ).withColumn("zip_code", zip5_int("provider_zipcode"))


def payments_by_zip(charges: DataFrame, state: str = "NY") -> DataFrame:
    """Unweighted mean total payment per (ZIP, patient type) over all charge years."""
    return (
        ny_charges(charges, state)
        .groupBy("zip_code", "patient_type")
        .agg(F.avg("average_total_payments").alias("average_payment"))
    )


_NY_CHARGES_SQL = """
SELECT lpad(CAST(provider_zipcode AS VARCHAR), greatest(5, length(CAST(provider_zipcode AS VARCHAR)))::INT, '0') AS zip_code, patient_type, charge_year, average_total_payments
FROM medicare_charges WHERE provider_state = 'NY' AND provider_zipcode IS NOT NULL
"""

MEDICARE_PAYMENTS_BY_ZIP_SQL = f"""
SELECT zip_code, patient_type, avg(average_total_payments) AS average_payment
FROM ({_NY_CHARGES_SQL}) c GROUP BY zip_code, patient_type
"""


def payments_by_year(charges: DataFrame, state: str = "NY") -> DataFrame:
    """Rows and unweighted mean total payment per (ZIP, patient type, charge year)."""
    return (
        ny_charges(charges, state)
        .groupBy("zip_code", "patient_type", "charge_year")
        .agg(F.count(F.lit(1)).alias("records"), F.avg("average_total_payments").alias("average_payment"))
    )


MEDICARE_PAYMENTS_BY_YEAR_SQL = f"""
SELECT zip_code, patient_type, charge_year, count(*) AS records, avg(average_total_payments) AS average_payment
FROM ({_NY_CHARGES_SQL}) c GROUP BY zip_code, patient_type, charge_year
"""


def facility_counts(facilities: DataFrame) -> DataFrame:
    """Facilities per (ZIP, facility type), all states; integer ZIPs regain leading zeros."""
    return (
        facilities.where(F.col("zip_code").isNotNull())
        .select(zip5_int("zip_code").alias("zip_code"), "hospital_type")
        .groupBy("zip_code", "hospital_type")
        .agg(F.count(F.lit(1)).alias("hospital_count"))
    )


FACILITY_COUNTS_BY_ZIP_SQL = """
SELECT lpad(CAST(zip_code AS VARCHAR), greatest(5, length(CAST(zip_code AS VARCHAR)))::INT, '0') AS zip_code, hospital_type, count(*) AS hospital_count
FROM health_facilities WHERE zip_code IS NOT NULL GROUP BY ALL
"""


def medical_summary(facility: DataFrame, payments: DataFrame) -> DataFrame:
    """Full outer match of facility counts and payments on ZIP alone.

    A ZIP on both sides pairs each facility type with each patient type (at
    most three by two rows); a ZIP on one side keeps its rows with the other
    side NULL. The ZIP comes from whichever side has it. Counts repeat across
    patient types and must not be summed.
    """
    f = facility.alias("f")
    p = payments.alias("p")
    return f.join(p, F.col("f.zip_code") == F.col("p.zip_code"), "full").select(
        F.coalesce(F.col("f.zip_code"), F.col("p.zip_code")).alias("zip_code"),
        F.col("f.hospital_type"),
        F.col("f.hospital_count"),
        F.col("p.patient_type"),
        F.col("p.average_payment"),
    )


MEDICAL_SUMMARY_SQL = f"""
SELECT coalesce(f.zip_code, p.zip_code) AS zip_code, f.hospital_type, f.hospital_count, p.patient_type, p.average_payment
FROM ({FACILITY_COUNTS_BY_ZIP_SQL}) f FULL OUTER JOIN ({MEDICARE_PAYMENTS_BY_ZIP_SQL}) p ON f.zip_code = p.zip_code
"""


def hospital_by_zip(spine: DataFrame, summary: DataFrame) -> DataFrame:
    """Every spine ZIP with all its medical summary rows, or one row of NULLs."""
    return spine.select("zip_code").join(summary, "zip_code", "left").select(
        "zip_code", "hospital_type", "hospital_count", "patient_type", "average_payment"
    )


HOSPITAL_BY_ZIP_SQL = f"""
SELECT s.zip_code, m.hospital_type, m.hospital_count, m.patient_type, m.average_payment
FROM ({STATE_ZIP_AREAS_SQL}) s LEFT JOIN ({MEDICAL_SUMMARY_SQL}) m ON s.zip_code = m.zip_code
"""
