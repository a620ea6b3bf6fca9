"""Service requests: current version per request, counts by type and ZIP scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipscope.functions.dates import utc_day
from zipscope.functions.zips import zip5_text
from zipscope.operators.housing import zip_rule_sql

# Complaint types that make up the noise score, exactly as written in the source.
NOISE_TYPES = (
    "Noise",
    "Noise - Residential",
    "Noise - Commercial",
    "Noise - Vehicle",
    "Noise - Street/Sidewalk",
)
STREET_CONDITION = "Street Condition"

COMPLAINT_COLUMNS = [
    "unique_key", "created_date", "closed_date", "agency", "complaint_type", "descriptor", "incident_zip",
    "incident_address", "borough", "latitude", "longitude", "status", "resolution_description", "received_at",
]


def latest_state(complaints: DataFrame, key: str = "unique_key", order_col: str = "received_at") -> DataFrame:
    """The row with the greatest ``received_at`` for every request key.

    An aggregate (``max_by``) rather than a window: versions of one key are
    combined map-side, so a key with many deliveries cannot overload a task.
    """
    others = [c for c in complaints.columns if c != key]
    return (
        complaints.groupBy(key)
        .agg(F.max_by(F.struct(*others), order_col).alias("_row"))
        .select(key, "_row.*")
    )


COMPLAINTS_LATEST_STATE_SQL = """
SELECT unique_key, created_date, closed_date, agency, complaint_type, descriptor, incident_zip, incident_address,
       borough, latitude, longitude, status, resolution_description, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY received_at DESC) AS rn FROM complaints) t
WHERE rn = 1
"""


def complaint_type_counts(latest: DataFrame, *keys: str) -> DataFrame:
    """Requests per (ZIP, complaint type) and any further ``keys``; an invalid ZIP forms its own NULL group."""
    return (
        latest.select(zip5_text("incident_zip").alias("zip_code"), *keys, "complaint_type")
        .groupBy("zip_code", *keys, "complaint_type")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


COMPLAINT_TYPE_COUNTS_SQL = f"""
SELECT {zip_rule_sql('incident_zip')} AS zip_code, complaint_type, count(*) AS requests
FROM ({COMPLAINTS_LATEST_STATE_SQL}) l GROUP BY ALL
"""


def noise_score(type_counts: DataFrame) -> DataFrame:
    """Per ZIP: requests of the five noise types and quiet_community = 1 / that count."""
    return (
        complaint_scores(type_counts)
        .where(F.col("noise_count").isNotNull())
        .select("zip_code", "noise_count", "quiet_community")
    )


def street_score(type_counts: DataFrame) -> DataFrame:
    """Per ZIP: 'Street Condition' requests and good_street_condition = 1 / that count."""
    return (
        complaint_scores(type_counts)
        .where(F.col("street_condition_count").isNotNull())
        .select("zip_code", "street_condition_count", "good_street_condition")
    )


def complaint_scores(type_counts: DataFrame, *keys: str) -> DataFrame:
    """Noise and street-condition counts per ZIP (and ``keys``) and their reciprocal scores.

    One aggregation instead of two tables and a full outer join: a ZIP with
    only one kind keeps its row, the absent count and score are NULL.
    """
    noise = F.sum(F.when(F.col("complaint_type").isin(*NOISE_TYPES), F.col("requests")))
    street = F.sum(F.when(F.col("complaint_type") == STREET_CONDITION, F.col("requests")))
    return (
        type_counts.where(F.col("zip_code").isNotNull())
        .groupBy("zip_code", *keys)
        .agg(noise.cast("bigint").alias("noise_count"), street.cast("bigint").alias("street_condition_count"))
        .where(F.col("noise_count").isNotNull() | F.col("street_condition_count").isNotNull())
        .select(
            "zip_code",
            *keys,
            "noise_count",
            "street_condition_count",
            (F.lit(1.0) / F.col("noise_count")).alias("quiet_community"),
            (F.lit(1.0) / F.col("street_condition_count")).alias("good_street_condition"),
        )
    )


COMPLAINT_SCORES_SQL = f"""
WITH c AS ({COMPLAINT_TYPE_COUNTS_SQL}),
s AS (SELECT zip_code,
             CAST(sum(CASE WHEN complaint_type IN ('Noise', 'Noise - Residential', 'Noise - Commercial',
                                                   'Noise - Vehicle', 'Noise - Street/Sidewalk')
                           THEN requests END) AS BIGINT) AS noise_count,
             CAST(sum(CASE WHEN complaint_type = 'Street Condition' THEN requests END) AS BIGINT) AS street_condition_count
      FROM c WHERE zip_code IS NOT NULL GROUP BY zip_code)
SELECT zip_code, noise_count, street_condition_count, 1.0e0 / noise_count AS quiet_community,
       1.0e0 / street_condition_count AS good_street_condition
FROM s WHERE noise_count IS NOT NULL OR street_condition_count IS NOT NULL
"""


def street_backlog(latest: DataFrame) -> DataFrame:
    """Street problems of each ZIP that are open at the end of every day on which any opens or closes.

    A request opens on the UTC day of its creation and closes on that of ``closed_date``, at the
    earliest on the day it opens. Counts per ZIP and day come first, so the running total has no
    more rows than there are days.
    """
    street = latest.where((F.col("complaint_type") == STREET_CONDITION) & F.col("created_date").isNotNull())
    street = street.select(zip5_text("incident_zip").alias("zip_code"), utc_day(F.col("created_date")).alias("opens"), utc_day(F.col("closed_date")).alias("closes")).where("zip_code is not null")
    event = lambda at, opened, closed: F.struct(at.alias("day"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))
    closes = F.when(F.col("closes").isNotNull(), F.greatest("opens", "closes"))
    events = street.select("zip_code", F.inline(F.array(event(F.col("opens"), 1, 0), event(closes, 0, 1)))).where("day is not null")
    daily = events.groupBy("zip_code", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("zip_code").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("open_requests", F.sum(F.col("opened") - F.col("closed")).over(so_far))


STREET_PROBLEM_BACKLOG_SQL = f"""
WITH s AS (SELECT {zip_rule_sql('incident_zip')} AS zip_code, CAST(created_date AT TIME ZONE 'UTC' AS DATE) AS opens, CAST(closed_date AT TIME ZONE 'UTC' AS DATE) AS closes
           FROM ({COMPLAINTS_LATEST_STATE_SQL}) l WHERE complaint_type = 'Street Condition' AND created_date IS NOT NULL),
e AS (SELECT zip_code, opens AS day, 1 AS opened, 0 AS closed FROM s
      UNION ALL SELECT zip_code, greatest(opens, closes), 0, 1 FROM s WHERE closes IS NOT NULL),
d AS (SELECT zip_code, day, CAST(sum(opened) AS BIGINT) AS opened, CAST(sum(closed) AS BIGINT) AS closed FROM e WHERE zip_code IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(opened - closed) OVER (PARTITION BY zip_code ORDER BY day) AS BIGINT) AS open_requests FROM d
"""
