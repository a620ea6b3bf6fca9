"""Daily noise requests per ZIP, dropping requests that arrive more than three days behind.

A request is late when its ``created_date`` is more than three days before the
newest ``created_date`` among requests received strictly earlier. That running
maximum is computed without one global sort, and mostly from one row per minute
of arrivals, which is combined map-side. The maximum before a minute and the one
up to its end settle nearly every request; only where they disagree are the
arrivals within that minute put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipscope.functions.dates import utc_day
from zipscope.functions.zips import zip5_text
from zipscope.operators.complaints import NOISE_TYPES
from zipscope.operators.housing import zip_rule_sql

LATENESS = "3 days"

_EARLIER = (Window.unboundedPreceding, -1)


def _minute() -> Column:
    return F.date_trunc("minute", "received_at").alias("minute")


def _newest_by_minute(rows: DataFrame, carried: Column | None) -> DataFrame:
    """(minute, before, after): the greatest created_date received before each minute and up to its end.

    Maxima are carried forward over days (the only window without a partition, one row per day
    of arrivals) and over minutes within a day.
    """
    minutes = rows.groupBy(_minute()).agg(F.max("created_date").alias("newest"))
    minutes = minutes.withColumn("arrival_day", F.date_trunc("day", "minute"))
    days = minutes.groupBy("arrival_day").agg(F.max("newest").alias("newest"))
    before_day = F.max("newest").over(Window.orderBy("arrival_day").rowsBetween(*_EARLIER))
    before_minute = F.max("newest").over(Window.partitionBy("arrival_day").orderBy("minute").rowsBetween(*_EARLIER))
    known = [F.lit(None).cast("timestamp") if carried is None else carried]
    found = minutes.withColumn("before_minute", before_minute).join(days.select("arrival_day", before_day.alias("before_day")), "arrival_day")
    before = F.greatest("before_day", "before_minute", *known)
    return found.select("minute", before.alias("before"), F.greatest(before, "newest").alias("after"))


def on_time_noise(rows: DataFrame, carried: Column | None = None) -> DataFrame:
    """(zip_code, day, unique_key) of on-time noise requests with a valid ZIP.

    ``carried`` is the greatest created_date seen before these rows (for a stream, before this
    micro-batch).
    """
    noise = rows.where(F.col("complaint_type").isin(*NOISE_TYPES) & F.col("created_date").isNotNull())
    noise = noise.select("unique_key", zip5_text("incident_zip").alias("zip_code"), "created_date", "received_at", _minute())
    judged = noise.where("zip_code is not null").join(_newest_by_minute(rows, carried), "minute")

    def on_time(newest: Column) -> Column:
        return newest.isNull() | (F.col("created_date") >= newest - F.expr(f"INTERVAL {LATENESS}"))

    settled = judged.where(on_time(F.col("after")))
    unsettled = judged.where(~on_time(F.col("after")) & on_time(F.col("before")))
    instants = rows.select("received_at", "created_date", _minute()).join(unsettled.select("minute").distinct(), "minute", "left_semi")
    instants = instants.groupBy("minute", "received_at").agg(F.max("created_date").alias("newest"))
    # Arrival times are distinct here, so the preceding rows are exactly the earlier instants.
    before_instant = F.max("newest").over(Window.partitionBy("minute").orderBy("received_at").rowsBetween(*_EARLIER))
    ordered = instants.select("received_at", before_instant.alias("before_instant"))
    decided = unsettled.join(ordered, "received_at").where(on_time(F.greatest("before", "before_instant")))
    columns = ["zip_code", utc_day(F.col("created_date")).alias("day"), "unique_key"]
    return settled.select(*columns).unionByName(decided.select(*columns))


def daily_noise_counts(complaints: DataFrame) -> DataFrame:
    """(zip_code, day, noise_requests) over a whole table of arrivals."""
    rows = complaints.select("unique_key", "created_date", "received_at", "incident_zip", "complaint_type")
    return on_time_noise(rows).groupBy("zip_code", "day").agg(F.count_distinct("unique_key").alias("noise_requests"))


DAILY_NOISE_COUNTS_SQL = f"""
WITH g AS (SELECT received_at, max(created_date) AS gmax FROM complaints GROUP BY received_at),
p AS (SELECT received_at, max(gmax) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM g),
k AS (SELECT c.* FROM complaints c JOIN p ON c.received_at = p.received_at
      WHERE c.created_date IS NOT NULL AND (p.m IS NULL OR c.created_date >= p.m - INTERVAL 3 DAY)
        AND c.complaint_type IN ('Noise', 'Noise - Residential', 'Noise - Commercial', 'Noise - Vehicle', 'Noise - Street/Sidewalk'))
SELECT zip_code, day, count(DISTINCT unique_key) AS noise_requests
FROM (SELECT {zip_rule_sql('incident_zip')} AS zip_code, CAST(created_date AT TIME ZONE 'UTC' AS DATE) AS day, unique_key FROM k) t
WHERE zip_code IS NOT NULL GROUP BY zip_code, day
"""
