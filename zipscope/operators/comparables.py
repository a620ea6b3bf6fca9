"""Comparisons for people who look for a home: like sales, like places, treatments worth a trip."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.functions.geo import EARTH_RADIUS_MILES
from zipscope.operators.census import STATE_ZIP_AREAS_SQL
from zipscope.operators.geocode import haversine_sql
from zipscope.operators.health import ny_charges
from zipscope.operators.housing import numeric_sql, price_per_sqft, typed_sales, zip_rule_sql
from zipscope.session import ship_package

SALE_WINDOW_DAYS = 365


def sliding_medians(days: np.ndarray, prices: np.ndarray, asked: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and median of the prices from ``window`` days to one day before each asked day.

    ``days`` and ``asked`` ascend. The prices within the window are kept sorted; a price enters and
    leaves once.
    """
    counts, medians = np.zeros(len(asked), np.int64), np.full(len(asked), np.nan)
    firsts, lasts = np.searchsorted(days, asked - window), np.searchsorted(days, asked)
    inside, first, last = np.empty(0), 0, 0
    for k, (new_first, new_last) in enumerate(zip(firsts.tolist(), lasts.tolist())):
        if new_first >= last:
            inside, first, last = np.empty(0), new_first, new_first
        gone = np.sort(prices[first:new_first])
        # Equal prices stand side by side: the n-th of them to leave is the n-th from the left.
        inside = np.delete(inside, np.searchsorted(inside, gone) + np.arange(len(gone)) - np.searchsorted(gone, gone))
        came = np.sort(prices[last:new_last])
        inside = np.insert(inside, np.searchsorted(inside, came), came)
        first, last, n = new_first, new_last, len(inside)
        if n:
            counts[k], medians[k] = n, (inside[(n - 1) // 2] + inside[n // 2]) / 2
    return counts, medians


def comparable_prices(raw_sales: DataFrame, window: int = SALE_WINDOW_DAYS) -> DataFrame:
    """Each sale's price per square foot beside the median of earlier like sales.

    Like sales have the same ZIP and building class and lie one to ``window`` days back. Sales of a
    ZIP and class are dealt by spans of time, each with the days before it, so that a busy ZIP is
    the work of many tasks. A task reads its spans in order of time and holds one window of them.
    """
    kind = ["zip_code", "building_class_category"]
    sales = typed_sales(raw_sales, ["sale_id", *kind, "sale_date", "sale_price", "land_square_feet"])
    sales = sales.where("zip_code is not null and sale_price > 1000 and land_square_feet <> 0")
    day = F.unix_date("sale_date")
    span = F.floor(day / F.lit(window + 1)).cast("int")
    dealt = sales.select("sale_id", *kind, price_per_sqft().alias("price_square_feet"), day.alias("day"), span.alias("own_span"), F.explode(F.array(span, span + 1)).alias("span"))
    dealt = dealt.withColumn("asked", F.col("span") == F.col("own_span")).drop("own_span").repartition(*kind, "span").sortWithinPartitions(*kind, "span", "day")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            rows = batch if before is None else pd.concat([before, batch], ignore_index=True)
            starts = (rows[[*kind, "span"]] != rows[[*kind, "span"]].shift()).any(axis=1).to_numpy()
            # On one time line, groups lie further apart than a window: a span and the days before it cover two spans.
            days = rows["day"].to_numpy(np.int64) - (rows["span"].to_numpy(np.int64) - 1) * (window + 1) + np.cumsum(starts) * 4 * (window + 1)
            asked = rows["asked"].to_numpy(bool) & (np.arange(len(rows)) >= len(rows) - len(batch))
            times, place = np.unique(days[asked], return_inverse=True)
            counts, medians = sliding_medians(days, rows["price_square_feet"].to_numpy(float), times, window)
            yield rows.loc[asked, columns].assign(comparable_sales=counts[place], comparable_price=medians[place])
            before = rows[days >= days[-1] - window] if len(rows) else None

    columns = ["sale_id", "zip_code", "day", "price_square_feet"]
    schema = "sale_id bigint, zip_code string, day int, price_square_feet double, comparable_sales bigint, comparable_price double"
    ship_package(raw_sales.sparkSession)
    found = dealt.mapInPandas(compare, schema).withColumn("comparable_price", F.when(F.col("comparable_sales") > 0, F.col("comparable_price")))
    price, like = F.col("price_square_feet"), F.col("comparable_price")
    return found.select(
        "sale_id", "zip_code", F.date_from_unix_date("day").alias("sale_date"), price, "comparable_sales", like, F.when(like != 0, (price - like) * 100 / like).alias("difference_percent")
    )


COMPARABLE_SALE_PRICES_SQL = f"""
WITH s AS (SELECT DISTINCT sale_id, {zip_rule_sql('zip_code')} AS zip_code, building_class_category AS kind, sale_date,
                  {numeric_sql('sale_price')} AS price, {numeric_sql('land_square_feet')} AS land FROM property_sales),
k AS (SELECT *, price / land AS pps FROM s WHERE zip_code IS NOT NULL AND price > 1000 AND land <> 0),
m AS (SELECT a.sale_id, count(*) AS n, median(b.pps) AS middle FROM k a JOIN k b
      ON a.zip_code = b.zip_code AND a.kind = b.kind AND b.sale_date BETWEEN a.sale_date - {SALE_WINDOW_DAYS} AND a.sale_date - 1 GROUP BY a.sale_id)
SELECT k.sale_id, zip_code, sale_date, pps AS price_square_feet, coalesce(n, 0) AS comparable_sales, middle AS comparable_price,
       (pps - middle) * 100 / nullif(middle, 0) AS difference_percent
FROM k LEFT JOIN m ON k.sale_id = m.sale_id
"""


#: Indicators that make two places alike.
LIKENESS = ("population_density", "citybike_station_num", "crime_index", "food_store_num", "quiet_community", "good_street_condition")


def cheaper_similar_zips(profile: DataFrame, k: int = 10, indicators: tuple[str, ...] = LIKENESS) -> DataFrame:
    """For each ZIP the ``k`` most similar ones with a lower price per square foot.

    Indicators are scaled to 0..1 over all ZIPs, an unknown one counts as 0.5, and the difference
    of two ZIPs is the mean difference of theirs. The profile has one row per ZIP code, some
    40,000 in the whole country, so a copy goes to every task; each compares its own ZIPs with it.
    """
    rows = profile.select("zip_code", F.col("price_square_feet").cast("double").alias("price"), *[F.col(c).cast("double") for c in indicators])
    table = rows.toPandas().sort_values("zip_code", ignore_index=True)
    values = table[list(indicators)].astype(float)
    width = (values.max() - values.min()).where(lambda w: w > 0)
    scaled = ((values - values.min()) / width).fillna(0.5).to_numpy()
    shared = profile.sparkSession.sparkContext.broadcast((table["zip_code"].to_numpy(), table["price"].to_numpy(float), scaled))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        zips, prices, places = shared.value
        for batch in batches:
            out = []
            for own in np.searchsorted(zips, batch["zip_code"]):
                others = np.flatnonzero(prices < prices[own])
                difference = np.round(np.abs(places[others] - places[own]).mean(axis=1), 9)
                best = np.argsort(difference, kind="stable")[:k]  # by ZIP where equal
                saving = (prices[own] - prices[others[best]]) * 100 / prices[own] if prices[own] else np.nan
                out.append(pd.DataFrame({"zip_code": zips[own], "rank": np.arange(1, len(best) + 1), "similar_zip": zips[others[best]], "difference": difference[best], "saving_percent": saving}))
            if out:
                yield pd.concat(out)

    found = profile.select("zip_code").mapInPandas(compare, "zip_code string, rank int, similar_zip string, difference double, saving_percent double")
    return found.withColumn("saving_percent", F.nanvl("saving_percent", F.lit(None).cast("double")))


def cheaper_similar_zips_sql(profile_sql: str) -> str:
    """The same by comparing all pairs."""
    scaled = ", ".join(f"coalesce((CAST({c} AS DOUBLE) - min({c}) OVER ()) / nullif(CAST(max({c}) OVER () - min({c}) OVER () AS DOUBLE), 0), 0.5e0) AS v{i}" for i, c in enumerate(LIKENESS))
    difference = " + ".join(f"abs(a.v{i} - b.v{i})" for i in range(len(LIKENESS)))
    return f"""
WITH p AS MATERIALIZED (SELECT zip_code, CAST(price_square_feet AS DOUBLE) AS price, {scaled} FROM ({profile_sql}) q)
SELECT a.zip_code, CAST(row_number() OVER (PARTITION BY a.zip_code ORDER BY round(({difference}) / {len(LIKENESS)}, 9), b.zip_code) AS INTEGER) AS rank,
       b.zip_code AS similar_zip, round(({difference}) / {len(LIKENESS)}, 9) AS difference, (a.price - b.price) * 100 / nullif(a.price, 0) AS saving_percent
FROM p a JOIN p b ON b.price < a.price QUALIFY rank <= 10
"""


def _miles(lat: np.ndarray, lon: np.ndarray, other_lat: np.ndarray, other_lon: np.ndarray) -> np.ndarray:
    """Great-circle distances between all points of two sets, in radians, as a matrix."""
    half = np.sin((other_lat - lat[:, None]) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(other_lat) * np.sin((other_lon - lon[:, None]) / 2) ** 2
    return 2 * EARTH_RADIUS_MILES * np.arcsin(np.minimum(1.0, np.sqrt(half)))


def providers_worth_the_trip(charges: DataFrame, zip_areas: DataFrame, homes: DataFrame, state: str = "NY") -> DataFrame:
    """For each home ZIP and treatment, the providers that are cheaper than all nearer ones.

    Of the providers in one ZIP only the cheapest can matter, so a treatment has at most one
    candidate per ZIP code. ``homes`` are ZIPs of a state: their points go to every task.
    """
    points = zip_areas.select(F.col("zip_code").alias("provider_zip"), F.radians("internal_point_lat").alias("lat"), F.radians("internal_point_lon").alias("lon")).na.drop()
    payments = ny_charges(charges, state).where("average_total_payments is not null").groupBy("patient_type", "definition", "provider_id", F.col("zip_code").alias("provider_zip"))
    payments = payments.agg(F.avg("average_total_payments").alias("average_payment"))
    cheapest = payments.groupBy("patient_type", "definition", "provider_zip").agg(F.min(F.struct("average_payment", "provider_id")).alias("best"))
    candidates = cheapest.select("patient_type", "definition", "provider_zip", "best.*").join(points, "provider_zip")
    home = homes.select("zip_code", F.radians("internal_point_lat").alias("lat"), F.radians("internal_point_lon").alias("lon")).na.drop().toPandas()
    shared = charges.sparkSession.sparkContext.broadcast(tuple(home[c].to_numpy() for c in ("zip_code", "lat", "lon")))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        zips, lat, lon = shared.value
        rows = rows.sort_values(["average_payment", "provider_id", "provider_zip"], ignore_index=True)
        payment, out = rows["average_payment"].to_numpy(), []
        for at in range(0, len(zips), 256):
            far = _miles(lat[at : at + 256], lon[at : at + 256], rows["lat"].to_numpy(), rows["lon"].to_numpy())
            order = np.argsort(far, axis=1, kind="stable")  # by payment where equally far
            sorted_payment = payment[order]
            least = np.minimum.accumulate(sorted_payment, axis=1)
            kept = np.ones(far.shape, bool)
            kept[:, 1:] = sorted_payment[:, 1:] < least[:, :-1]
            home, place = np.nonzero(kept)
            chosen = order[home, place]
            out.append(rows.iloc[chosen].assign(zip_code=zips[at + home], distance_miles=far[home, chosen]))
        return pd.concat(out)[columns] if out else rows.head(0).reindex(columns=columns)

    columns = ["zip_code", "patient_type", "definition", "provider_id", "provider_zip", "distance_miles", "average_payment"]
    schema = "zip_code string, patient_type string, definition string, provider_id bigint, provider_zip string, distance_miles double, average_payment double"
    ship_package(charges.sparkSession)
    return candidates.groupBy("patient_type", "definition").applyInPandas(choose, schema)


CARE_COST_BY_DISTANCE_SQL = f"""
WITH c AS (SELECT patient_type, definition, provider_id, CASE WHEN provider_zipcode < 100000 THEN lpad(CAST(provider_zipcode AS VARCHAR), 5, '0') ELSE CAST(provider_zipcode AS VARCHAR) END AS provider_zip,
                  avg(average_total_payments) AS average_payment
           FROM medicare_charges WHERE provider_state = 'NY' AND provider_zipcode IS NOT NULL AND average_total_payments IS NOT NULL GROUP BY ALL),
d AS (SELECT h.zip_code, c.*, {haversine_sql('h.internal_point_lat', 'h.internal_point_lon', 'p.internal_point_lat', 'p.internal_point_lon')} AS distance_miles
      FROM c JOIN zip_areas p ON c.provider_zip = p.zip_code, ({STATE_ZIP_AREAS_SQL}) h),
r AS (SELECT *, min(average_payment) OVER (PARTITION BY zip_code, patient_type, definition ORDER BY round(distance_miles, 9), average_payment, provider_id, provider_zip
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nearer FROM d)
SELECT zip_code, patient_type, definition, provider_id, provider_zip, distance_miles, average_payment FROM r WHERE nearer IS NULL OR average_payment < nearer
"""
