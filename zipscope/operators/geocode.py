"""Nearest ZIP point within a radius: a grid-cell equi-join instead of a per-row lookup.

Every candidate point (a ZIP's internal point) is copied to each grid cell that
its search box touches; the copies of one cell are packed into one array. Each
input point computes its own cell and joins that small table on the cell key,
so the points are never exploded, compared with every ZIP or grouped again:
the nearest candidate is picked from the joined array with built-in
higher-order functions, ties going to the smaller ZIP code.

The search box of a candidate is exact on a sphere (bounding coordinates of a
spherical cap), so no match is lost at high latitudes, and longitudes wrap
around the antimeridian. Whether the candidate table is broadcast is decided
from its counted size; above the bound both sides shuffle on the cell key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipscope.functions.geo import EARTH_RADIUS_MILES, haversine_miles

DEFAULT_RADIUS_MILES = 3.0
# Packed candidate entries (ZIP points times the cells they cover) broadcast to
# every task at most; beyond it both sides shuffle on the cell key.
MAX_BROADCAST_CANDIDATES = 2_000_000


def _grid(radius_miles: float) -> tuple[float, int, float]:
    """Cell height in degrees, number of longitude cells and their width."""
    height = math.degrees(radius_miles / EARTH_RADIUS_MILES)
    n_lon = max(1, int(360.0 // height))
    return height, n_lon, 360.0 / n_lon


def _lat_cell(lat: Column, height: float) -> Column:
    return F.floor(lat / F.lit(height))


def _lon_cell(lon: Column, n_lon: int, width: float) -> Column:
    return F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(width)), F.lit(n_lon))


def candidate_cells(centroids: DataFrame, radius_miles: float = DEFAULT_RADIUS_MILES) -> DataFrame:
    """(cell_lat, cell_lon, candidates) for ZIP points given as (zip_code, lat, lon)."""
    height, n_lon, width = _grid(radius_miles)
    delta = radius_miles / EARTH_RADIUS_MILES  # angular radius in radians
    slack = 1e-9
    dlat = math.degrees(delta) * (1 + slack) + slack
    lat_r = F.radians(F.col("lat"))
    # Longitude half-width of the spherical cap's bounding box; the whole circle near a pole.
    near_pole = (F.abs(F.col("lat")) + F.lit(math.degrees(delta)) >= 90.0) | (F.cos(lat_r) <= F.lit(math.sin(delta)))
    dlon = F.when(near_pole, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.lit(math.sin(delta)) / F.cos(lat_r))) * (1 + slack) + slack
    )
    lon_lo = F.floor((F.col("lon") - dlon + F.lit(180.0)) / F.lit(width))
    lon_hi = F.floor((F.col("lon") + dlon + F.lit(180.0)) / F.lit(width))
    lon_cells = F.when(
        dlon >= 180.0, F.sequence(F.lit(0).cast("bigint"), F.lit(n_lon - 1).cast("bigint"))
    ).otherwise(
        F.transform(F.sequence(lon_lo, F.least(lon_hi, lon_lo + F.lit(n_lon - 1))), lambda x: F.pmod(x, F.lit(n_lon)))
    )
    lat_cells = F.sequence(
        F.floor((F.col("lat") - F.lit(dlat)) / F.lit(height)),
        F.floor((F.col("lat") + F.lit(dlat)) / F.lit(height)),
    )
    points = centroids.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("zip_code").isNotNull())
    return (
        points.select(
            F.struct("zip_code", "lat", "lon").alias("c"),
            F.explode(lat_cells).alias("cell_lat"),
            lon_cells.alias("lon_cells"),
        )
        .select("c", "cell_lat", F.explode("lon_cells").alias("cell_lon"))
        .groupBy("cell_lat", "cell_lon")
        .agg(F.collect_list("c").alias("candidates"))
    )


def fits_broadcast(cells: DataFrame) -> bool:
    """Whether a packed candidate table is small enough to copy to every task (one small aggregate)."""
    entries = cells.agg(F.sum(F.size("candidates"))).first()[0] or 0
    return entries <= MAX_BROADCAST_CANDIDATES


def prepared_cells(centroids: DataFrame, radius_miles: float = DEFAULT_RADIUS_MILES) -> DataFrame:
    """Candidate table for ``nearest_zip(cells=...)``, marked for broadcast when it fits."""
    cells = candidate_cells(centroids, radius_miles)
    return F.broadcast(cells) if fits_broadcast(cells) else cells


def zip_points(zip_areas: DataFrame) -> DataFrame:
    """Candidate points of every ZIP, all states: (zip_code, lat, lon)."""
    return zip_areas.select(
        "zip_code",
        F.col("internal_point_lat").alias("lat"),
        F.col("internal_point_lon").alias("lon"),
    )


def nearest_zip(
    points: DataFrame,
    centroids: DataFrame,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
    radius_miles: float = DEFAULT_RADIUS_MILES,
    zip_col: str = "zip_code",
    distance_col: str = "distance_miles",
    broadcast_candidates: bool | None = None,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Add the nearest candidate ZIP within ``radius_miles`` and its distance to every point.

    ``centroids`` holds (zip_code, lat, lon). A point with a NULL coordinate or
    no candidate in reach gets NULL in both new columns. One output row per
    input row. ``broadcast_candidates=None`` measures the packed candidate
    table (one small aggregate) and broadcasts it when it holds at most
    ``MAX_BROADCAST_CANDIDATES`` entries. ``cells`` may pass a candidate table
    already built by ``candidate_cells`` for the same radius (and, when
    broadcast, already sized), so several point sources share it.
    """
    clash = {zip_col, distance_col} & set(points.columns)
    if clash:
        raise ValueError(f"points already have column(s) {sorted(clash)}; choose other output names")
    height, n_lon, width = _grid(radius_miles)
    if cells is None:
        cells = candidate_cells(centroids, radius_miles)
        if broadcast_candidates is None:
            broadcast_candidates = fits_broadcast(cells)
        if broadcast_candidates:
            cells = F.broadcast(cells)
    lat = F.col(lat_col)
    lon = F.col(lon_col)
    keyed = points.withColumns(
        {
            "_cell_lat": F.when(lon.isNotNull(), _lat_cell(lat, height)),
            "_cell_lon": F.when(lat.isNotNull(), _lon_cell(lon, n_lon, width)),
        }
    )
    joined = keyed.join(
        cells,
        (keyed["_cell_lat"] == cells["cell_lat"]) & (keyed["_cell_lon"] == cells["cell_lon"]),
        "left",
    )
    in_reach = F.filter(
        F.transform(
            "candidates",
            lambda c: F.struct(
                haversine_miles(lat, lon, c["lat"], c["lon"]).alias("d"),
                c["zip_code"].alias("z"),
            ),
        ),
        lambda s: s["d"] <= F.lit(radius_miles),
    )
    best = F.array_min(in_reach)
    return joined.select(
        *[keyed[c] for c in points.columns],
        best["z"].alias(zip_col),
        best["d"].alias(distance_col),
    )


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """The same distance as SQL text, for brute-force checks in another engine."""
    return (
        f"2 * {EARTH_RADIUS_MILES} * asin(least(1.0e0, sqrt("
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"
    )


def nearest_zip_sql(points_sql: str, keys: list[str], lat: str, lon: str, radius_miles: float = DEFAULT_RADIUS_MILES) -> str:
    """Brute-force nearest ZIP: every point against every ZIP point; (keys..., zip_code, distance_miles)."""
    key_list = ", ".join(f"p.{k}" for k in keys)
    part = ", ".join(keys)
    return f"""
SELECT {part}, zip_code, distance_miles FROM (
  SELECT {key_list}, c.zip_code, {haversine_sql(f'p.{lat}', f'p.{lon}', 'c.internal_point_lat', 'c.internal_point_lon')} AS distance_miles
  FROM ({points_sql}) p, zip_areas c
  WHERE p.{lat} IS NOT NULL AND p.{lon} IS NOT NULL
    AND c.internal_point_lat IS NOT NULL AND c.internal_point_lon IS NOT NULL
) d
WHERE distance_miles <= {radius_miles}
QUALIFY row_number() OVER (PARTITION BY {part} ORDER BY distance_miles, zip_code) = 1
"""
