"""Routes, stops, drop-off points and areas.

Stop numbering uses a range-partitioned sort (``spread_row_number``), so a
very long route is numbered by many tasks. Areas are a handful of shapes
given as parameters: they are broadcast and tested against every point with
native expressions (great-circle distance, bounds, even-odd ray casting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.keys import base_key
from waybill.operators.ranking import spread_row_number
from waybill.plans import sqlparts as q
from waybill.session import run_dir
from waybill.sinks.writers import read_back, write_table
from waybill.sources.tables import read_table

EARTH_RADIUS_M = 6_371_000.0


def _spaces(c):
    return F.regexp_replace(F.trim(c), " {2,}", " ")


# ---------------------------------------------------------------- stops

def address_coverage(stops: DataFrame) -> DataFrame:
    """Per trimmed city (null its own group): stops with an address, distinct
    addresses and distinct routes."""
    s = stops.select(F.trim("city").alias("city"), _spaces(F.col("address")).alias("address"),
                     "route_id").where(F.col("address").isNotNull() & (F.col("address") != ""))
    return s.groupBy("city").agg(F.count(F.lit(1)).alias("stops"),
                                 F.count_distinct("address").alias("addresses"),
                                 F.count_distinct("route_id").alias("routes"))


def run_address_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return address_coverage(read_table(spark, data_dir, "route_stops"))


ADDRESS_COVERAGE_SQL = """
SELECT trim(city) AS city, count(*) AS stops, count(DISTINCT a) AS addresses, count(DISTINCT route_id) AS routes
FROM (SELECT *, regexp_replace(trim(address), ' {2,}', ' ', 'g') AS a FROM route_stops)
WHERE a IS NOT NULL AND a <> '' GROUP BY 1
"""


def prepare_stops(stops: DataFrame) -> DataFrame:
    """Clean and renumber every route's stops: blank addresses dropped,
    numbered 1..n by (seq, order_ref), status defaulted, city appended when
    the address does not already name it, and a display label."""
    kept = stops.where(F.coalesce(F.trim("address") != "", F.lit(False)))
    numbered = spread_row_number(kept, ["route_id"], ["seq", "order_ref"], "stop_no")
    addr, city = F.trim("address"), F.trim("city")
    has_city = F.coalesce(F.instr(F.lower(addr), F.lower(city)) > 0, F.lit(False))
    full = F.when(city.isNotNull() & ~has_city, F.concat(addr, F.lit(", "), city)).otherwise(addr)
    status = F.when(F.coalesce(F.trim("stop_status"), F.lit("")) == "", F.lit("Pendente")).otherwise(
        F.trim("stop_status"))
    out = numbered.select("route_id", "order_ref", "stop_no", status.alias("status"),
                          full.alias("full_address"))
    return out.withColumn("label", F.concat(F.col("stop_no").cast("string"), F.lit(". "),
                                            F.col("full_address")))


def apply_stop_order(prepared: DataFrame, new_order: DataFrame) -> DataFrame:
    """Apply a supplied stop order -- ``(route_id, order_ref, position)``,
    for example from a route optimiser -- to prepared stops.

    A route takes the new order only when the order lists exactly its stops
    (as many entries as stops, every stop matched once); other routes keep
    their numbering. Accepted routes are renumbered 1..n by position (ties by
    order_ref) with the skew-safe numbering, and their labels rebuilt. The
    check is one aggregate per route, so no route's stops meet in one task."""
    order = new_order.select("route_id", "order_ref", "position")
    entries = order.groupBy("route_id").agg(F.count(F.lit(1)).alias("_entries"))
    joined = prepared.join(order, ["route_id", "order_ref"], "left")
    fits = (joined.groupBy("route_id")
            .agg(F.count(F.lit(1)).alias("_stops"), F.count("position").alias("_matched"))
            .join(entries, "route_id")
            .where((F.col("_stops") == F.col("_entries")) & (F.col("_matched") == F.col("_stops")))
            .select("route_id", F.lit(True).alias("_fits")))
    tagged = joined.join(fits, "route_id", "left")
    kept = tagged.where(F.col("_fits").isNull()).select(*prepared.columns)
    reordered = spread_row_number(tagged.where(F.col("_fits")).drop("stop_no", "label"),
                                  ["route_id"], ["position", "order_ref"], "stop_no")
    reordered = reordered.withColumn(
        "label", F.concat(F.col("stop_no").cast("string"), F.lit(". "), F.col("full_address")))
    return kept.unionByName(reordered.select(*prepared.columns))


def run_prepare_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_stops(read_table(spark, data_dir, "route_stops"))


PREPARE_STOPS_SQL = """
WITH k AS (SELECT *, CAST(row_number() OVER (PARTITION BY route_id ORDER BY seq, order_ref) AS INTEGER) AS stop_no
           FROM route_stops WHERE coalesce(trim(address) <> '', false)),
f AS (SELECT route_id, order_ref, stop_no,
             CASE WHEN coalesce(trim(stop_status), '') = '' THEN 'Pendente' ELSE trim(stop_status) END AS status,
             CASE WHEN city IS NOT NULL AND NOT coalesce(contains(lower(trim(address)), lower(trim(city))), false)
                  THEN trim(address) || ', ' || trim(city) ELSE trim(address) END AS full_address FROM k)
SELECT *, CAST(stop_no AS VARCHAR) || '. ' || full_address AS label FROM f
"""


def route_progress(stops: DataFrame) -> DataFrame:
    """Routes and stops per (route status, stop status)."""
    s = stops.select(F.trim("route_status").alias("route_status"),
                     F.coalesce(F.trim("stop_status"), F.lit("Pendente")).alias("stop_status"),
                     "route_id")
    return s.groupBy("route_status", "stop_status").agg(
        F.count_distinct("route_id").alias("routes"), F.count(F.lit(1)).alias("stops"))


def run_route_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_progress(read_table(spark, data_dir, "route_stops"))


ROUTE_PROGRESS_SQL = """
SELECT trim(route_status) AS route_status, coalesce(trim(stop_status), 'Pendente') AS stop_status,
       count(DISTINCT route_id) AS routes, count(*) AS stops FROM route_stops GROUP BY 1, 2
"""


_SENT = ("order_ref", "customer", "address", "city", "stop_status")


def route_edit_status(edits: DataFrame) -> DataFrame:
    """One row per edit (route and sending time): its ``stops`` with an address,
    whether it ``deletes`` the route, and whether it is ``rejected`` because it
    would replace the route by nothing."""
    counted = edits.distinct().groupBy("route_id", "sent_at").agg(
        F.max(F.col("action") == "delete").alias("deletes"),
        F.count_if(F.trim("address") != "").alias("stops"))
    return counted.withColumn("rejected", ~F.col("deletes") & (F.col("stops") == 0))


def replace_route_stops(stops: DataFrame, edits: DataFrame) -> DataFrame:
    """All stops after a batch of route edits.

    Per route the newest edit that is not rejected counts: it deletes the route,
    or its stops take the place of all stored ones, numbered anew in the order
    sent. Other routes stay as stored; applying the batch again changes nothing."""
    newest = (route_edit_status(edits).where("not rejected").groupBy("route_id")
              .agg(F.max(F.struct("sent_at", "deletes")).alias("edit"))
              .select("route_id", "edit.sent_at", "edit.deletes"))
    sent = (edits.distinct().where(F.trim("address") != "")
            .join(newest.where("not deletes"), ["route_id", "sent_at"], "left_semi")
            .select("route_id", F.col("seq").alias("sent_seq"), *[F.trim(c).alias(c) for c in _SENT])
            .withColumn("stop_status", F.coalesce(F.nullif("stop_status", F.lit("")), F.lit("Pendente"))))
    order = ("sent_seq", "order_ref", "address")
    sent = sent.select("*", *[F.col(c).isNull().alias(f"no_{c}") for c in order])  # nulls last
    numbered = spread_row_number(sent, ["route_id"], [x for c in order for x in (f"no_{c}", c)], "seq")
    kept = stops.join(newest, "route_id", "left_anti")
    return kept.select("route_id", "seq", *_SENT).unionByName(numbered.select("route_id", "seq", *_SENT))


def run_replace_route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stops as they are after the batch of edits, and the edits that were
    rejected; return the stops."""
    edits, out = read_table(spark, data_dir, "route_edits"), run_dir(spark, "route-stops")
    write_table(route_edit_status(edits).where("rejected").drop("rejected"), f"{out}/rejected_edits")
    merged = replace_route_stops(read_table(spark, data_dir, "route_stops"), edits)
    return read_back(merged, write_table(merged, f"{out}/stops"))


#: What :func:`run_replace_route_stops` returns, as SQL.
REPLACE_ROUTE_STOPS_SQL = """
WITH e AS (SELECT DISTINCT * FROM route_edits),
s AS (SELECT route_id, sent_at, bool_or(action = 'delete') AS deletes,
             count(*) FILTER (WHERE trim(address) <> '') AS n FROM e GROUP BY 1, 2),
newest AS (SELECT * FROM s WHERE deletes OR n > 0
           QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY sent_at DESC) = 1)
SELECT route_id, seq, order_ref, customer, address, city, stop_status
FROM route_stops WHERE route_id NOT IN (SELECT route_id FROM newest)
UNION ALL
SELECT route_id, CAST(row_number() OVER (PARTITION BY route_id ORDER BY seq NULLS LAST, trim(order_ref) NULLS LAST,
                                         trim(address) NULLS LAST) AS INTEGER),
       trim(order_ref), trim(customer), trim(address), trim(city), coalesce(nullif(trim(stop_status), ''), 'Pendente')
FROM e JOIN newest USING (route_id, sent_at) WHERE NOT deletes AND trim(address) <> ''
"""


# ---------------------------------------------------------------- drop-off points

def drop_point_counts(points: DataFrame) -> DataFrame:
    """Points per (state, normalised status): points, prospectors, bases."""
    status = F.coalesce(F.upper(F.trim("status")), F.lit("SEM STATUS"))
    p = points.select("state", status.alias("status"), "prospector",
                      base_key("base").alias("base_key"))
    return p.groupBy("state", "status").agg(
        F.count(F.lit(1)).alias("points"), F.count_distinct("prospector").alias("prospectors"),
        F.count_distinct("base_key").alias("bases"))


def run_drop_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_point_counts(read_table(spark, data_dir, "drop_points"))


DROP_POINT_COUNTS_SQL = f"""
SELECT state, coalesce(upper(trim(status)), 'SEM STATUS') AS status, count(*) AS points,
       count(DISTINCT prospector) AS prospectors, count(DISTINCT {q.bk('base')}) AS bases
FROM drop_points GROUP BY 1, 2
"""


# Areas: (name, kind, parameters). Circle: centre lat, lon and radius in
# metres. Rectangle: lat and lon bounds. Polygon: (lat, lon) vertices.
DEFAULT_AREAS = [
    ("circle", "circle", {"lat": -23.0, "lon": -46.0, "radius_m": 300_000.0}),
    ("rect", "rect", {"lat_min": -20.0, "lat_max": -15.0, "lon_min": -50.0, "lon_max": -45.0}),
    ("poly", "poly", {"vertices": [(-10.0, -50.0), (-10.0, -40.0), (-4.0, -45.0)]}),
]


def haversine_m(lat1, lon1, lat2, lon2):
    """Great-circle distance in metres on a sphere of radius 6,371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(h))


def inside_polygon(lat, lon, vertices) -> F.Column:
    """Even-odd rule: a ray from the point crosses the ring an odd number of
    times. ``vertices`` is a literal list; the edges fold into one expression."""
    inside = F.lit(False)
    n = len(vertices)
    for i in range(n):
        yi, xi = vertices[i]
        yj, xj = vertices[i - 1]
        if yi == yj:
            continue
        crosses = ((F.lit(yi) > lat) != (F.lit(yj) > lat)) & (
            lon < F.lit(xj - xi) * (lat - F.lit(yi)) / F.lit(yj - yi) + F.lit(xi))
        inside = inside != crosses  # xor
    return inside


def area_condition(kind: str, params: dict, lat, lon) -> F.Column:
    if kind == "circle":
        return haversine_m(F.lit(params["lat"]), F.lit(params["lon"]), lat, lon) <= params["radius_m"]
    if kind == "rect":
        return (lat.between(params["lat_min"], params["lat_max"])
                & lon.between(params["lon_min"], params["lon_max"]))
    if kind == "poly":
        return inside_polygon(lat, lon, params["vertices"])
    raise ValueError(kind)


def points_in_areas(points: DataFrame, areas=None) -> DataFrame:
    """Points and distinct base keys inside each area (0 when empty). Each
    point is tested against the area list in one projection: the areas become
    an array of the names whose condition holds, then exploded."""
    areas = areas or DEFAULT_AREAS
    p = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    lat, lon = F.col("lat"), F.col("lon")
    hits = F.filter(F.array(*[F.when(area_condition(kind, params, lat, lon), F.lit(name))
                              for name, kind, params in areas]), lambda x: x.isNotNull())
    exploded = p.select(F.explode(hits).alias("area"), base_key("base").alias("base_key"))
    counts = exploded.groupBy("area").agg(F.count(F.lit(1)).alias("points"),
                                          F.count_distinct("base_key").alias("bases"))
    names = points.sparkSession.createDataFrame([(n,) for n, _, _ in areas], "area string")
    return names.join(counts, "area", "left").select(
        "area", F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.coalesce("bases", F.lit(0)).cast("long").alias("bases"))


def run_points_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return points_in_areas(read_table(spark, data_dir, "drop_points"))


_R = EARTH_RADIUS_M
POINTS_IN_AREAS_SQL = f"""
WITH p AS (SELECT *, {q.bk('base')} AS base_key FROM drop_points WHERE lat IS NOT NULL AND lon IS NOT NULL),
h AS (
  SELECT 'circle' AS area, base_key FROM p
  WHERE 2 * {_R} * asin(sqrt(pow(sin((radians(lat) - radians(-23.0)) / 2), 2)
        + cos(radians(-23.0)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(-46.0)) / 2), 2))) <= 300000.0
  UNION ALL SELECT 'rect', base_key FROM p WHERE lat BETWEEN -20 AND -15 AND lon BETWEEN -50 AND -45
  UNION ALL SELECT 'poly', base_key FROM p WHERE
    (((-10.0 > lat) <> (-4.0 > lat)) AND lon < 5.0 * (lat - -10.0) / 6.0 + -50.0)
    <> (((-4.0 > lat) <> (-10.0 > lat)) AND lon < 5.0 * (lat - -4.0) / -6.0 + -45.0)),
a AS (SELECT * FROM (VALUES ('circle'), ('rect'), ('poly')) t(area))
SELECT a.area, count(h.area) AS points, count(DISTINCT h.base_key) AS bases
FROM a LEFT JOIN h ON a.area = h.area GROUP BY a.area
"""
