"""What visitors want to know: the places along a trek, what can be reached from a place, and what is on each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiweave.functions.text import nonblank, strip_ws
from poiweave.operators.quality import geometry_status
from poiweave.operators.spatial import count_inside, near_lines
from poiweave.plans.feeds import vget
from poiweave.plans.places import place_members
from poiweave.plans.published import located, published_features
from poiweave.session import run_dir, written
from poiweave.sources.feed_pages import feed_records
from poiweave.sources.layers import write_layers
from poiweave.sources.tables import read_table

TREK_LAYERS = "treks/"
NEAR_METRES = 500.0
NEARBY_LAYER = "places-near-treks"
#: Grid cells in degrees, about the size of a quarter of an hour's travel.
ZONE_CELL = 0.1
EVENT_TYPE = "Fêtes et manifestations"


def trek_nearby_places(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The places within 500 m of each published trek's trace.

    Publishes every trek with its near places as refs, and those places, each once, as a further layer.  Both carry their
    feature number as id, as other ids repeat between sources.  The further layer is internal: it serves the refs, and may
    hold places of internal layers.
    """
    features = written(published_features(spark, root).where(geometry_status(F.col("geometry")) == "ok"), "trek_places")
    of_treks = F.col("layer").startswith(TREK_LAYERS)
    treks = features.where(of_treks & F.col("geometry.type").isin("LineString", "MultiLineString"))
    places = located(features.where(~of_treks))
    pairs = written(near_lines(places.select(F.col("feature_no").alias("point"), "lon", "lat"),
                               treks.select(F.col("feature_no").alias("line"), "geometry"), NEAR_METRES), "trek_places")
    refs = pairs.groupBy(F.col("line").alias("feature_no")).agg(F.array_sort(F.collect_list("point")).cast("array<string>").alias("refs"))
    near = places.join(pairs.select(F.col("point").alias("feature_no")).distinct(), "feature_no", "left_semi")
    columns = ["layer", F.col("feature_no").cast("string").alias("id"), "updated_at", "source", "geometry", "tags", "natives", "refs"]
    published = treks.drop("refs").join(refs, "feature_no", "left").select(columns).unionByName(
        near.withColumn("layer", F.lit(NEARBY_LAYER)).select(columns))
    internal = read_table(spark, root, "layer_sidecars").groupBy("layer").agg(F.bool_or("internal").alias("internal"))
    layers = treks.select("layer").distinct().join(internal, "layer", "left").union(
        spark.createDataFrame([(NEARBY_LAYER, True)], "layer STRING, internal BOOLEAN"))
    write_layers(published, layers, f"{out_dir or run_dir(spark, 'published')}/treks")
    return pairs.join(places.select(F.col("feature_no").alias("point"), "layer"), "point").select(
        F.col("line").alias("trek_no"), F.col("point").alias("place_no"), "layer", "distance_m")


def reachable_places(spark: SparkSession, root: str) -> DataFrame:
    """How many places of each layer lie inside each travel zone, without the place that the zone starts from.

    A place that several sources publish counts once, and is inside as soon as one of its positions is.
    """
    members = place_members(spark, root)
    start = members.select("feature_no", F.col("place_no").alias("own"))
    zones = read_table(spark, root, "travel_zones").dropDuplicates(["feature_no", "threshold"]).join(start, "feature_no", "left").select(
        F.concat_ws(" ", "feature_no", "threshold").alias("area"), "ring", "own")
    spots = located(members).select(F.col("place_no").alias("thing"), F.col("layer").alias("kind"), "lon", "lat")
    zone = F.split("area", " ")
    return count_inside(spots, zones, ZONE_CELL).select(
        zone[0].cast("bigint").alias("feature_no"), zone[1].cast("int").alias("threshold"), F.col("kind").alias("layer"), F.col("n").alias("n_places"))


def _dates(texts: Column) -> Column:
    """Dates of a text that lists them as ``dd/MM/yyyy``, null where one is invalid."""
    return F.transform(F.split(texts, "<br />"), lambda d: F.try_to_timestamp(strip_ws(d), F.lit("dd/MM/yyyy")).cast("date"))


def _label(text: Column) -> Column:
    return nonblank(strip_ws(text))


def event_calendar(spark: SparkSession, root: str) -> DataFrame:
    """One row per event and day on which it takes place, with the day's begin times where they are known.

    Events come from all landed agendas and from the latest version of each record of the flat export.  An agenda event
    that was landed with several contents counts as it came first.
    """
    r, timing = F.parse_json("record"), F.col("timing.begin")
    landed = feed_records(read_table(spark, root, "feed_pages").where(F.col("feed").startswith("openagenda/")))
    agenda = landed.groupBy("feed", vget("record", "$.uid").alias("event_id")).agg(
        F.min_by("record_json", F.struct("page_no", "pos")).alias("record")).where("event_id IS NOT NULL")
    shows = agenda.select(
        F.col("feed").alias("source"), "event_id", _label(vget(r, "$.title.fr")).alias("name"),
        _label(vget(r, "$.location.city")).alias("city"),
        F.explode(vget(r, "$.timings", "array<struct<begin: string>>")).alias("timing"))
    shows = shows.select("source", "event_id", F.try_to_timestamp(F.substring(timing, 1, 10), F.lit("yyyy-MM-dd")).cast("date").alias("day"),
                         "name", "city", F.nullif(F.substring(timing, 12, 5), F.lit("")).alias("start"))
    by_day = shows.where("day IS NOT NULL").groupBy("source", "event_id", "day", "name", "city").agg(
        F.array_sort(F.collect_set("start")).alias("starts"))
    events = read_table(spark, root, "tour_records").where(F.col("ObjectTypeName") == EVENT_TYPE)
    latest = events.groupBy(F.col("SyndicObjectID").cast("string").alias("event_id")).agg(
        F.max_by(F.struct("NOMOFFRE", "COMMUNE", "DATESDEBUT", "DATESFIN"), F.col("Updated").cast("string")).alias("e"))
    spans = latest.select("event_id", "e", F.explode(
        F.arrays_zip(_dates(F.col("e.DATESDEBUT")).alias("first"), _dates(F.col("e.DATESFIN")).alias("last"))).alias("span"))
    days = spans.where("span.first <= span.last").select("event_id", "e", F.explode(F.sequence("span.first", "span.last")).alias("day"))
    return by_day.unionByName(days.dropDuplicates(["event_id", "day"]).select(
        F.lit("tour_records").alias("source"), "event_id", "day", _label(F.col("e.NOMOFFRE")).alias("name"),
        _label(F.col("e.COMMUNE")).alias("city"), F.array().cast("array<string>").alias("starts"))).select(
        "source", "event_id", "day", "name", "city", "starts")


# Reference SQL of the calendar for landed pages that are all good and unrepeated contents, in DuckDB's dialect.
EVENT_CALENDAR_SQL = r"""
WITH pages AS (
  SELECT feed, page_no, fetched_at, body FROM feed_pages
  WHERE feed LIKE 'openagenda/%' AND status = 200 AND json_valid(body)
),
good AS (SELECT DISTINCT ON (feed, page_no) * FROM pages ORDER BY feed, page_no, fetched_at),
lists AS (SELECT feed, page_no, CAST(body->'$.events' AS JSON[]) AS events FROM good),
records AS (SELECT feed, page_no, unnest(events) AS r, unnest(range(len(events))) AS pos FROM lists),
firsts AS (SELECT DISTINCT ON (feed, r->>'$.uid') feed, r FROM records ORDER BY feed, r->>'$.uid', page_no, pos),
shows AS (
  SELECT feed, r, unnest(CAST(r->'$.timings' AS JSON[]))->>'$.begin' AS t FROM firsts
),
latest AS (
  SELECT DISTINCT ON (SyndicObjectID) * FROM tour_records WHERE ObjectTypeName = 'Fêtes et manifestations'
  ORDER BY SyndicObjectID, CAST(Updated AS VARCHAR) DESC
),
spans AS (
  SELECT SyndicObjectID AS id, NOMOFFRE, COMMUNE, unnest(string_split(DATESDEBUT, '<br />')) AS a,
         unnest(string_split(DATESFIN, '<br />')) AS b FROM latest
),
days AS (
  SELECT DISTINCT id, NOMOFFRE, COMMUNE,
         unnest(generate_series(try_strptime(trim(a), '%d/%m/%Y'), try_strptime(trim(b), '%d/%m/%Y'), INTERVAL 1 DAY)) AS day
  FROM spans
)
SELECT feed AS source, r->>'$.uid' AS event_id, TRY_CAST(t[1:10] AS DATE) AS day, nullif(trim(r->>'$.title.fr'), '') AS name,
       nullif(trim(r->>'$.location.city'), '') AS city, list_sort(list(DISTINCT t[12:16])) AS starts
FROM shows GROUP BY ALL
UNION ALL
SELECT 'tour_records', CAST(id AS VARCHAR), CAST(day AS DATE), nullif(trim(NOMOFFRE), ''), nullif(trim(COMMUNE), ''), [] FROM days
"""
