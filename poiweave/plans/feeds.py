"""Jobs over landed API pages: ingest, audit and the feeds built on their records.

Every job starts from the ``feed_pages`` table (one row per fetch).  The
ingest rule lives in :mod:`poiweave.sources.feed_pages`: a page fetched
twice counts once, and equal records of a feed collapse to their first
occurrence.  The feed mappers below read the resulting ``record`` variants
with typed ``try_variant_get`` paths, so malformed fields become nulls
rather than failures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from poiweave.functions import geometry as G
from poiweave.functions.text import is_blank, strip_ws, url_slug
from poiweave.model import bag, rejects, to_features, vlist, vtext, vtexts
from poiweave.operators.hierarchy import class_descendants, group_criteria
from poiweave.session import run_dir
from poiweave.sources import feed_pages as FP
from poiweave.sources.gpx import assemble_tracks
from poiweave.sources.layers import write_catalog, write_layers
from poiweave.sources.tables import read_table

AGENDA_FEED = "openagenda/agenda-7781"
TREK_FEED = "geotrek/treks"
THESAURUS_FEED = "tourism-system/thesaurus"


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_pages")


def _records_of(spark: SparkSession, root: str, feed: Column | None = None) -> DataFrame:
    pages = _pages(spark, root)
    if feed is not None:
        pages = pages.where(feed)
    return FP.feed_records(pages)


def vget(v: Column | str, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(F.col(v) if isinstance(v, str) else v, path, type_)


# ---------------------------------------------------------------- ingest and audit

def feed_page_ingest(spark: SparkSession, root: str, out_dir: str | None = None,
                     resume: bool = False) -> DataFrame:
    """Land the record feeds: de-duplicated records partitioned by feed, the audit and the rejects.

    Writes ``<out>/records`` (Parquet, one partition per feed),
    ``<out>/audit`` and ``<out>/rejects`` (bodies that do not parse).
    Partitions are overwritten per feed, so a rerun after an interrupted
    run replaces exactly the feeds it lands and never duplicates records;
    with ``resume`` feeds already present in the output are skipped.
    Returns the landed records read back: feed, page_no, pos, record_json.
    """
    out = f"{out_dir or run_dir(spark, 'landed')}/feeds"
    pages = _pages(spark, root)
    if resume:
        try:
            done = spark.read.parquet(f"{out}/records").select("feed").distinct()
            pages = pages.join(done, "feed", "left_anti")
        except Exception:
            pass
    # Bodies are parsed once for the records, the audit and the rejects (kept in memory, spilling to disk).
    parsed = FP.parse_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    records = FP.first_occurrences(FP.explode_records(FP.earliest_good_fetch(parsed)))
    landed = records.select("feed", "page_no", "pos", "record_json")
    (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed").parquet(f"{out}/records"))
    FP.feed_audit(parsed, records).write.mode("overwrite").parquet(f"{out}/audit")
    FP.unparseable_pages(parsed).write.mode("overwrite").parquet(f"{out}/rejects")
    parsed.unpersist()
    back = spark.read.schema("page_no INT, pos INT, record_json STRING, feed STRING").parquet(f"{out}/records")
    return back.select("feed", "page_no", "pos", "record_json")


def feed_page_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per record feed: pages, failed pages, distinct records, announced total, completeness."""
    parsed = FP.parse_pages(_pages(spark, root))
    records = FP.first_occurrences(FP.explode_records(FP.earliest_good_fetch(parsed)))
    return FP.feed_audit(parsed, records)


def distinct_record_rows(spark: SparkSession, root: str, feed: str = AGENDA_FEED) -> DataFrame:
    """Distinct agenda events over every good fetch: uid, first page and position, number of copies."""
    parsed = FP.parse_pages(_pages(spark, root).where(F.col("feed") == feed)).where("good")
    firsts = FP.first_occurrences(FP.explode_records(parsed))
    return firsts.select(vget("record", "$.uid", "bigint").alias("uid"), F.col("page_no").alias("first_page"),
                         F.col("pos").alias("first_pos"), "copies")


# ---------------------------------------------------------------- agenda events

def _sorted_texts(c: Column) -> Column:
    kept = F.filter(c, lambda x: ~is_blank(x))
    return F.array_sort(F.array_distinct(F.transform(kept, strip_ws)))


def agenda_events(records: DataFrame, as_of: str) -> DataFrame:
    """Typed upcoming events: kept when some timing ends on or after ``as_of`` (first 10 characters).

    If an event was landed with different contents, its first occurrence counts.
    """
    records = records.groupBy(vget("record", "$.uid").alias("uid")).agg(
        F.min_by("record_json", F.struct("page_no", "pos")).alias("record")).select(F.parse_json("record").alias("record"))
    r = F.col("record")
    ends = vget(r, "$.timings", "array<struct<begin: string, end: string>>")
    upcoming = F.exists(F.coalesce(ends, F.array()), lambda t: F.substring(t["end"], 1, 10) >= F.lit(as_of))
    begin = vget(r, "$.firstTiming.begin")
    end = vget(r, "$.firstTiming.end")
    phones = F.concat(
        F.coalesce(vget(r, "$.location.phone", "array<string>"),
                   F.array(vget(r, "$.location.phone")), F.array().cast("array<string>")),
        F.transform(F.filter(F.coalesce(vget(r, "$.registration", "array<struct<type: string, value: string>>"),
                                        F.array()), lambda e: e["type"] == "phone"), lambda e: e["value"]),
    )
    return records.where(upcoming).select(
        vget(r, "$.uid").alias("id"),
        F.substring(begin, 1, 10).alias("start_date"),
        F.substring(end, 1, 10).alias("end_date"),
        F.concat(F.substring(begin, 12, 5), F.lit(" - "), F.substring(end, 12, 5)).alias("opening_hours"),
        strip_ws(vget(r, "$.title.fr")).alias("name"),
        F.when(F.coalesce(vget(r, "$.accessibility.mi", "boolean"), F.lit(False)), "yes").otherwise("no")
        .alias("wheelchair"),
        _sorted_texts(phones).alias("phone"),
        vget(r, "$.location.longitude", "double").alias("lon"),
        vget(r, "$.location.latitude", "double").alias("lat"),
        vget(r, "$.updatedAt").alias("updated_at"),
    )


def agenda_event_layer(spark: SparkSession, root: str, as_of: str = "2023-01-08", out_dir: str | None = None,
                       feed: str = AGENDA_FEED, layer: str = "events") -> DataFrame:
    """Publish upcoming agenda events as the ``events`` layer; events without coordinates are rejected.

    Returns the typed rows of the published events.
    """
    out = f"{out_dir or run_dir(spark, 'published')}/agenda"
    ev = agenda_events(_records_of(spark, root, F.col("feed") == feed), as_of)
    located = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    kept = ev.where(located)
    feats = to_features(kept, layer=F.lit(layer), id=F.col("id"), updated_at=F.col("updated_at"),
                        geometry=G.point(F.col("lon"), F.col("lat")), source=F.lit(feed), tags=bag({
                            "name": vtexts(F.create_map(F.lit("fr-FR"), F.col("name"))),
                            "start_date": vtext(F.col("start_date")),
                            "end_date": vtext(F.col("end_date")),
                            "opening_hours": vtext(F.col("opening_hours")),
                            "wheelchair": vtext(F.col("wheelchair")),
                            "phone": vlist(F.col("phone")),
                        }))
    layers = spark.createDataFrame([(layer, {"fr-FR": "Événements"}, None, False)],
                                   "layer STRING, name MAP<STRING,STRING>, attribution STRING, internal BOOLEAN")
    write_layers(feats, layers, out)
    rejects(ev.where(~located), layer=F.lit(layer), id=F.col("id"), stage="admit",
            reason=F.lit("missing_geometry")).write.mode("overwrite").parquet(f"{out}/rejects")
    write_catalog(layers, f"{out}/catalog")
    return kept.drop("updated_at")


# ---------------------------------------------------------------- treks and tracks

def _difficulty(d: Column) -> Column:
    return F.when(d.isNull(), F.lit(None)).when(d < 3, "easy").when(d < 5, "normal").otherwise("hard")


def treks(records: DataFrame, portal: int = 1) -> DataFrame:
    """Published treks of one portal with a practice; the first occurrence of an id wins."""
    r = F.col("record")
    typed = records.select(
        vget(r, "$.id").alias("id"),
        vget(r, "$.practice").alias("layer"),
        vget(r, "$.name.fr").alias("name"),
        vget(r, "$.departure_geom[0]", "double").alias("lon"),
        vget(r, "$.departure_geom[1]", "double").alias("lat"),
        _difficulty(vget(r, "$.difficulty", "double")).alias("difficulty"),
        (vget(r, "$.duration", "double") * 60).cast("bigint").alias("duration_minutes"),
        (vget(r, "$.length_2d", "double") / 1000).alias("length_km"),
        vget(r, "$.update_datetime").alias("updated_at"),
        vget(r, "$.gpx").alias("gpx"),
        F.array_contains(vget(r, "$.portal", "array<bigint>"), F.lit(portal)).alias("_portal"),
        vget(r, "$.published.fr", "boolean").alias("_published"),
        F.struct("page_no", "pos").alias("_order"),
    ).where(F.coalesce(F.col("_portal"), F.lit(False)) & F.col("layer").isNotNull()
            & F.coalesce(F.col("_published"), F.lit(False)))
    cols = ["layer", "name", "lon", "lat", "difficulty", "duration_minutes", "length_km", "updated_at", "gpx"]
    first = typed.groupBy("id").agg(F.min_by(F.struct(*cols), F.col("_order")).alias("t"))
    return first.select("id", *[F.col(f"t.{c}").alias(c) for c in cols])


def trek_rows(spark: SparkSession, root: str, portal: int = 1) -> DataFrame:
    """Hiking treks of one portal as typed departure points, layered by practice."""
    t = treks(_records_of(spark, root, F.col("feed") == TREK_FEED), portal)
    return t.select("id", "layer", "name", "lon", "lat", "difficulty", "duration_minutes", "length_km", "updated_at")


def landed_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Assembled tracks of every successful GPX fetch."""
    return assemble_tracks(_pages(spark, root).where((F.col("feed") == "gpx") & (F.col("status") == 200)))


def attach_tracks(features: DataFrame, tracks: DataFrame, url: str = "gpx", max_gap: float = 0.02) -> DataFrame:
    """Replace a feature's geometry with the track landed for its trace URL.

    A trace fetched several times uses its latest fetch (a fetch without a time
    counts as the oldest).  Adds ``track_gap``:
    true when the track's nearest position lies more than ``max_gap``
    degrees from the feature's former point (the track still wins).
    """
    latest = tracks.where(F.col("geometry").isNotNull()).groupBy("url").agg(
        F.max_by("geometry", F.struct("fetched_at")).alias("track"))
    j = features.join(latest, features[url] == latest["url"], "left").drop(latest["url"])
    old = G.first_position(F.col("geometry"))
    nearest = F.array_min(F.transform(F.flatten(F.col("track.parts")), lambda p: F.hypot(
        F.get(p, 0) - F.get(old, 0), F.get(p, 1) - F.get(old, 1))))
    return j.withColumn("track_gap", F.coalesce(nearest > max_gap, F.lit(False))).withColumn(
        "geometry", F.coalesce(F.col("track"), F.col("geometry"))).drop("track")


def trek_layer(spark: SparkSession, root: str, portal: int = 1, out_dir: str | None = None) -> DataFrame:
    """Publish the portal's treks, one layer per practice, with their landed traces attached."""
    out = f"{out_dir or run_dir(spark, 'published')}/treks"
    t = treks(_records_of(spark, root, F.col("feed") == TREK_FEED), portal)
    t = t.withColumn("geometry", G.point(F.col("lon"), F.col("lat")))
    t = attach_tracks(t, landed_tracks(spark, root)).persist()
    feats = to_features(t, layer=F.col("layer"), id=F.col("id"), updated_at=F.col("updated_at"),
                        geometry=F.col("geometry"), source=F.lit(TREK_FEED), tags=bag({
                            "name": vtexts(F.create_map(F.lit("fr-FR"), F.col("name"))),
                            "route": F.to_variant_object(F.struct(
                                F.col("difficulty"), F.col("duration_minutes").alias("duration"),
                                F.col("length_km").alias("length"), F.col("gpx").alias("gpx_trace"))),
                        }))
    layers = t.select("layer").distinct().select(
        "layer", F.create_map(F.lit("fr-FR"), F.concat(F.lit("Randonnées "), F.col("layer"))).alias("name"),
        F.lit(None).cast("string").alias("attribution"), F.lit(False).alias("internal"))
    write_layers(feats, layers, out)
    write_track_warnings(t, out)
    write_catalog(layers, f"{out}/catalog")
    t.unpersist()
    # The published rows as typed columns (recomputed from the landed pages).
    return trek_rows(spark, root, portal)


def write_track_warnings(treks_: DataFrame, out: str) -> None:
    """One warning for each trek whose trace lies far from its departure point."""
    treks_.where("track_gap").select("id", "gpx", F.lit("track_far_from_point").alias("warning")) \
        .write.mode("overwrite").parquet(f"{out}/warnings")


def attach_track_rows(spark: SparkSession, root: str, portal: int = 1, out_dir: str | None = None) -> DataFrame:
    """Geometry of each trek after attaching its landed trace; treks far from their trace are written as ``warnings``."""
    t = treks(_records_of(spark, root, F.col("feed") == TREK_FEED), portal)
    t = attach_tracks(t.withColumn("geometry", G.point(F.col("lon"), F.col("lat"))), landed_tracks(spark, root))
    write_track_warnings(t, f"{out_dir or run_dir(spark, 'published')}/tracks")
    g = F.col("geometry")
    return t.select("id", g["type"].alias("geometry_type"), F.size(g["parts"]).cast("int").alias("n_parts"),
                    G.n_positions(g).cast("int").alias("n_points"))


def assemble_track_rows(spark: SparkSession, root: str) -> DataFrame:
    """Line geometry of each successful GPX fetch."""
    tr = landed_tracks(spark, root)
    g = F.col("geometry")
    first = G.first_position(g)
    return tr.select("url", F.col("fetched_at").cast("timestamp").alias("fetched_at"), g["type"].alias("geometry_type"),
                     F.coalesce(F.size(g["parts"]), F.lit(0)).cast("int").alias("n_parts"),
                     G.n_positions(g).cast("int").alias("n_points"),
                     F.get(first, 0).alias("first_lon"), F.get(first, 1).alias("first_lat"))


# ---------------------------------------------------------------- tourism-object records

LOCALES = {"fr": "fr-FR", "en": "en-US", "es": "es-ES", "de": "de-DE"}


def localized(obj: Column, br: bool = False) -> Column:
    """A provider text object (``libelleFr``, ``libelleEn``...) as a locale map without copies of French."""
    fr = vget(obj, "$.libelleFr")
    entries = []
    for suffix, locale in LOCALES.items():
        v = vget(obj, f"$.libelle{suffix.capitalize()}")
        keep = ~is_blank(v)
        if suffix != "fr":
            keep = keep & (fr.isNull() | (v != fr))
        if br:
            v = F.regexp_replace(v, "\r?\n", "<br />\n")
        entries.append(F.when(keep, F.struct(F.lit(locale).alias("k"), v.alias("v"))))
    m = F.map_from_entries(F.filter(F.array(*entries), lambda e: e.isNotNull()))
    return F.when(F.size(m) > 0, m)


def localize_text_rows(spark: SparkSession, root: str) -> DataFrame:
    """Names and short descriptions of tourism objects as locale maps."""
    recs = _records_of(spark, root, F.col("feed").startswith("apidae/"))
    r = F.col("record")
    return recs.select("feed", vget(r, "$.id", "bigint").alias("id"),
                       localized(vget(r, "$.nom", "variant")).alias("name"),
                       localized(vget(r, "$.presentation.descriptifCourt", "variant"), br=True).alias("description"))


CONTACT_TYPES = {"Téléphone": "phone", "Mél": "email", "Site web (URL)": "website", "Page facebook": "facebook"}


def contacts(record: Column) -> Column:
    """Typed contact entries pivoted into phone, email, website lists and the first facebook link."""
    entries = F.coalesce(vget(record, "$.informations.moyensCommunication",
                              "array<struct<type: struct<libelleFr: string>, coordonnees: struct<fr: string>>>"),
                         F.array())

    def of(label: str) -> Column:
        vals = F.transform(F.filter(entries, lambda e: e["type"]["libelleFr"] == label),
                           lambda e: e["coordonnees"]["fr"])
        return F.when(F.size(vals) > 0, vals)

    by = {kind: of(label) for label, kind in CONTACT_TYPES.items()}
    return F.struct(by["phone"].alias("phone"), by["email"].alias("email"), by["website"].alias("website"),
                    F.get(by["facebook"], 0).alias("facebook"))


def extract_contact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Contacts and postal address of each tourism object."""
    recs = _records_of(spark, root, F.col("feed").startswith("apidae/"))
    r = F.col("record")
    addr = "$.localisation.adresse"
    street = F.concat_ws(", ", *[F.when(~is_blank(x), x) for x in
                                 (vget(r, f"{addr}.adresse{i}") for i in (1, 2, 3))])
    c = recs.select("feed", vget(r, "$.id", "bigint").alias("id"), contacts(r).alias("c"),
                    F.nullif(street, F.lit("")).alias("street"), vget(r, f"{addr}.codePostal").alias("postcode"),
                    vget(r, f"{addr}.commune.nom").alias("city"))
    return c.select("feed", "id", "c.phone", "c.email", "c.website", "c.facebook", "street", "postcode", "city")


# ---------------------------------------------------------------- detail links

# Languages of trek names and their locales.
TREK_LOCALES = {"fr": "fr-FR", "en": "en-US", "es": "es-ES", "it": "it-IT", "de": "de-DE", "nl": "nl-NL"}


def detail_link_rows(spark: SparkSession, root: str) -> DataFrame:
    """The detail page of every tourism object, agenda event and trek; treks have one per language of their name."""
    r, feed = F.col("record"), F.col("feed")
    id_ = F.when(feed.startswith("openagenda/"), vget(r, "$.uid")).otherwise(vget(r, "$.id"))
    linked = feed.startswith("apidae/") | feed.startswith("openagenda/") | (feed == TREK_FEED)
    first = _records_of(spark, root, linked).select(
        "feed", id_.alias("id"), F.struct("page_no", "pos").alias("at"),
        F.when(feed == TREK_FEED, vget(r, "$.practice")).alias("practice"),
        F.when(feed == TREK_FEED, vget(r, "$.name", "map<string,string>")).alias("names"),
    ).where("id IS NOT NULL").groupBy("feed", "id").agg(F.min_by(F.struct("practice", "names"), "at").alias("t"))

    def link(locale: str, url: Column) -> Column:
        return F.struct(F.lit(locale).alias("locale"), url.alias("url"))

    trek = F.array(*[F.when(~is_blank(F.col("t.names")[language]), link(locale, F.concat(
        F.lit("https://trek.example.org/"), "t.practice", F.lit("/"), url_slug(F.col("t.names")[language]), F.lit("/"))))
        for language, locale in TREK_LOCALES.items()])
    links = F.when(feed == TREK_FEED, F.filter(trek, lambda x: x["url"].isNotNull())).when(
        feed.startswith("apidae/"), F.array(link("fr-FR", F.concat(F.lit("https://visit.example.org/"), "id")))
    ).otherwise(F.array(link("fr-FR", F.concat(F.lit("https://agenda.example.org/"), "id"))))
    return first.select("feed", "id", F.explode(links).alias("link")).select("feed", "id", "link.locale", "link.url")


# ---------------------------------------------------------------- thesaurus

def _latest_body(spark: SparkSession, root: str, feed: str) -> DataFrame:
    p = _pages(spark, root).where((F.col("feed") == feed) & (F.col("status") == 200))
    p = p.withColumn("doc", F.try_parse_json("body")).where(F.col("doc").isNotNull())
    return p.groupBy("feed").agg(F.max_by("doc", F.struct("fetched_at")).alias("doc"))


def flatten_hierarchy(docs: DataFrame, nodes_path: str = "$.data") -> DataFrame:
    """Flatten nested ``{key, label, children}`` nodes of any depth with a recursive query.

    One row per node: code, label (``libelleFr``), parent, depth (1 at the
    top) and path (codes from the top down).
    """
    spark = docs.sparkSession
    return spark.sql(
        f"""
        WITH RECURSIVE tree(code, label, parent, depth, path, children) AS (
          SELECT variant_get(n, '$.key', 'string'), try_variant_get(n, '$.label.libelleFr', 'string'),
                 CAST(NULL AS STRING), 1, array(variant_get(n, '$.key', 'string')),
                 try_variant_get(n, '$.children', 'array<variant>')
          FROM {{docs}} LATERAL VIEW explode(try_variant_get(doc, '{nodes_path}', 'array<variant>')) AS n
          UNION ALL
          SELECT variant_get(c, '$.key', 'string'), try_variant_get(c, '$.label.libelleFr', 'string'),
                 t.code, t.depth + 1, concat(t.path, array(variant_get(c, '$.key', 'string'))),
                 try_variant_get(c, '$.children', 'array<variant>')
          FROM tree t LATERAL VIEW explode(t.children) AS c
        )
        SELECT code, label, parent, depth, path FROM tree
        """,
        docs=docs,
    )


def flatten_hierarchy_rows(spark: SparkSession, root: str) -> DataFrame:
    """The code thesaurus of the latest good fetch, one row per code."""
    return flatten_hierarchy(_latest_body(spark, root, THESAURUS_FEED))


# Rating schemes: parent code of a rating, and the key its level is written to.
AWARD_SCHEMES = {
    "06.04.01.01": "stars",
    "06.04.01.02": "award:fleurs",
    "06.04.01.03": "award:clevacances",
    "06.04.01.04": "award:gites_de_france",
    "06.04.01.05": "award:logis",
}


def pivot_awards(records: DataFrame, thesaurus: DataFrame, id_path: str = "$.data.dublinCore.externalReference",
                 ratings_path: str = "$.data.ratings") -> DataFrame:
    """One row per record and award key: the level read from the first word of the rating's label.

    The parent code picks the key; a level that is not a positive integer
    is skipped; when a record rates one key several times the last rating
    wins.
    """
    r = F.col("record")
    rated = records.select(vget(r, id_path).alias("id"), F.posexplode(
        vget(r, ratings_path, "array<struct<code: string>>")).alias("n", "rating"))
    rated = rated.select("id", "n", F.col("rating.code").alias("code"))
    schemes = F.create_map(*[x for k, v in AWARD_SCHEMES.items() for x in (F.lit(k), F.lit(v))])
    codes = thesaurus.select("code", "parent", "label")
    j = rated.join(codes, "code").select(
        "id", "n", schemes[F.col("parent")].alias("key"),
        F.regexp_extract(F.col("label"), r"^\s*(\S+)", 1).alias("word"))
    j = j.where(F.col("key").isNotNull() & F.col("word").rlike("^[0-9]+$")).withColumn(
        "level", F.col("word").cast("bigint")).where(F.col("level") > 0)
    last = j.groupBy("id", "key").agg(F.max_by("level", "n").alias("level"))
    return last.select("id", "key", F.col("level").cast("string").alias("value"))


def pivot_award_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stars and award levels of the playlist records."""
    recs = _records_of(spark, root, F.col("feed").startswith("tourism-system/playlist-"))
    return pivot_awards(recs, flatten_hierarchy_rows(spark, root))


def group_criteria_rows(spark: SparkSession, root: str) -> DataFrame:
    """Classification and rating labels of the playlist records grouped into slugged native keys."""

    recs = _records_of(spark, root, F.col("feed").startswith("tourism-system/playlist-"))
    r = F.col("record")
    codes = F.concat(
        F.transform(F.coalesce(vget(r, "$.data.dublinCore.classifications", "array<struct<code: string>>"),
                               F.array()), lambda x: x["code"]),
        F.transform(F.coalesce(vget(r, "$.data.ratings", "array<struct<code: string>>"), F.array()),
                    lambda x: x["code"]))
    rows = recs.select(vget(r, "$.data.dublinCore.externalReference").alias("id"),
                       F.posexplode(codes).alias("n", "code"))
    return group_criteria(rows, flatten_hierarchy_rows(spark, root))


def class_descendant_rows(spark: SparkSession, root: str, top: str = "PointOfInterest") -> DataFrame:
    """All classes below one class of the landed class graph, with their paths and labels."""
    graph = read_table(spark, root, "class_graph")
    edges = graph.select(F.col("class_id").alias("child"), F.explode("parent_ids").alias("parent"))
    return class_descendants(edges, graph.select(F.col("class_id").alias("class"), "labels"), top)
