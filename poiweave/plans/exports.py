"""Jobs over landed records of further exports: a facility census, SPARQL results, a registry and nested syndication.

Each landed record is one JSON object; fields are read by typed paths, so a missing or malformed one becomes null.
Records without a position or an id are left out of the features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiweave.functions import fields as FD
from poiweave.functions import geometry as G
from poiweave.functions.maps import map_from_first
from poiweave.functions.schedules import hours_from_columns
from poiweave.functions.text import is_blank, nonblank, strip_ws
from poiweave.model import bag, to_features, vlist, vnum, vtext, vtexts
from poiweave.operators.osm_tags import valid_https
from poiweave.plans.syndication import CUISINES, STARS, html_breaks
from poiweave.session import run_dir
from poiweave.sources.gpx import assemble_traces
from poiweave.sources.sheets import sheet_features
from poiweave.sources.tables import read_table

EPOCH = "1970-01-01"


def export_records(spark: SparkSession, root: str, export: str) -> DataFrame:
    """The records of one export as VARIANT values (``r``); rows landed twice count once."""
    rows = read_table(spark, root, "export_records").where(F.col("export") == export).dropDuplicates(["record_no"])
    return rows.select("record_no", F.try_parse_json("record").alias("r")).where("r IS NOT NULL")


def field(path: str, type_: str = "string") -> Column:
    return F.try_variant_get("r", f"$.{path}", type_)


def _point(lon: str, lat: str) -> Column:
    return G.point_or_null(field(lon).try_cast("double"), field(lat).try_cast("double"))


def _rows(features: DataFrame, *more: str) -> DataFrame:
    """Features that can be published, with their bags as JSON text."""
    kept = features.where("id IS NOT NULL AND geometry IS NOT NULL")
    return kept.select("layer", "id", "updated_at", F.col("geometry.type").alias("geometry_type"),
                       F.to_json("tags").alias("tags_json"), F.to_json("natives").alias("natives_json"), *more)


# ---------------------------------------------------------------- facility census

def census_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Facilities whose equipment code is a leaf of the census taxonomy, one layer per code (``A101``: ``A-A1-A101``)."""
    classes = read_table(spark, root, "class_graph")
    parents = classes.select(F.explode("parent_ids").alias("class_id")).distinct()
    leaves = classes.join(parents, "class_id", "left_anti").select(
        F.col("class_id").alias("code"), F.col("labels")["fr"].alias("label"))
    rows = export_records(spark, root, "census").withColumn("code", field("TYPEQU")).join(leaves, "code")
    layer = F.concat_ws("-", F.substring("code", 1, 1), F.substring("code", 1, 2), "code")
    # The census has no facility ids; a facility is told by its landed position within its code.
    return _rows(to_features(
        rows, layer=layer, id=F.concat_ws("-", "code", "record_no"), updated_at=F.coalesce(field("AN"), F.lit(EPOCH)),
        geometry=_point("LONGITUDE", "LATITUDE"), source=F.lit("census"),
        tags=bag({"name": vtexts(F.create_map(F.lit("fr-FR"), F.col("label"))),
                  "addr": vtexts(F.create_map(F.lit("city"), field("LIBCOM")))}),
        natives=bag({"DEPCOM": vtext(field("DEPCOM")), "QUALITE_XY": vtext(field("QUALITE_XY"))})))


# ---------------------------------------------------------------- SPARQL results

# Classes of the ontology that are published, and the tags that each stands for.
CLASS_TAGS = {
    "Camping": {"amenity": "camping"},
    "Church": {"amenity": "place_of_worship", "religion": "christian"},
    "Restaurant": {"amenity": "restaurant"},
    "LocalTouristOffice": {"tourism": "information", "information": "office"},
    "Museum": {"tourism": "museum"},
    "PointOfView": {"tourism": "viewpoint"},
    "PicnicArea": {"amenity": "picnic_site"},
    "WineCellar": {"tourism": "wine cellar"},
}


def sparql_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct result rows as features, layered by their class; classes without a tag are left out."""
    rows = export_records(spark, root, "sparql").withColumn("json", F.to_json("r")).dropDuplicates(["json"])
    rows = rows.withColumn("class", F.substring_index(field("type"), "#", -1)).where(F.col("class").isin(*CLASS_TAGS))
    keys = sorted({key for fixed in CLASS_TAGS.values() for key in fixed})
    tags = {key: vtext(FD.literal_map({c: fixed.get(key) for c, fixed in CLASS_TAGS.items()})[F.col("class")])
            for key in keys}
    wheelchair = F.when(field("wheelchair") == "true", "yes").when(field("wheelchair") == "false", "no")
    return _rows(to_features(
        rows, layer=F.col("class"), id=field("identifier"), updated_at=F.coalesce(field("updated_at"), F.lit(EPOCH)),
        geometry=_point("Longitude", "Latitude"), source=F.lit("sparql"), tags=bag(tags | {
            "name": vtexts(F.create_map(F.lit("fr-FR"), field("label"))),
            "description": vtexts(F.create_map(F.lit("fr-FR"), field("description"))),
            "addr": vtexts(F.create_map(F.lit("street"), field("street_address"), F.lit("postcode"),
                                        field("postalcode_address"), F.lit("city"), field("city_address"))),
            "phone": vlist(F.array(field("contact_phone"))),
            "email": vlist(F.array(field("contact_email"))),
            "website": vlist(F.array(field("contact_website"))),
            "wheelchair": vtext(wheelchair)})))


# ---------------------------------------------------------------- registry

REGISTRY_NATIVES = ["en_ligne", "zone", "labels", "recommandation_oti"]


def overlay_registry(records: DataFrame, natives: str, prefix: str, credit: str) -> DataFrame:
    """Replace flat registry columns (a map of texts) by the ``tags`` and ``natives`` bags.

    Keys such as ``tags.addr.street`` are tags already.  Keys with the ``prefix`` are registry columns: known ones
    become tags where no such tag is given, credited as ``source:<tag>``.  Addresses merge by part, images by union.
    """
    given = F.map_filter(natives, lambda k, v: k.startswith("tags.") & nonblank(v).isNotNull())
    own = F.map_filter(natives, lambda k, v: k.startswith(prefix) & nonblank(v).isNotNull())
    rows = records.withColumns({"_given": given, "_own": own})

    def col(name: str) -> Column:
        return F.col("_own")[prefix + name]

    def part(tag: str, key: str, registry: Column | None) -> Column:
        """An entry of a nested tag, null without a value."""
        value = F.col("_given")[f"tags.{tag}.{key}"]
        return F.when(F.coalesce(value, registry).isNotNull(), F.struct(
            F.lit(key).alias("key"), F.coalesce(value, registry).alias("value")))

    def nested(tag: str, registry: dict[str, Column], merge: bool = False) -> Column:
        start = f"tags.{tag}."
        inside = F.map_filter("_given", lambda k, v: k.startswith(start))
        entries = F.transform(F.map_entries(inside), lambda e: F.struct(
            e["key"].substr(F.lit(len(start) + 1), F.length(e["key"])).alias("key"), e["value"].alias("value")))
        extra = F.array(*[part(tag, k, v) for k, v in registry.items()])
        return vtexts(map_from_first(F.concat(entries, extra) if merge else
                                     F.when(F.size(inside) > 0, entries).otherwise(extra)))

    def texts(tag: str, *registry: Column, merge: bool = False) -> Column:
        listed = F.array(F.col("_given")[f"tags.{tag}"])
        own_values = F.array(*registry)
        return vlist(F.concat(own_values, listed) if merge else
                     F.when(F.get(listed, 0).isNotNull(), listed).otherwise(own_values))

    tags = {
        "ref": nested("ref", {"FR:SIRET": col("siret")}),
        "name": nested("name", {"fr-FR": col("enseigne")}),
        "description": nested("description", {"fr-FR": html_breaks(col("descriptif"))}),
        "addr": nested("addr", {"street": col("lieux_dit"), "postcode": col("code_postal"), "city": col("nom_commune")},
                       merge=True),
        "opening_hours": vtext(F.coalesce(F.col("_given")["tags.opening_hours"], col("horaire_ouverture"))),
        "stars": vtext(F.coalesce(F.col("_given")["tags.stars"], F.nullif(
            F.regexp_extract(col("classement"), "^[0-9]+", 0), F.lit("")))),
        "phone": texts("phone", col("telephone_fixe"), col("telephone_mobile"), col("telephone_autre")),
        "email": texts("email", col("e_mail")),
        "website": texts("website", col("site_web")),
        "image": texts("image", col("url_image"), merge=True),
    }
    tagged = rows.withColumn("tags", bag(tags))
    is_given = lambda k: F.exists(F.map_keys("_given"), lambda g: (g == F.concat(F.lit("tags."), k))
                                  | g.startswith(F.concat(F.lit("tags."), k, F.lit("."))))
    credits = F.map_from_entries(F.transform(F.filter(F.map_keys("tags"), lambda k: ~is_given(k)), lambda k: F.struct(
        F.concat(F.lit("source:"), k), F.lit(credit).cast("variant"))))
    kept = {k: vtext(col(k)) for k in REGISTRY_NATIVES if k != "labels"}
    kept["labels"] = vlist(F.transform(F.split(col("labels"), ";"), strip_ws))
    return tagged.withColumns({"tags": F.map_concat("tags", credits), "natives": bag(kept)}).drop("_given", "_own")


def registry_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Registry records with their flat columns turned into tags."""
    rows = export_records(spark, root, "registry").withColumn("natives", F.coalesce(
        field("natives", "map<string,string>"), F.create_map().cast("map<string,string>")))
    laid = overlay_registry(rows, "natives", "reg_", "© registry")
    return _rows(to_features(laid, layer=F.lit("registry"), id=F.col("record_no"), updated_at=field("updated_at"),
                             geometry=_point("lon", "lat"), tags=F.col("tags"), natives=F.col("natives"),
                             source=F.lit("registry")))


def sheet_feature_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Spreadsheet records with typed natives; the rules and labels of the columns are written as a catalog.

    Cells are named by their column's label, or by its id where it has none.
    """
    cells = F.coalesce(F.try_variant_get("r", "$", "map<string,string>"), F.create_map().cast("map<string,string>"))
    filled = F.map_filter(cells, lambda k, v: nonblank(v).isNotNull())
    records = export_records(spark, root, "sheet").select(F.col("record_no").cast("string").alias("id"), filled.alias("fields"))
    name = F.coalesce(nonblank(field("label")), field("column_id"))
    columns = export_records(spark, root, "sheet_columns").select(name.alias("col_id"), field("type").alias("type"), name.alias("label"))
    features, rules, labels = sheet_features(records, columns, "sheet")
    catalog = f"{out_dir or run_dir(spark, 'published')}/sheet/catalog"
    rules.write.mode("overwrite").json(f"{catalog}/rules")
    labels.write.mode("overwrite").json(f"{catalog}/translations")
    return features.select("id", "updated_at", "geometry.type", F.to_json("natives").alias("natives_json"))


# ---------------------------------------------------------------- nested syndication exports

# Where each export keeps its parts; a part may have several names.
PARTS = {
    "cdt40": {"contacts": ["MOYENSCOMs", "MOYENCOMs"], "photos": ["PHOTOSs"], "addresses": ["ADRESSEs"],
              "periods": ["OUVERTUREs"], "rating": "CLASs[0].Classement.ThesLibelle", "services": "SERVICESs[0].Services",
              "cuisines": "SPECIALITESs[0].Specialitesculinaires", "routes": "ITITEMPSDIFs", "files": "PLAQUETTESTRACESs"},
    "cdt66": {"contacts": ["Contacts"], "photos": ["Photos"], "addresses": ["Adresses"], "periods": ["Dates"],
              "rating": "Classement.ThesLibelle", "services": "Servicess"},
    "cdt87": {"contacts": ["MoyensDeComs"], "photos": ["Photoss"], "addresses": ["AdresseCompletes"],
              "periods": ["PeriodeOuvertures"], "rating": "ClassementPrefectoral.ThesLibelle",
              "services": "PrestationsConfortss", "cuisines": "ClassificationTypeCuisines",
              "events": "ClassificationCategoriesFMAs",
              "routes": "LocomotionTempDifficultes", "files": "Fichierss"},
}
# Lists and their fields that may hold a description; the first one present counts.
DESCRIPTIONS = {
    "cdt40": [("DESCRIPTIFSs", "Descriptioncommerciale"), ("DESCRIPTIFs", "Description"), ("DESCRIPTIFs", "Descriptif"),
              ("DESCRIPTIFs", "Descriptifcommercial")],
    "cdt66": [],
    "cdt87": [("DescriptionsCommercialess", "Descriptioncommerciale")],
}
# Tags and the contact types that fill them.
_CONTACTS = {"phone": ["Téléphone filaire", "Téléphone cellulaire"], "email": ["Mél"], "website": ["Site web (URL)"]}
CONTACTS = {
    "cdt40": _CONTACTS,
    "cdt66": {"phone": ["Téléphone fixe", "Portable"], "email": ["Mail"], "website": ["Site web"],
              "facebook": ["URL Facebook"], "twitter": ["URL Twitter"], "instagram": ["URL Instagram"]},
    "cdt87": _CONTACTS,
}
# Tags and the capacity fields that may fill them; the first one present counts.
_CAPACITIES = {"capacity:beds": ["Nombretotaldelits"], "capacity:rooms": ["Nombretotaldechambres", "Nombredechambres"]}
CAPACITIES = {
    "cdt40": ("CAPACITEs", _CAPACITIES | {
        "capacity:persons": ["Capacitedaccueiltotale"], "capacity:caravans": ["Nombredemplacementscaravanes"],
        "capacity:cabins": ["Nombredemplacementsmobilhomes"],
        "capacity:pitches": ["Nombredemplacements", "Nombretotaldemplacements"]}),
    "cdt66": ("", {}),
    "cdt87": ("Capacites", _CAPACITIES | {
        "capacity:persons": ["Capacitemaximum"], "capacity:pitches": ["Nombretotaldemplacements"]}),
}
# Fields with links to social networks.
SOCIAL = {
    "cdt40": ("RESEAUXSOCIAUXs", {"facebook": "Facebook", "twitter": "X", "instagram": "Instagram", "linkedin": "Linkedin"}),
    "cdt66": ("", {}),
    "cdt87": ("ReseauxSociauxs", {"facebook": "Facebook", "twitter": "X", "instagram": "Instagram", "linkedin": "Linkedin",
                                  "pinterest": "Pinterest"}),
}
UNCHECKED_LINKS = {("cdt87", "linkedin"), ("cdt87", "pinterest")}
PRACTICES = FD.PRACTICES | {"Pédestre": "hiking", "Parcours d'orientation": "hiking", "Randonnée pédestre": "hiking",
                            "Cyclotouriste": "bicycle", "VTT": "mtb"}
DIFFICULTIES = FD.DIFFICULTIES | {"Moyen": "normal"}
GUIDES = {"en-US": "FichePDFGB.Url", "fr-FR": "FichePDFFR.Url", "es-ES": "FichePDFES.Url"}
ITINERARIES, RESTAURANTS = "Itinéraires touristiques", "Restauration"
EVENTS = "Fêtes et manifestations"
HOTELS = ["Hôtel", "Hôtels"]
# Object types whose rating counts as stars.
RATED = ["Campings", "Hébergements locatifs (meublés et chambres d'hôtes)", *HOTELS, "Résidences", "Villages Vacances"]
# Event categories of the exports and the event types they stand for.
EVENT_TYPES = {
    "Brocante": "BricABrac",
    "Foire ou salon": "FairOrShow",
    "Marché": "Market",
    "Portes ouvertes": "OpenDay",
    "Vide greniers Braderie": "GarageSale",
    "Atelier/Stage": "TrainingWorkshop",
    "Conférence / Colloque": "Congress",
    "Animations locales": "LocalAnimation",
    "Carnaval": "Carnival",
    "Défilé Cortège Parade": "Parade",
    "Évènement religieux": "ReligiousEvent",
    "Loisir culturel": "CulturalEvent",
    "Commémoration": "Commemoration",
    "Concert": "Concert",
    "Conférence": "Conference",
    "Animation Jeune Public": "ChildrensEvent",
    "Exposition": "Exhibition",
    "Festival": "Festival",
    "Opéra": "Opera",
    "Théâtre": "TheaterEvent",
    "Projection / Retransmission": "ScreeningEvent",
    "Récital": "Recital",
    "Spectacle": "ShowEvent",
    "Loisir sportif": "SportsEvent",
    "Compétition sportive": "SportsCompetition",
    "Rallye": "Rally",
    "Loisir nature": "Rambling",
    "Animation patrimoine": "Other",
    "Dégustations / Repas": "Other",
    "Divertissement": "Other",
    "Fête de ville, village, quartier": "Other",
    "Meeting": "Other",
    "Visite": "Other",
    "Rendez-vous numérique": "Other",
}


def trace_paths(trace: Column) -> Column:
    """The JSON text of each path of an embedded trace."""
    lines = F.try_variant_get(F.try_parse_json(trace["Itinerairegooglemap"]), "$.lignes", "array<variant>")
    return F.coalesce(F.transform(lines, lambda line: F.to_json(F.try_variant_get(line, "$.path", "variant"))),
                      F.array().cast("array<string>"))


def _inside(item: Column, path: str) -> Column:
    return F.try_variant_get(item, f"$.{path}", "string")


def _values(part: str, path: str) -> Column:
    """The texts at `path` in the items of a list, without blank ones."""
    found = F.transform(field(part, "array<variant>"), lambda item: nonblank(_inside(item, path)))
    return F.coalesce(F.filter(found, lambda v: v.isNotNull()), F.array().cast("array<string>"))


def _first(part: str, *paths: str) -> Column:
    return F.coalesce(*[F.get(_values(part, path), 0) for path in paths])


def _minutes(duration: Column) -> Column:
    """``02:30:00`` and ``2h30`` -> 150."""
    clock = F.split(duration, ":")
    return F.when(duration.rlike("^[0-9]+:[0-9]+"), clock[0].cast("bigint") * 60 + F.get(clock, 1).cast("bigint")).otherwise(
        FD.duration_minutes(duration))


def _some(entries: dict[str, Column]) -> Column:
    """A variant object of the entries that have a value, or null without any."""
    found = bag(entries)
    return F.when(F.size(found) > 0, F.to_variant_object(found))


def nested_routes(export: str) -> Column:
    """Difficulty, minutes and length by travel mode, where the last entry of a mode counts, with the route's documents."""
    if export == "cdt66":
        entries, distance = F.array(F.col("r")), field("Distance")
        mode, duration, level = "Type.ThesLibelle", "Duree", "Difficulte.ThesLibelle"
        more = {"pdf": vtexts(F.create_map(F.lit("fr-FR"), _first("Documents", "Document.Url")))}
    else:
        files = PARTS[export]["files"]
        entries = F.coalesce(field(PARTS[export]["routes"], "array<variant>"), F.array().cast("array<variant>"))
        distance = _first("DISTANCEs", "Distanceenkm") if export == "cdt40" else field("Distance")
        mode, duration, level = "Modedelocomotion.ThesLibelle", "Tempsdeparcours", "Difficulte.ThesLibelle"
        more = {"gpx_trace": vtext(_first(files, "TraceGPX.Url")), "pdf": vtexts(F.create_map(*[
            c for locale, path in GUIDES.items() for c in (F.lit(locale), field(f"{files}[0].{path}"))]))}
    modes = F.transform(entries, lambda e: F.struct(
        FD.recode(_inside(e, mode), PRACTICES)[0].alias("key"),
        _some({"difficulty": vtext(FD.recode(_inside(e, level), DIFFICULTIES)[0]),
               "duration": vnum(_minutes(_inside(e, duration))), "length": vnum(FD.route_length(distance))}).alias("value")))
    route = F.map_concat(map_from_first(F.reverse(F.filter(modes, lambda m: m["value"].isNotNull()))), bag(more))
    return F.when((field("ObjectTypeName") == ITINERARIES) & (F.size(route) > 0), F.to_variant_object(route))


def nested_steps(records: DataFrame, export: str) -> DataFrame:
    """Itinerary steps with a position as features, numbered from 0 within their itinerary."""
    steps = records.select("r", F.posexplode(_placed_steps()).alias("n", "step"))
    step = lambda path: _inside(F.col("step"), path)
    id_ = _step_id(export, F.col("n"))
    return to_features(
        steps, layer=F.lit(f"{export}-steps"), id=id_, updated_at=field("Updated"), source=F.lit(export),
        geometry=G.point_or_null(step("Longitudedecimalegooglemap").try_cast("double"),
                                 step("Latitudedecimalegooglemap").try_cast("double")),
        tags=bag({"ref": vtexts(F.create_map(F.lit("FR:CRTA.step"), id_)),
                  "name": vtexts(F.create_map(F.lit("fr-FR"), step("NomEtape"))),
                  "description": vtexts(F.create_map(F.lit("fr-FR"), step("Descriptif"))),
                  "image": vlist(F.array(step("Photo.Url"))),
                  "route": vtexts(F.create_map(F.lit("waypoint:type"), F.lit("waypoint")))}))


def _placed_steps() -> Column:
    return F.filter(field("ETAPESs", "array<variant>"), lambda s: nonblank(_inside(s, "Longitudedecimalegooglemap")).isNotNull()
                    & nonblank(_inside(s, "Latitudedecimalegooglemap")).isNotNull())


def _step_id(export: str, n: Column) -> Column:
    return F.concat(field("SyndicObjectID"), F.lit(f".{export}."), n.cast("string"))


def nested_features(records: DataFrame, export: str) -> DataFrame:
    """Features of a nested syndication export; itineraries with an embedded trace become lines."""
    parts = PARTS[export]

    def items(name: str, type_: str) -> Column:
        found = [field(n, f"array<{type_}>") for n in parts[name]]
        return F.coalesce(*found, F.array().cast(f"array<{type_}>"))

    contacts = items("contacts", "struct<TypedaccesTelecom: struct<ThesLibelle: string>, CoordonneesTelecom: string>")
    photos = items("photos", "struct<Photo: struct<Url: string>>")
    staged = records.select(
        "r", contacts.alias("contacts"), photos.alias("photos"),
        F.get(items("addresses", "map<string,string>"), 0).alias("address"),
        F.coalesce(F.lit(None).cast("string"), *[_first(*place) for place in DESCRIPTIONS[export]]).alias("text"),
        nested_routes(export).alias("route"),
        FD.fold_category_tags(_values(parts["cuisines"], "ThesLibelle") if "cuisines" in parts else F.array().cast("array<string>"),
                              CUISINES).alias("cuisines"),
        items("periods", "map<string,string>").alias("periods"),
        assemble_traces(F.flatten(F.transform(field("Traces", "array<map<string,string>>"), trace_paths))).alias("trace"),
        (field("ObjectTypeName") == EVENTS).alias("is_event"))
    staged = staged.withColumn("hours", hours_from_columns(F.col("periods")))

    def contact(tag: str, types: list[str]) -> Column:
        values = F.transform(F.filter("contacts", lambda c: c["TypedaccesTelecom"]["ThesLibelle"].isin(types)),
                             lambda c: c["CoordonneesTelecom"])
        if tag in ("phone", "email"):
            return vlist(values)
        return vlist(F.filter(values, valid_https)) if tag == "website" else link(F.get(F.filter(values, lambda v: ~is_blank(v)), 0))

    def link(url: Column) -> Column:
        return vtext(F.when(valid_https(url), url))

    stars, _ = FD.recode(field(parts["rating"]), STARS)
    address = F.col("address")
    street = F.concat_ws(", ", nonblank(address["Adresse1"]), nonblank(F.coalesce(
        address["Adresse1suite"], address["Adresse1Suite"])), nonblank(address["Adresse2"]))
    tags = {tag: contact(tag, types) for tag, types in CONTACTS[export].items()}
    capacities, names = CAPACITIES[export]
    tags |= {tag: vnum(_first(capacities, *fields).try_cast("bigint")) for tag, fields in names.items()}
    networks, names = SOCIAL[export]
    tags |= {tag: vtext(_first(networks, name)) if (export, tag) in UNCHECKED_LINKS else link(_first(networks, name))
             for tag, name in names.items()}
    is_restaurant, cuisines = field("ObjectTypeName") == RESTAURANTS, F.col("cuisines")
    tags |= {
        "name": vtexts(F.create_map(F.lit("fr-FR"), strip_ws(field("SyndicObjectName")))),
        "description": vtexts(F.create_map(F.lit("fr-FR"), html_breaks(F.col("text")))),
        "addr": vtexts(F.create_map(F.lit("street"), street, F.lit("postcode"), address["CodePostal"],
                                    F.lit("city"), address["Commune"])),
        "image": vlist(F.transform("photos", lambda p: p["Photo"]["Url"])),
        "stars": vtext(F.when(field("ObjectTypeName").isin(RATED), stars)),
        "route": F.col("route"),
        "cuisine": F.when(is_restaurant, vlist(cuisines["cuisine"])),
        "diet:vegetarian": F.when(is_restaurant, vtext(F.get(cuisines["diet:vegetarian"], 0))),
        "internet_access": vtext(F.when(F.array_contains(_values(parts["services"], "ThesLibelle"), "Wifi"), "wlan")),
        "start_date": vtext(F.when(F.col("is_event"), F.col("hours.start_date"))),
        "end_date": vtext(F.when(F.col("is_event"), F.col("hours.end_date"))),
    }
    if "events" in parts:
        types = F.transform(_values(parts["events"], "ThesLibelle"), lambda v: FD.recode(v, EVENT_TYPES)[0])
        tags["event"] = F.when(F.col("is_event"), vlist(F.array_distinct(F.filter(types, lambda t: t.isNotNull()))))
    if export != "cdt66":
        tags["tourism"] = vtext(F.when(field("ObjectTypeName").isin(HOTELS), "hotel"))
        tags["opening_hours"] = vtext(F.col("hours.opening_hours"))
    return to_features(staged, layer=F.lit(export), id=field("SyndicObjectID"), updated_at=field("Updated"),
                       geometry=F.coalesce("trace", _point("GmapLongitude", "GmapLatitude")), tags=bag(tags),
                       natives=bag({"type": vtext(field("ObjectTypeName"))}), source=F.lit(export),
                       refs=F.transform(_placed_steps(), lambda s, n: _step_id(export, n)) if export == "cdt40" else None)


def cdt40_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Features and itinerary steps; an itinerary lists its steps in `refs`."""
    records = export_records(spark, root, "cdt40")
    return _rows(nested_features(records, "cdt40").unionByName(nested_steps(records, "cdt40")), "refs")


def cdt66_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    return _rows(nested_features(export_records(spark, root, "cdt66"), "cdt66"))


def cdt87_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    return _rows(nested_features(export_records(spark, root, "cdt87"), "cdt87"))
