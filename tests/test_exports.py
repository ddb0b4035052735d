"""Jobs over further exports: rows kept, fixed tags, and the registry overlay on a made-up record."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from poiweave.plans import exports


def test_registry_columns_fill_only_missing_tags(spark):
    # Made up for the test.
    flat = {"tags.name.fr-FR": "Chez Ana", "reg_enseigne": "ANA SARL", "tags.addr.city": "Pau", "reg_nom_commune": "PAU",
            "reg_code_postal": "64000", "reg_site_web": "https://ana.example.org", "reg_labels": "bio; local", "autre": "x"}
    rows = spark.createDataFrame([(flat,)], "flat MAP<STRING, STRING>")
    row = exports.overlay_registry(rows, "flat", "reg_", "registry").select(F.to_json("tags"), F.to_json("natives")).first()
    assert json.loads(row[0]) == {
        "name": {"fr-FR": "Chez Ana"}, "addr": {"city": "Pau", "postcode": "64000"},
        "website": ["https://ana.example.org"], "source:website": "registry"}
    assert json.loads(row[1]) == {"labels": ["bio", "local"]}


def test_itineraries_with_a_trace_become_lines(spark, sf01):
    found = exports.cdt66_feature_rows(spark, sf01).collect()
    assert {r.geometry_type for r in found} == {"Point", "LineString"}


def test_events_have_dates(spark, sf01):
    found = exports.cdt87_feature_rows(spark, sf01).collect()
    for r in found:
        is_event = json.loads(r.natives_json).get("type") == exports.EVENTS
        assert is_event or "start_date" not in json.loads(r.tags_json)


def _nested(spark, export, **record):
    """Tags of a made-up record of a nested export."""
    record |= {"SyndicObjectID": "N1", "GmapLongitude": "1.5", "GmapLatitude": "43.5"}
    rows = spark.createDataFrame([(json.dumps(record),)], "record STRING").select(F.parse_json("record").alias("r"))
    return json.loads(exports.nested_features(rows, export).select(F.to_json("tags")).first()[0])


def test_each_nested_export_has_its_own_contact_types(spark):
    def contacts(*types):
        return [{"TypedaccesTelecom": {"ThesLibelle": t}, "CoordonneesTelecom": v} for t, v in types]

    found = _nested(spark, "cdt66", Contacts=contacts(
        ("Téléphone fixe", "05 00 00 00 01"), ("Portable", "06 00 00 00 02"), ("Mail", "ana@example.org"),
        ("Site web", "https://ana.example.org")))
    other = _nested(spark, "cdt87", MoyensDeComs=contacts(
        ("Téléphone filaire", "05 00 00 00 01"), ("Téléphone cellulaire", "06 00 00 00 02"), ("Mél", "ana@example.org"),
        ("Site web (URL)", "https://ana.example.org")))
    assert found == other == {"phone": ["05 00 00 00 01", "06 00 00 00 02"], "email": ["ana@example.org"],
                              "website": ["https://ana.example.org"]}


def test_nested_export_maps_all_its_parts(spark):
    label = lambda text: {"ThesLibelle": text}
    found = _nested(
        spark, "cdt40", ObjectTypeName="Itinéraires touristiques", DESCRIPTIFs=[{"Descriptif": "Along the river"}],
        CAPACITEs=[{"Nombretotaldechambres": None, "Nombredechambres": 4, "Capacitedaccueiltotale": 9}],
        RESEAUXSOCIAUXs=[{"Facebook": "https://www.facebook.com/ana", "X": "ana"}],
        SERVICESs=[{"Services": [label("Parking"), label("Wifi")]}], DISTANCEs=[{"Distanceenkm": 6.5}],
        ITITEMPSDIFs=[{"Modedelocomotion": label("à pied"), "Tempsdeparcours": "02:30:00", "Difficulte": label("Facile")},
                      {"Modedelocomotion": None}])
    assert found == {
        "description": {"fr-FR": "Along the river"}, "capacity:rooms": 4, "capacity:persons": 9, "internet_access": "wlan",
        "facebook": "https://www.facebook.com/ana", "route": {"hiking": {"difficulty": "easy", "duration": 150, "length": 6.5}}}
    found = _nested(spark, "cdt87", ObjectTypeName="Restauration", Capacites=[{"Nombredechambres": 4, "Capacitemaximum": 9}],
                    ClassificationTypeCuisines=[label("Grill"), label("Burger"), label("Végétarien")])
    assert found == {"capacity:rooms": 4, "capacity:persons": 9, "cuisine": ["grill", "burger"], "diet:vegetarian": "yes"}


def test_itineraries_list_their_steps(spark, sf01):
    found = exports.cdt40_feature_rows(spark, sf01).collect()
    steps = {r.id for r in found if r.layer == "cdt40-steps"}
    refs = {ref for r in found for ref in r.refs or []}
    # Steps of an itinerary without a position are published all the same.
    assert refs and refs <= steps


def test_event_categories_and_stars_of_lodging_only(spark, sf01):
    raw = {}
    for r in exports.export_records(spark, sf01, "cdt87").selectExpr("to_json(r) AS j").collect():
        record = json.loads(r.j)
        raw[record["SyndicObjectID"]] = record
    found = {r.id: json.loads(r.tags_json) for r in exports.cdt87_feature_rows(spark, sf01).collect()}
    seen = set()
    for i, tags in found.items():
        kind = raw[i]["ObjectTypeName"]
        labels = {c["ThesLibelle"] for c in raw[i].get("ClassificationCategoriesFMAs") or []} if kind == exports.EVENTS else set()
        assert set(tags.get("event", [])) == {exports.EVENT_TYPES[x] for x in labels}
        assert "stars" not in tags or kind in exports.RATED
        assert (tags.get("tourism") == "hotel") == (kind in exports.HOTELS)
        seen |= labels
    assert len(seen) == 3


def test_sheet_cells_are_typed_by_their_columns(spark, sf01, out_dir):
    rows = lambda export: [json.loads(r.j) for r in exports.export_records(spark, sf01, export).selectExpr("to_json(r) AS j").collect()]
    python_types = {"Text": str, "Date": str, "DateTime": str, "Numeric": (int, float), "Boolean": bool, "ChoiceList": list}
    kinds = {c.get("label") or c["column_id"]: python_types[c["type"]] for c in rows("sheet_columns")}
    found = [(json.loads(r.natives_json), r.type) for r in exports.sheet_feature_rows(spark, sf01, out_dir).collect()]
    records = rows("sheet")
    assert len(found) == len(records)
    assert all(isinstance(v, kinds[k]) for natives, _ in found for k, v in natives.items())
    filled = lambda r: {k for k, v in r.items() if v and v.strip() and k not in ("lon", "lat")}
    assert sorted(sorted(n) for n, _ in found) == sorted(sorted(filled(r)) for r in records)
