from __future__ import annotations

import json

from pyspark.sql import functions as F

from poiweave.functions.schedules import CLOSURES_TYPE, PERIODS_TYPE, hours_from_periods

def period(first: str, last: str, kind: str, days: tuple = (), opens: str | None = None, closes: str | None = None) -> dict:
    """A made-up typed period of 2024, from and to given as MM-DD."""
    return {"dateDebut": f"2024-{first}", "dateFin": f"2024-{last}", "type": f"OUVERTURE_{kind}",
            "horaireOuverture": opens, "horaireFermeture": closes,
            "ouverturesJournalieres": [{"jour": day} for day in days]}


# Made-up typed periods, closures, and the (start, end, opening_hours) each renders to.
cases = [
    ({"periodesOuvertures": [period("02-05", "03-17", "SEMAINE", ("LUNDI", "JEUDI", "DIMANCHE"), "08:15:00", "11:45:00")]},
     ["2024-02-05", "2024-03-17", "Feb 05-Mar 17 Mo,Th,Su 08:15-11:45"]),
    ({"periodesOuvertures": [period("10-01", "11-30", "SAUF", ("DIMANCHE",))]},
     ["2024-10-01", "2024-11-30", "Oct 01-Nov 30 Mo,Tu,We,Th,Fr,Sa"]),
    ({"periodesOuvertures": [period("08-01", "11-15", "TOUS_LES_JOURS")],
      "fermeturesExceptionnelles": [{"dateFermeture": "2024-08-20"}, {"dateSpeciale": "PREMIER_NOVEMBRE"}]},
     ["2024-08-01", "2024-11-15", "Aug 01-Nov 15;Aug 20 off;Nov 1 off"]),
    ({"periodesOuvertures": [period("05-06", "05-26", "SEMAINE", ("MERCREDI",), "10:00:00", "12:00:00")
                             | {"ouverturesExceptionnelles": [{"dateOuverture": "2024-05-20"}]},
                             period("06-21", "06-21", "TOUS_LES_JOURS", (), "19:00:00", "23:30:00")]},
     ["2024-05-06", "2024-06-21", "May 06-May 26 We 10:00-12:00;May 20 10:00-12:00;Jun 21 19:00-23:30"]),
    ({"periodesOuvertures": [period("01-04", "12-19", "MOIS")
                             | {"ouverturesJourDuMois": [{"jourDuMois": "D_2EME", "jour": "JEUDI"}]}]},
     ["2024-01-04", "2024-12-19", "Jan 04-Dec 19 Th[2]"]),
]


def test_typed_periods_render(spark):
    df = spark.createDataFrame([(i, json.dumps(c)) for i, (c, _) in enumerate(cases)], "i INT, j STRING")
    v = F.parse_json("j")
    s = hours_from_periods(F.try_variant_get(v, "$.periodesOuvertures", PERIODS_TYPE),
                           F.try_variant_get(v, "$.fermeturesExceptionnelles", CLOSURES_TYPE))
    got = {r.i: [r.start_date, r.end_date, r.opening_hours]
           for r in df.select("i", s["start_date"].alias("start_date"), s["end_date"].alias("end_date"),
                              s["opening_hours"].alias("opening_hours")).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, i


def test_yearly_period_resets_end_and_unknown_type_is_flagged(spark):
    # Made-up periods: a yearly one in the middle and one of an unknown type.
    c = {"periodesOuvertures": [
        {"dateDebut": "2023-01-01", "dateFin": "2023-03-01", "type": "OUVERTURE_TOUS_LES_JOURS"},
        {"dateDebut": "2023-04-01", "dateFin": "2023-05-01", "type": "OUVERTURE_TOUS_LES_JOURS", "tousLesAns": True},
        {"dateDebut": "2023-06-01", "dateFin": "2023-06-05", "type": "OUVERTURE_BIZARRE"}]}
    df = spark.createDataFrame([(json.dumps(c),)], "j STRING")
    v = F.parse_json("j")
    s = hours_from_periods(F.try_variant_get(v, "$.periodesOuvertures", PERIODS_TYPE), F.lit(None))
    (r,) = df.select(s.alias("s")).collect()
    assert r.s.start_date == "2023-01-01" and r.s.end_date == "2023-06-05" and r.s.known is False


def coded_period(first: str, last: str, days: tuple = (), *slots: dict) -> dict:
    """A made-up coded period of July 2024; the listed day codes share the slots."""
    found = {"type": "09.01.05", "startDate": f"2024-07-{first}T00:00:00+02:00", "endDate": f"2024-07-{last}T23:59:59+02:00"}
    if days:
        found["days"] = [{"type": "09.03.02", "days": [{"day": f"09.02.{d}", "schedules": list(slots)} for d in days]}]
    return found


# Made-up coded periods and the (start, end, opening_hours) each renders to.
coded = [
    ([coded_period("03", "09")], ["2024-07-03", "2024-07-09", "Jul 03-Jul 09"]),
    ([coded_period("03", "09", ("03", "07"), {"startTime": "09:15:00", "endTime": "12:45:00"})],
     ["2024-07-03", "2024-07-09", "Jul 03-Jul 09 Tu,Sa 09:15-12:45"]),
    ([coded_period("14", "14", ("08",), {"startTime": "20:00:00"}),
      coded_period("17", "18", ("08",), {"startTime": "08:00:00", "endTime": "09:00:00"}, {"startTime": "11:00:00"})],
     ["2024-07-14", "2024-07-18", "Jul 14 20:00+;Jul 17-Jul 18 08:00-09:00,11:00+"]),
    # Made-up: a closed day without slots, open days sharing a slot, a period of null type skipped.
    ([{"type": "09.01.06", "startDate": "2024-05-01T00:00:00", "endDate": "2024-06-01T00:00:00",
       "days": [{"type": "09.03.01", "days": [{"day": "09.02.02", "schedules": []}]},
                {"type": "09.03.02", "days": [{"day": "09.02.03", "schedules": [{"startTime": "09:00"}]},
                                              {"day": "09.02.04", "schedules": [{"startTime": "09:00"}]}]}]},
      {"type": None, "startDate": "2020-01-01T00:00:00"}],
     ["2024-05-01", "2024-06-01", "May 01-Jun 01 Tu,We 09:00+ Mo off"]),
]


def test_coded_periods_render(spark):
    from poiweave.functions.schedules import CODED_PERIODS_TYPE, hours_from_codes

    df = spark.createDataFrame([(i, json.dumps(c)) for i, (c, _) in enumerate(coded)], "i INT, j STRING")
    s = hours_from_codes(F.try_variant_get(F.parse_json("j"), "$", CODED_PERIODS_TYPE))
    got = {r.i: [r.s.start_date, r.s.end_date, r.s.opening_hours] for r in df.select("i", s.alias("s")).collect()}
    for i, (_, want) in enumerate(coded):
        assert got[i] == want, (i, got[i])


# A made-up grid of four times for each day of the week: Monday morning and Friday afternoon.
week = ["07:00", "10:00", "", ""] + [""] * 12 + ["15:00", "19:00", "", ""] + [""] * 8

# Made-up packed schedules (shared slots or a 7-day grid) and what each renders to.
packed = [
    ("05/03/2024|28/03/2024|||||", ["2024-03-05", "2024-03-28", "Mar 05-Mar 28"]),
    ("05/03/2024|28/03/2024|08:30|11:00|13:15|17:45|Mardi#09/04/2024|09/04/2024|21:00||||",
     ["2024-03-05", "2024-04-09", "Mar 05-Mar 28 Mo,We,Th,Fr,Sa,Su 08:30-11:00,13:15-17:45;Apr 09 21:00+"]),
    ("|".join(["02/04/2024", "21/04/2024", *week, "Dimanche"]),
     ["2024-04-02", "2024-04-21", "Apr 02-Apr 21 Mo 07:00-10:00,Fr 15:00-19:00"]),
    # Made-up: a period without dates keeps a leading space; junk days are ignored.
    ("||09:00|12:00|||Lundi-Funday", [None, None, " Tu,We,Th,Fr,Sa,Su 09:00-12:00"]),
]


def test_packed_schedules_render(spark):
    from poiweave.functions.schedules import hours_from_packed

    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(packed)], "i INT, t STRING")
    s = hours_from_packed(F.col("t"))
    got = {r.i: [r.s.start_date, r.s.end_date, r.s.opening_hours] for r in df.select("i", s.alias("s")).collect()}
    for i, (_, want) in enumerate(packed):
        assert got[i] == want, (i, got[i])


def test_wide_period_records(spark):
    from poiweave.functions.schedules import hours_from_columns

    # Made-up wide records: shared slots with a null key present, per-day times, a joined slot, no hours.
    day = {f"{d}{h}": None for d in ["lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche"]
           for h in ("heuredebut1", "heurefin1", "heuredebut2", "heurefin2")}
    grid = dict(day, Datededebut="2024-05-01T00:00:00", Datedefin="2024-05-31T00:00:00",
                lundiheuredebut1="09:00:00", lundiheurefin1="12:00:00",
                mardiheuredebut1="09:00:00", mardiheurefin1="12:00:00",
                mercrediheuredebut1="10:00:00", mercrediheurefin2="18:00:00")
    every = dict(day, Datedebut="2024-06-01T00:00:00", Datefin="2024-06-01T00:00:00",
                 **{f"{d}heuredebut1": "08:00:00" for d in ["lundi", "mardi", "mercredi", "jeudi", "vendredi",
                                                            "samedi", "dimanche"]})
    cases = [
        ([{"Datededebut": "2024-02-10T00:00:00", "Datedefin": "2024-02-11T00:00:00", "Heuredouverture1": "18:30:00",
           "Heuredefermeture1": None}],
         ["2024-02-10", "2024-02-11", "Feb 10-Feb 11 18:30+"]),
        ([grid, every], ["2024-05-01", "2024-06-01", "May 01-May 31 Mo,Tu 09:00-12:00; We 10:00-18:00;Jun 01 08:00+"]),
        ([{"Datededebut": "2024-01-01T00:00:00", "Datedefin": "2024-01-02T00:00:00", "Heuredouverture1": None}],
         ["2024-01-01", "2024-01-02", "Jan 01-Jan 02"]),
    ]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i INT, p ARRAY<MAP<STRING,STRING>>")
    got = {r.i: [r.s.start_date, r.s.end_date, r.s.opening_hours]
           for r in df.select("i", hours_from_columns(F.col("p")).alias("s")).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, (i, got[i])
