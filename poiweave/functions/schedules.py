"""Opening schedules rendered as OSM ``opening_hours`` text.

Dates render as ``Mon DD``, a range as ``Mon DD-Mon DD`` (one date when
both ends are equal), slots as ``HH:MM-HH:MM`` or ``HH:MM+`` when only the
opening is known; periods are joined by ``;`` in input order.  Every
schedule function works on one row's own arrays (no shuffle) and returns a
struct ``(start_date, end_date, opening_hours)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from poiweave.functions.maps import let
from poiweave.functions.text import dmy_to_iso, is_blank, month_day, strip_ws

WEEK = ["Mo", "Tu", "We", "Th", "Fr", "Sa", "Su"]

# French weekday names (lower case) and their day codes.
FRENCH_DAYS = {
    "lundi": "Mo", "mardi": "Tu", "mercredi": "We", "jeudi": "Th", "vendredi": "Fr", "samedi": "Sa",
    "dimanche": "Su",
}

SCHEDULE = "STRUCT<start_date: STRING, end_date: STRING, opening_hours: STRING>"


def _schedule(start: Column, end: Column, hours: Column) -> Column:
    return F.struct(start.alias("start_date"), end.alias("end_date"), hours.alias("opening_hours"))


def date_range(on: Column, off: Column) -> Column:
    """``Mon DD``, ``Mon DD-Mon DD`` (ends differ as full dates), or the one known end."""
    a = F.when(on.isNotNull(), month_day(on))
    b = F.when(off.isNotNull() & (on.isNull() | (on != off)), month_day(off))
    return F.concat_ws("-", a, b)


def slot(open_: Column, close: Column) -> Column:
    return F.when(open_.isNotNull(), F.concat(open_, F.when(close.isNull(), F.lit("+")).otherwise(F.concat(F.lit("-"), close))))


def days_hours(days: Column, o1: Column, c1: Column, o2: Column, c2: Column) -> Column:
    """``<days> <slot>,<slot>``; null when no slot has an opening time."""
    hours = F.nullif(F.concat_ws(",", slot(o1, c1), slot(o2, c2)), F.lit(""))
    return F.when(hours.isNotNull(), F.concat_ws(" ", days, hours))


def hours_from_date_lists(starts: Column, ends: Column, sep: str = "<br />") -> Column:
    """Event date lists (``dd/MM/yyyy`` joined by ``sep``) to a schedule.

    Each start is paired with the end at the same position; the overall
    first and last dates bound the schedule.  No starts give an empty text.
    """
    def dates(c):
        parts = F.coalesce(F.split(c, sep.replace("/", "\\/")), F.array().cast("array<string>"))
        return F.filter(F.transform(parts, lambda d: dmy_to_iso(strip_ws(d))), lambda d: d.isNotNull())

    def with_lists(s: Column, e: Column) -> Column:
        both = F.concat(s, e)
        pairs = F.transform(
            s, lambda d, i: F.array_join(F.array_distinct(F.array(month_day(d), month_day(F.get(e, i)))), "-")
        )
        return _schedule(
            F.when(F.size(both) > 0, F.array_min(both)),
            F.when(F.size(both) > 0, F.array_max(both)),
            F.array_join(pairs, ";"),
        )

    return let(F.struct(dates(starts).alias("s"), dates(ends).alias("e")), lambda x: with_lists(x["s"], x["e"]))


def _ruby_split(text: Column, sep_regex: str) -> Column:
    """Split that drops trailing empty fields, as most exporters' readers do."""
    trimmed = F.regexp_replace(text, f"(?:{sep_regex})+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, sep_regex))


def _presence(x: Column) -> Column:
    return F.when(~is_blank(x), x)


def _open_days(closed: Column) -> Column:
    """Week days minus the closed ones (French names joined by ``-``)."""
    names = F.create_map(*[x for k, v in FRENCH_DAYS.items() for x in (F.lit(k), F.lit(v))])
    codes = F.transform(
        F.split(closed, "-| (?=[A-Z])"),
        lambda d: names[F.regexp_extract(F.lower(strip_ws(d)), "^(lundi|mardi|mercredi|jeudi|vendredi|samedi|dimanche)", 1)],
    )
    week = F.array(*[F.lit(d) for d in WEEK])
    return F.when(closed.isNotNull(), F.array_join(F.array_except(week, F.filter(codes, lambda c: c.isNotNull())), ","))


def _shared_layout(rest: Column) -> Column:
    def g(i):
        return F.get(rest, i)

    return days_hours(_open_days(g(4)), g(0), g(1), g(2), g(3))


def _grid_layout(rest: Column) -> Column:
    # The last field (closed days) is dropped; trailing empty fields were
    # already removed, so a grid without closed days loses its last time.
    week = F.array(*[F.lit(d) for d in WEEK])

    def with_slices(slices: Column) -> Column:
        keys = F.transform(slices, lambda s: F.concat(F.size(s).cast("string"), F.lit(":"), F.array_join(s, "|", "~")))

        def with_keys(keys: Column) -> Column:
            idx = F.sequence(F.lit(0), F.size(keys) - 1)
            firsts = F.filter(idx, lambda i: F.array_position(keys, F.get(keys, i)) == i + 1)
            groups = F.transform(
                firsts,
                lambda i: let(F.get(slices, i), lambda sl: days_hours(
                    F.array_join(F.transform(F.filter(idx, lambda j: F.get(keys, j) == F.get(keys, i)),
                                             lambda j: F.get(week, j)), ","),
                    F.get(sl, 0), F.get(sl, 1), F.get(sl, 2), F.get(sl, 3),
                )),
            )
            return F.when(F.size(keys) > 0, F.nullif(F.array_join(groups, ","), F.lit("")))

        return let(keys, with_keys)

    def with_times(times: Column) -> Column:
        n_slices = F.ceil(F.size(times) / 4).cast("int")
        slices = F.when(n_slices > 0, F.transform(F.sequence(F.lit(0), n_slices - 1),
                                                  lambda i: F.slice(times, i * 4 + 1, 4))).otherwise(F.array())
        return let(slices, with_slices)

    return let(F.slice(rest, 1, F.greatest(F.size(rest) - 1, F.lit(0))), with_times)


def hours_from_packed(text: Column, layout: str = "auto") -> Column:
    """Packed periods (``#``) of ``|`` fields to a schedule.

    Layouts: ``shared`` is ``from|to|open1|close1|open2|close2|closed days``;
    ``grid`` is ``from|to`` then 4 times for each day Monday to Sunday, then
    closed days, identical days grouped in order of first occurrence.
    ``auto`` picks the grid when a period has more than 7 fields.  Days
    without hours are not printed, day groups are joined by ``,``, and an
    undated period keeps a leading space.
    """
    periods = F.split(text, "#")

    def render(p):
        raw_n = F.size(F.split(p, "\\|"))
        grid = {"shared": F.lit(False), "grid": F.lit(True)}.get(layout, raw_n > 7)

        def with_parts(parts: Column) -> Column:
            on = F.get(parts, 0)
            off = F.get(parts, 1)
            on_iso = F.when(on.isNotNull(), F.array_join(F.reverse(F.split(on, "/")), "-"))
            off_iso = F.when(off.isNotNull(), F.array_join(F.reverse(F.split(off, "/")), "-"))
            rest = F.when(F.size(parts) > 2, F.slice(parts, 3, 1 << 16)).otherwise(F.array().cast("array<string>"))

            def with_rest(x: Column) -> Column:
                dh = F.when(grid, _grid_layout(x["rest"])).otherwise(_shared_layout(x["rest"]))
                txt = F.concat_ws(" ", date_range(x["on"], x["off"]), dh)
                return F.struct(x["on"].alias("on"), x["off"].alias("off"), txt.alias("txt"))

            return let(F.struct(on_iso.alias("on"), off_iso.alias("off"), rest.alias("rest")), with_rest)

        return let(F.transform(_ruby_split(p, "\\|"), _presence), with_parts)

    def summary(rendered: Column) -> Column:
        texts = F.filter(F.transform(rendered, lambda r: r["txt"]), lambda t: t != "")
        ons = F.filter(F.transform(rendered, lambda r: r["on"]), lambda d: d.isNotNull())
        offs = F.filter(F.transform(rendered, lambda r: r["off"]), lambda d: d.isNotNull())
        return _schedule(F.array_min(ons), F.array_max(offs), F.nullif(F.array_join(texts, ";"), F.lit("")))

    return F.when(text.isNotNull(), let(F.transform(periods, render), summary))


# Typed opening periods of tourism objects.
PERIODS_TYPE = (
    "ARRAY<STRUCT<dateDebut: STRING, dateFin: STRING, type: STRING, tousLesAns: BOOLEAN, "
    "horaireOuverture: STRING, horaireFermeture: STRING, ouverturesJournalieres: ARRAY<STRUCT<jour: STRING>>, "
    "ouverturesJourDuMois: ARRAY<STRUCT<jour: STRING, jourDuMois: STRING>>, "
    "ouverturesExceptionnelles: ARRAY<STRUCT<dateOuverture: STRING, dateSpeciale: STRING>>>>"
)
CLOSURES_TYPE = "ARRAY<STRUCT<dateFermeture: STRING, dateSpeciale: STRING>>"

# Upper-case French weekday names of typed periods and their day codes.
PERIOD_DAYS = {
    "LUNDI": "Mo", "MARDI": "Tu", "MERCREDI": "We", "JEUDI": "Th", "VENDREDI": "Fr", "SAMEDI": "Sa",
    "DIMANCHE": "Su",
}
# Week of the month of a day: first to fourth, and last.
MONTH_WEEKS = {"D_1ER": "1", "D_2EME": "2", "D_3EME": "3", "D_4EME": "4", "D_DERNIER": "-1"}
# Named holidays and the opening-hours day they stand for (unpadded, or relative to Easter).
HOLIDAYS = {
    "PREMIER_JANVIER": "Jan 1", "BERCHTOLDSTAG": "Jan 2", "SAINT_JOSEPH": "Mar 19",
    "VENDREDI_SAINT": "easter -2 day", "LUNDI_PAQUES": "easter +1 day", "PREMIER_MAI": "May 1",
    "HUIT_MAI": "May 8", "QUATORZE_JUILLET": "Jul 14", "FETE_NATIONALE_SUISSE": "Aug 1", "QUINZE_AOUT": "Aug 15",
    "LUNDI_DU_JEUNE_FEDERAL": "", "PREMIER_NOVEMBRE": "Nov 1", "ONZE_NOVEMBRE": "Nov 11",
    "IMMACULEE_CONCEPTION": "Dec 8", "VINGT_CINQ_DECEMBRE": "Dec 25",
}
PERIOD_KINDS = ["OUVERTURE_TOUS_LES_JOURS", "OUVERTURE_SAUF", "OUVERTURE_SEMAINE", "OUVERTURE_MOIS"]


def _lit_map(d: dict[str, str]) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def _special_day(date: Column, special: Column) -> Column:
    """A dated exception as ``Mon DD``, else the named holiday (null when unknown)."""
    return F.when(date.isNotNull(), month_day(date)).otherwise(_lit_map(HOLIDAYS)[special])


def hours_from_periods(periods: Column, closures: Column) -> Column:
    """Typed periods and exceptional closures to a schedule struct, plus ``known`` (all period types known).

    Each period renders ``<dates> <days> <hours>``: days from its type
    (every day, listed days, all days but the listed ones, n-th weekdays as
    ``Sa[2]``), hours ``HH:MM-HH:MM``, ``HH:MM+`` when only one end is known.
    Its exceptional openings follow it with the same hours; closures come
    last as ``<day> off``.  The start is the earliest start; the end is the
    latest end of the periods after the last yearly one.
    """
    days = _lit_map(PERIOD_DAYS)
    weeks = _lit_map(MONTH_WEEKS)
    week = F.array(*[F.lit(d) for d in WEEK])

    def render(p):
        on, off = p["dateDebut"], p["dateFin"]
        d_on = F.when(on.isNotNull(), month_day(on))
        d_off = F.when(off.isNotNull() & (d_on.isNull() | (month_day(off) != d_on)), month_day(off))
        dates = F.concat_ws("-", d_on, d_off)
        listed = F.transform(F.coalesce(p["ouverturesJournalieres"], F.array()), lambda o: days[o["jour"]])
        monthly = F.transform(F.coalesce(p["ouverturesJourDuMois"], F.array()), lambda o: F.concat(
            days[o["jour"]], F.when(o["jourDuMois"].isNotNull(), F.concat(F.lit("["), weeks[o["jourDuMois"]],
                                                                            F.lit("]"))).otherwise(F.lit(""))))
        kind = p["type"]
        day_text = (F.when(kind == "OUVERTURE_SAUF", F.array_join(F.array_except(week, listed), ","))
                    .when(kind == "OUVERTURE_SEMAINE", F.array_join(listed, ","))
                    .when(kind == "OUVERTURE_MOIS", F.array_join(monthly, ",")))
        o, c = F.substring(p["horaireOuverture"], 1, 5), F.substring(p["horaireFermeture"], 1, 5)
        hours = (F.when(p["horaireOuverture"].isNotNull(),
                        F.concat(o, F.when(p["horaireFermeture"].isNotNull(), F.concat(F.lit("-"), c))
                                 .otherwise(F.lit("+"))))
                 .when(p["horaireFermeture"].isNotNull(), F.concat(c, F.lit("+"))))
        head = F.concat_ws(" ", dates, day_text, hours)
        extra = F.transform(
            F.filter(F.transform(F.coalesce(p["ouverturesExceptionnelles"], F.array()),
                                 lambda e: _special_day(e["dateOuverture"], e["dateSpeciale"])),
                     lambda d: d.isNotNull()),
            lambda d: F.concat_ws(" ", d, hours))
        return F.concat(F.array(head), extra)

    def with_periods(ps: Column) -> Column:
        texts = F.flatten(F.transform(ps, render))
        offs = F.transform(F.filter(F.transform(F.coalesce(closures, F.array().cast(CLOSURES_TYPE)),
                                                lambda e: _special_day(e["dateFermeture"], e["dateSpeciale"])),
                                    lambda d: d.isNotNull()), lambda d: F.concat(d, F.lit(" off")))
        end = F.aggregate(ps, F.lit(None).cast("string"), lambda acc, p: F.when(
            F.coalesce(p["tousLesAns"], F.lit(False)), F.lit(None).cast("string")).otherwise(
            F.greatest(acc, p["dateFin"])))
        known = F.forall(ps, lambda p: p["type"].isin(*PERIOD_KINDS))
        return F.struct(F.array_min(F.transform(ps, lambda p: p["dateDebut"])).alias("start_date"),
                        end.alias("end_date"), F.array_join(F.concat(texts, offs), ";").alias("opening_hours"),
                        known.alias("known"))

    return let(F.coalesce(periods, F.array().cast(PERIODS_TYPE)), with_periods)


# Coded periods of tourism records.
CODED_PERIODS_TYPE = (
    "ARRAY<STRUCT<type: STRING, startDate: STRING, endDate: STRING, days: ARRAY<STRUCT<type: STRING, "
    "days: ARRAY<STRUCT<day: STRING, schedules: ARRAY<STRUCT<startTime: STRING, endTime: STRING>>>>>>>>"
)
# Period types that count: reception, event, opening, booking.  A null type is skipped; others are unknown.
COUNTED_PERIOD_CODES = ["09.01.01", "09.01.05", "09.01.06", "09.01.07"]
# Day codes: Sunday to Saturday, then every day (no day prefix).
DAY_CODES = {
    "09.02.01": "Su", "09.02.02": "Mo", "09.02.03": "Tu", "09.02.04": "We", "09.02.05": "Th", "09.02.06": "Fr",
    "09.02.07": "Sa",
}
OPEN_DAY_TYPES = ["09.03.02", "09.03.04"]
CLOSED_DAY_TYPES = ["09.03.01", "09.03.03"]


def hours_from_codes(periods: Column) -> Column:
    """Coded periods to a schedule struct plus ``known`` (no period of an unknown type).

    A period renders its dates then its day groups: days of open day types
    first, then days of closed types marked ``off``; days sharing the same
    slots form one group (days joined by ``,``) in order of first occurrence.
    """
    day_names = _lit_map(DAY_CODES)

    def entries(p, types, off: bool):
        blocks = F.filter(F.coalesce(p["days"], F.array()), lambda b: b["type"].isin(*types))
        days = F.flatten(F.transform(blocks, lambda b: F.coalesce(b["days"], F.array())))

        def entry(d):
            slots = F.transform(F.filter(d["schedules"], lambda s: s["startTime"].isNotNull()), lambda s: F.concat(
                F.substring(s["startTime"], 1, 5),
                F.when(s["endTime"].isNull(), F.lit("+")).otherwise(F.concat(F.lit("-"), F.substring(s["endTime"], 1, 5)))))
            hours = F.when(F.size(slots) > 0, F.array_join(slots, ","))
            text = F.concat_ws(" ", hours, F.lit("off") if off else F.lit(None))
            return F.struct(day_names[d["day"]].alias("d"), F.nullif(text, F.lit("")).alias("h"),
                            F.concat(F.coalesce(hours, F.lit("\u0000")), F.lit("|" if off else "")).alias("k"))

        return F.transform(days, entry)

    def groups(es: Column) -> Column:
        keys = F.transform(es, lambda e: e["k"])
        idx = F.sequence(F.lit(0), F.size(es) - 1)
        firsts = F.filter(idx, lambda i: F.array_position(keys, F.get(keys, i)) == i + 1)
        return F.when(F.size(es) > 0, F.transform(firsts, lambda i: F.concat_ws(
            " ", F.nullif(F.array_join(F.transform(F.filter(es, lambda e: e["k"] == F.get(keys, i)), lambda e: e["d"]),
                                       ","), F.lit("")),
            F.get(es, i)["h"]))).otherwise(F.array().cast("array<string>"))

    def render(p):
        on, off = F.substring(p["startDate"], 1, 10), F.substring(p["endDate"], 1, 10)
        d_on = F.when(p["startDate"].isNotNull(), month_day(on))
        d_off = F.when(p["endDate"].isNotNull() & (d_on.isNull() | (month_day(off) != d_on)), month_day(off))
        dates = F.concat_ws("-", d_on, d_off)
        day_groups = let(F.concat(entries(p, OPEN_DAY_TYPES, False), entries(p, CLOSED_DAY_TYPES, True)), groups)
        return F.concat_ws(" ", F.concat(F.array(dates), day_groups))

    def with_periods(ps: Column) -> Column:
        counted = F.filter(ps, lambda p: p["type"].isin(*COUNTED_PERIOD_CODES))
        texts = F.array_join(F.transform(counted, render), ";")
        return F.struct(
            F.array_min(F.transform(counted, lambda p: F.substring(p["startDate"], 1, 10))).alias("start_date"),
            F.array_max(F.transform(counted, lambda p: F.substring(p["endDate"], 1, 10))).alias("end_date"),
            F.nullif(texts, F.lit("")).alias("opening_hours"),
            F.forall(ps, lambda p: p["type"].isNull() | p["type"].isin(*COUNTED_PERIOD_CODES)).alias("known"))

    return let(F.coalesce(periods, F.array().cast(CODED_PERIODS_TYPE)), with_periods)


# Lower-case French weekday names of wide period records, Monday first.
WIDE_DAYS = ["lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche"]


def _hhmm(t: Column) -> Column:
    """``HH:MM:SS`` to ``HH:MM`` (the last three characters dropped)."""
    return F.when(t.isNotNull(), t.substr(F.lit(1), F.greatest(F.length(t) - 3, F.lit(0))))


def _slots(pairs: list[tuple[Column, Column]]) -> Column:
    return F.filter(F.array(*[F.when(o.isNotNull(), F.concat(o, F.when(c.isNull(), F.lit("+"))
                                                                  .otherwise(F.concat(F.lit("-"), c))))
                              for o, c in pairs]), lambda s: s.isNotNull())


def hours_from_columns(periods: Column) -> Column:
    """Wide period records (``ARRAY<MAP<STRING,STRING>>``) to a schedule struct.

    A record holding the key ``Heuredouverture1`` (even with a null value)
    uses shared slots: opening and closing 1 and 2, joined by ``; ``.
    Otherwise each weekday has its own ``<day>heuredebut1`` ...
    ``<day>heurefin2`` times; days with equal times form a group (in order
    of first occurrence, prefixed by their days unless all seven share
    them), a day with only a first opening and a second closing has one
    slot, and groups are joined by ``; ``.  Dates come from
    ``Datedebut``/``Datededebut`` and ``Datefin``/``Datedefin``.
    """
    week = F.array(*[F.lit(d) for d in WEEK])

    def shared(p):
        t = [_hhmm(p[k]) for k in ("Heuredouverture1", "Heuredefermeture1", "Heuredouverture2", "Heuredefermeture2")]
        return F.array_join(_slots([(t[0], t[1]), (t[2], t[3])]), "; ")

    def per_day(p):
        times = F.array(*[F.array(*[_hhmm(p[f"{d}{h}"]) for h in ("heuredebut1", "heurefin1", "heuredebut2",
                                                                 "heurefin2")]) for d in WIDE_DAYS])

        def with_times(ts):
            keys = F.transform(ts, lambda t: F.array_join(t, "|", "~"))
            idx = F.sequence(F.lit(0), F.lit(6))
            firsts = F.filter(idx, lambda i: F.array_position(keys, F.get(keys, i)) == i + 1)

            def group(i):
                t = F.get(ts, i)
                joined = F.get(t, 1).isNull() & F.get(t, 2).isNull() & F.get(t, 3).isNotNull()
                c1 = F.when(joined, F.get(t, 3)).otherwise(F.get(t, 1))
                c2 = F.when(joined, F.lit(None)).otherwise(F.get(t, 3))
                slots = _slots([(F.get(t, 0), c1), (F.get(t, 2), c2)])
                days = F.transform(F.filter(idx, lambda j: F.get(keys, j) == F.get(keys, i)), lambda j: F.get(week, j))
                prefix = F.when(F.size(days) == 7, F.lit("")).otherwise(F.concat(F.array_join(days, ","), F.lit(" ")))
                return F.when(F.size(slots) > 0, F.concat(prefix, F.array_join(slots, ",")))

            return F.array_join(F.filter(F.transform(firsts, group), lambda g: g.isNotNull()), "; ")

        return let(times, with_times)

    def render(p):
        hours = F.when(F.map_contains_key(p, "Heuredouverture1"), shared(p)).otherwise(per_day(p))
        on = F.substring(F.coalesce(p["Datedebut"], p["Datededebut"]), 1, 10)
        off = F.substring(F.coalesce(p["Datefin"], p["Datedefin"]), 1, 10)
        text = F.concat_ws(" ", F.nullif(date_range(on, off), F.lit("")), F.nullif(hours, F.lit("")))
        return F.struct(on.alias("on"), off.alias("off"), text.alias("txt"))

    def summary(rendered: Column) -> Column:
        texts = F.filter(F.transform(rendered, lambda r: r["txt"]), lambda t: t != "")
        return _schedule(F.array_min(F.transform(rendered, lambda r: r["on"])),
                         F.array_max(F.transform(rendered, lambda r: r["off"])),
                         F.nullif(F.array_join(texts, ";"), F.lit("")))

    return F.when(F.size(periods) > 0, let(F.transform(periods, render), summary))
