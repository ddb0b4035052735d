"""Spreadsheet records with column descriptions to features, rules and labels.

Records arrive as ``(id, fields)`` with ``fields`` a ``MAP<STRING,STRING>``
of cell texts; column descriptions ``(col_id, type, label)`` say how to
read them: ``Numeric`` and ``Int`` cells are numbers, ``Bool`` and ``Boolean`` cells
booleans, ``ChoiceList`` cells lists (a JSON array, or text split on
``,``), anything else text.  The descriptions are a handful of rows per
sheet; they become a literal map in the plan, so every record is typed in
place without a join or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiweave.functions import geometry as G
from poiweave.functions.text import strip_ws
from poiweave.model import to_features

EPOCH = "1970-01-01"
# Column types of the sheet and the rule type they give.
RULE_TYPES = {"Numeric": "number", "Int": "number", "Bool": "boolean", "Boolean": "boolean", "ChoiceList": "array"}


def _cell(kind: Column, v: Column) -> Column:
    as_list = F.coalesce(F.try_variant_get(F.try_parse_json(v), "$", "array<string>"),
                         F.transform(F.split(v, ","), strip_ws))
    return (F.when(v.isNull(), F.lit(None).cast("variant"))
            .when(kind.isin("Numeric", "Int"), v.try_cast("double").cast("variant"))
            .when(kind.isin("Bool", "Boolean"), F.lower(strip_ws(v)).isin("true", "1", "yes").cast("variant"))
            .when(kind == "ChoiceList", F.to_variant_object(as_list))
            .otherwise(v.cast("variant")))


def sheet_features(records: DataFrame, columns: DataFrame, layer: str, lon: str = "lon", lat: str = "lat",
                   where: Column | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(features, rules, labels) of a sheet.

    Features are Points from the ``lon``/``lat`` cells, dated ``1970-01-01``,
    with every other typed cell in natives; ``where`` filters records
    (over ``id`` and ``fields``) before mapping.
    """
    desc = {r.col_id: r.type for r in columns.select("col_id", "type").collect()}
    kinds = F.create_map(*[x for k, t in desc.items() for x in (F.lit(k), F.lit(t))]) if desc else \
        F.create_map().cast("map<string,string>")
    rows = records if where is None else records.where(where)
    typed = F.map_filter(
        F.transform_values(F.map_filter("fields", lambda k, v: ~k.isin(lon, lat)), lambda k, v: _cell(kinds[k], v)),
        lambda k, v: v.isNotNull())
    f = rows.select("id", "fields", typed.alias("natives"))
    feats = to_features(f, layer=F.lit(layer), id=F.col("id"), updated_at=F.lit(EPOCH),
                        geometry=G.point_or_null(F.col("fields")[lon].try_cast("double"),
                                                 F.col("fields")[lat].try_cast("double")),
                        natives=F.col("natives"))
    rule_type = F.create_map(*[x for k, t in RULE_TYPES.items() for x in (F.lit(k), F.lit(t))])
    rules = columns.where(~F.col("col_id").isin(lon, lat)).select(
        F.lit(layer).alias("layer"), F.lit("natives").alias("bag"), F.col("col_id").alias("path"),
        F.coalesce(rule_type[F.col("type")], F.lit("string")).alias("type"))
    labels = columns.select(F.lit(layer).alias("layer"), F.col("col_id").alias("key"),
                            F.lit("fr-FR").alias("locale"), F.col("label").alias("text"))
    return feats, rules, labels
