"""Fabric composition: parse material JSON and encode it as a short code.

A material text is a JSON object of layers, ``겉감`` (outer) and ``안감``
(lining), each mapping fibre names to shares.  The code is the number of
layers followed by the 2-digit codes of the three largest distinct fibres.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitweave.functions.numbers import DECIMAL_PATTERN

OUTER = "겉감"   # outer layer
LINING = "안감"  # lining layer
LAYERS = [OUTER, LINING]

# Fibre name -> 2-digit code (names as written in the source data; the
# slashes are part of the names).
FIBRE_CODES = {
    "면/코튼": "00",     # cotton
    "폴리우레탄": "01",  # polyurethane
    "폴리에스터": "02",  # polyester
    "나일론": "03",      # nylon
    "레이온": "04",      # rayon
    "모/울": "05",       # wool
    "캐시미어": "06",    # cashmere
    "아크릴": "07",      # acrylic
    "스판덱스": "08",    # spandex
    "실크": "09",        # silk
    "마/린넨": "10",     # linen
    "앙고라": "11",      # angora
}
UNKNOWN_CODE = "99"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fibre_code(name: Column) -> Column:
    codes = F.create_map(*[F.lit(x) for kv in FIBRE_CODES.items() for x in kv])
    return F.coalesce(F.try_element_at(codes, name), F.lit(UNKNOWN_CODE))


def json_value(text: Column | str) -> Column:
    """The text as one strict JSON value, else null.

    The parser stops after a complete value and takes single quotes by default.
    Inside an array with a mark behind it, anything but one value shows up as a
    wrong element count.
    """
    framed = F.from_json(F.concat(F.lit("["), _c(text), F.lit(',"end"]')), "array<variant>",
                         {"allowSingleQuotes": "false"})
    return F.when(F.size(framed) == 2, F.get(framed, F.lit(0)))


def share_value(value: Column) -> Column:
    """A share given as a JSON number or a quoted decimal number, else null."""
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    return F.when((kind == "STRING") & text.rlike(DECIMAL_PATTERN) | ~kind.isin("STRING", "BOOLEAN"),
                  F.try_variant_get(value, "$", "double"))


def material_layers(material: Column | str) -> Column:
    """The material as ``map<string, variant>``; null unless a JSON object."""
    return F.try_variant_get(json_value(material), "$", "map<string,variant>")


def layer_value(layers: Column, layer: str) -> Column:
    return F.try_element_at(layers, F.lit(layer))


def layer_object(value: Column) -> Column:
    """A layer's fibre map, or null when the layer is not a JSON object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def layer_entries(layers: Column, position: int, layer: str) -> Column:
    """Entries of one layer as structs sortable by (share desc, layer, code, name)."""
    obj = layer_object(layer_value(layers, layer))
    return F.coalesce(
        F.transform(F.map_entries(obj), lambda e: F.struct(
            # sort key: largest share first, unparsable shares last
            F.coalesce(-share_value(e["value"]),
                       F.lit(float("inf"))).alias("neg_share"),
            F.lit(position).alias("layer"),
            fibre_code(e["key"]).alias("code"),
            e["key"].alias("name"))),
        F.array().cast("array<struct<neg_share:double,layer:int,code:string,name:string>>"))


def material_code(material: Column | str) -> Column:
    """7-character material code, or null when the text is not a JSON object.

    First digit: layers that are JSON objects (an empty object counts; an
    absent, null or empty-string layer does not).  Then the codes of the
    three largest distinct fibres over both layers, sorted by share
    descending, outer before lining, then code and name; ``99`` fills unknown
    fibres and missing slots.
    """
    return material_code_from_layers(material_layers(material))


def layer_count(layers: Column) -> Column:
    """Layers that are JSON objects (an empty object counts)."""
    return sum((F.when(layer_object(layer_value(layers, l)).isNotNull(), 1).otherwise(0)
                for l in LAYERS), F.lit(0))


def sorted_entries(layers: Column) -> Column:
    """Entries of both layers sorted by share desc, layer, code, name."""
    return F.array_sort(F.concat(*[layer_entries(layers, i, l)
                                   for i, l in enumerate(LAYERS)]))


def code_from_sorted(count: Column, entries: Column) -> Column:
    """Layer count plus the codes of the first three distinct fibres.

    ``entries`` should be a column reference: expressions inside array
    lambdas are evaluated once per element, so a computed array would be
    rebuilt for every element.
    """
    names = entries.getField("name")
    distinct = F.filter(entries, lambda x, i: ~F.array_contains(
        F.slice(names, 1, i), x["name"]))
    codes = F.concat(F.transform(F.slice(distinct, 1, 3), lambda x: x["code"]),
                     F.array_repeat(F.lit(UNKNOWN_CODE), 3))
    return F.concat(count.cast("string"), codes[0], codes[1], codes[2])


def material_code_from_layers(layers: Column) -> Column:
    """``material_code`` over an already parsed ``material_layers`` column."""
    return F.when(layers.isNotNull(),
                  code_from_sorted(layer_count(layers), sorted_entries(layers)))


ISSUE_NULL = "null"
ISSUE_INVALID = "invalid_json"
ISSUE_NO_OUTER = "no_outer"
ISSUE_EMPTY_LAYER = "empty_layer"
ISSUE_QUOTED = "quoted_share"
ISSUE_UNKNOWN = "unknown_fibre"


def material_issues(material: Column | str, layers: Column | None = None) -> Column:
    """Array of problems that stop a material text from encoding cleanly.

    Pass ``layers`` (a column holding ``material_layers``) to parse once.
    """
    m = _c(material)
    layers = material_layers(m) if layers is None else layers

    def is_empty_string(v: Column) -> Column:
        return F.coalesce((F.schema_of_variant(v) == "STRING")
                          & (F.try_variant_get(v, "$", "string") == ""), F.lit(False))

    entries = F.concat(*[F.coalesce(F.map_entries(layer_object(layer_value(layers, l))),
                                    F.array().cast("array<struct<key:string,value:variant>>"))
                         for l in LAYERS])
    known = F.array(*[F.lit(n) for n in FIBRE_CODES])
    others = F.array(
        F.when(layer_object(layer_value(layers, OUTER)).isNull(), F.lit(ISSUE_NO_OUTER)),
        F.when(F.exists(F.array(*[layer_value(layers, l) for l in LAYERS]),
                        is_empty_string), F.lit(ISSUE_EMPTY_LAYER)),
        F.when(F.exists(entries, lambda e: F.schema_of_variant(e["value"]) == "STRING"),
               F.lit(ISSUE_QUOTED)),
        F.when(F.exists(entries, lambda e: ~F.array_contains(known, e["key"])),
               F.lit(ISSUE_UNKNOWN)))
    return (F.when(m.isNull(), F.array(F.lit(ISSUE_NULL)))
            .when(layers.isNull(), F.array(F.lit(ISSUE_INVALID)))
            .otherwise(F.filter(others, lambda x: x.isNotNull())))


def with_material_code(df: DataFrame, material: str = "material",
                       out: str = "material_code") -> DataFrame:
    """Add the material code, parsing each JSON text once per row."""
    parsed = (df.withColumn("_layers", material_layers(material))
              .withColumn("_entries", sorted_entries(F.col("_layers"))))
    code = F.when(F.col("_layers").isNotNull(),
                  code_from_sorted(layer_count(F.col("_layers")), F.col("_entries")))
    return parsed.withColumn(out, code).drop("_layers", "_entries")


def with_material_issues(df: DataFrame, material: str = "material",
                         out: str = "issues") -> DataFrame:
    """Add the array of material problems, parsing each JSON text once per row."""
    parsed = df.withColumn("_layers", material_layers(material))
    return parsed.withColumn(out, material_issues(material, F.col("_layers"))).drop("_layers")


def outer_shares(material: Column | str) -> Column:
    """Entries of the outer layer with a numeric (or quoted-number) share.

    Returns ``array<struct<fibre, share>>``; null when the material is not a
    JSON object or its outer layer is not an object.
    """
    obj = layer_object(layer_value(material_layers(material), OUTER))
    pairs = F.transform(F.map_entries(obj), lambda e: F.struct(
        e["key"].alias("fibre"),
        share_value(e["value"]).alias("share")))
    return F.filter(pairs, lambda x: x["share"].isNotNull())
