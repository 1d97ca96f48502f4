"""Size feed operators: current rows, validation, quarantine, normalisation.

A feed row is one fetched listing of a product, size and colour.  Measures
arrive as text; a row is usable when it names the garment, has a known gender
and carries a finite decimal in each of the ten base measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitweave.dimensions import (BASE_DIMENSIONS, EXTENDED_DIMENSIONS,
                                 FEED_BASE_MEASURES)
from fitweave.functions.numbers import DECIMAL_PATTERN, decimal_or_zero, width_or_round
from fitweave.functions.text import strip_ws

GENDERS = ["male", "female"]

# Rejection reasons, in the order they are tested.
NULL_NAME = "null_name"
BAD_GENDER = "bad_gender"
BAD_MEASURE = "bad_measure"


def current_feed(feed: DataFrame, key: str = "ProductUrlId",
                 ts: str = "fetched_at") -> DataFrame:
    """The latest fetch of every variant (one row per ``key``).

    Rows equal in key and timestamp are copies, so any of them may represent
    the fetch.
    """
    return latest_row(feed, [key], ts)


def latest_row(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Per ``keys`` the row with the greatest ``order``, columns unchanged.

    A top-1 window: Spark plans a partial group limit before the shuffle, so
    each task keeps one row per key before anything is exchanged (a variant
    fetched very often costs no more shuffle than one fetched once), and the
    final pick is a sort within the key's partition.  Ties keep any one row;
    callers use it where tied rows are copies or cannot occur.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def earliest_row(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Per ``keys`` the row with the least ``order``, columns unchanged."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


STRIPPED = "_s_"  # prefix of helper columns holding stripped measure text


def with_stripped_measures(df: DataFrame, cols: list[str] = FEED_BASE_MEASURES) -> DataFrame:
    """Add each measure stripped of white space once, as ``_s_<name>``."""
    return df.select("*", *[strip_ws(c).alias(STRIPPED + c) for c in cols])


def drop_stripped(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(STRIPPED)])


def _stripped_ok(c: str) -> Column:
    s = F.col(STRIPPED + c)
    return F.coalesce(s.rlike(DECIMAL_PATTERN)
                      & (F.abs(s.try_cast("double")) < F.lit(float("inf"))), F.lit(False))


def measures_ok(cols: list[str] = FEED_BASE_MEASURES) -> Column:
    """All measures are finite decimals (needs ``with_stripped_measures``)."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & _stripped_ok(c)
    return ok


def is_valid_feed_row() -> Column:
    """Name present, gender exactly male/female, ten base measures numeric."""
    return (F.col("name").isNotNull()
            & F.coalesce(F.col("gender").isin(GENDERS), F.lit(False))
            & measures_ok())


def rejection_reason() -> Column:
    """The first failed rule of a feed row, or null for a valid row."""
    return (F.when(F.col("name").isNull(), F.lit(NULL_NAME))
            .when(~F.coalesce(F.col("gender").isin(GENDERS), F.lit(False)),
                  F.lit(BAD_GENDER))
            .when(~measures_ok(), F.lit(BAD_MEASURE)))


def first_bad_measure() -> Column:
    """Name of the first base measure (in column order) that is not a number."""
    expr = F.lit(None).cast("string")
    for c in reversed(FEED_BASE_MEASURES):
        expr = F.when(~_stripped_ok(c), F.lit(c)).otherwise(expr)
    return expr


def validate_feed(feed: DataFrame) -> DataFrame:
    """Keep valid rows, all columns unchanged, repeats included."""
    return drop_stripped(with_stripped_measures(feed).filter(is_valid_feed_row()))


def quarantine_feed(feed: DataFrame) -> DataFrame:
    """Failing rows with ``reason`` and, for bad measures, ``bad_column``."""
    checked = with_stripped_measures(feed).withColumn("reason", rejection_reason())
    return drop_stripped(
        checked.filter(F.col("reason").isNotNull())
        .withColumn("bad_column",
                    F.when(F.col("reason") == BAD_MEASURE, first_bad_measure())))


def feed_rejections(feed: DataFrame) -> DataFrame:
    """Every row with its rejection ``reason`` (null when valid)."""
    return drop_stripped(with_stripped_measures(feed).withColumn("reason", rejection_reason()))


def normalized_measures(extended: bool = False) -> list[Column]:
    """The six (or nine) garment measures as doubles from valid feed text."""
    out = []
    for d in BASE_DIMENSIONS:
        rnd = strip_ws(d.round_).try_cast("double")
        if d.width is None:
            out.append(rnd.alias(d.name))
        else:
            out.append(width_or_round(strip_ws(d.width).try_cast("double"), rnd)
                       .alias(d.name))
    if extended:
        # Extended measures are optional: anything not a number counts as 0.
        for d in EXTENDED_DIMENSIONS:
            rnd = decimal_or_zero(d.round_)
            if d.width is None:
                out.append(rnd.alias(d.name))
            else:
                out.append(width_or_round(decimal_or_zero(d.width), rnd).alias(d.name))
    return out


def normalized_columns(extended: bool = False) -> list[Column]:
    """A valid row's ids renamed, text stripped and measures as doubles."""
    return [F.col("ProductUrlId").alias("index"), F.col("ProductId").alias("key"),
            strip_ws("brand").alias("brand"), strip_ws("gender").alias("gender"),
            strip_ws("category").alias("category"), strip_ws("size").alias("size"),
            strip_ws("name").alias("name"), *normalized_measures(extended)]


def normalize_feed(valid: DataFrame, extended: bool = False,
                   keep_fetched_at: bool = False) -> DataFrame:
    """Variants: ids renamed, text stripped, measures as doubles.

    ``index`` is the variant id and ``key`` the product id.  Colour is dropped.
    """
    cols = normalized_columns(extended)
    if keep_fetched_at:
        cols.append(F.col("fetched_at"))
    return valid.select(*cols)


def dedupe_colors(variants: DataFrame) -> DataFrame:
    """Collapse colourways: per (key, size) keep the variant with the lowest index.

    A null size forms one group.  Applying it twice changes nothing.
    """
    return earliest_row(variants, ["key", "size"], "index")


def clean_variants(feed: DataFrame, extended: bool = False) -> DataFrame:
    """Current, valid, normalised variants with colourways collapsed.

    The variants are hash-partitioned by product once; the colour dedupe
    (grouped by product and size) and any later per-product step such as
    ``size_charts`` reuse that partitioning instead of shuffling again.
    """
    variants = normalize_feed(validate_feed(current_feed(feed)), extended=extended)
    return dedupe_colors(variants.repartition("key"))


def ordered_variants(variants: DataFrame, n: int = 0) -> DataFrame:
    """Variants sorted by product then variant id; the first ``n`` if n > 0."""
    out = variants.orderBy("key", "index")
    return out.limit(n) if n > 0 else out
