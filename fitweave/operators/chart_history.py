"""Size charts as they were: every chart a product has had and when it held.

The feed keeps earlier fetches, so each variant's rows follow one another in
time. Where they differ, a product's chart may change; between two changes it
holds. A chart at any past time is then found by a lookup instead of a rebuild.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitweave.dimensions import BASE_NAMES
from fitweave.operators.charts import HEADER
from fitweave.operators.feed import is_valid_feed_row, normalized_columns, with_stripped_measures
from fitweave.session import write_new

BLOCK_DAYS = 30  # a product's changes are worked out in blocks of this many days
VERSIONS = 100_000  # about as many versions are matched with changes in one task


def _changed(state: Column, order: Window) -> Column:
    """Whether a row's state differs from the row before it; the first row counts as changed."""
    return F.row_number().over(order).eqNullSafe(1) | ~state.eqNullSafe(F.lag(state).over(order))


def variant_versions(feed: DataFrame) -> DataFrame:
    """Normalised variants with the span (``since`` to ``until``) in which each held.

    Copies, and fetches that change nothing, don't end a span. While a
    variant's latest row is invalid it has no version. ``until`` is null for the current one.
    """
    rows = (with_stripped_measures(feed)
            .select(F.col("ProductUrlId").alias("variant"), "fetched_at",
                    F.when(is_valid_feed_row(), F.struct(*normalized_columns())).alias("state")))
    order = Window.partitionBy("variant").orderBy("fetched_at")
    return (rows.withColumn("_new", _changed(F.col("state"), order)).filter("_new")
            .select("state", F.col("fetched_at").alias("since"), F.lead("fetched_at").over(order).alias("until"))
            .filter(F.col("state").isNotNull()).select("state.*", "since", "until"))


def chart_history(feed: DataFrame) -> DataFrame:
    """Every size chart of each product with ``valid_from`` (included) and ``valid_to`` (not included).

    A chart is built as ``size_charts`` does from the fetches known at the time.
    ``valid_to`` is null for the chart that still holds. Spans of a product
    never overlap, and there is none for times at which it had no valid variant.

    Each change of a product is matched with the versions that held then. Both are
    keyed by product and block of time, so a product fetched very often is spread
    over many tasks. The versions are needed several times and written once.
    """
    versions = write_new(variant_versions(feed), "variant_versions")

    def block(time: Column) -> Column:
        return F.floor(F.unix_timestamp(time) / (BLOCK_DAYS * 86_400))

    changes = (versions.select("key", F.explode(F.array("since", "until")).alias("at"))
               .filter(F.col("at").isNotNull()).distinct().withColumn("block", block(F.col("at"))))
    last = changes.groupBy("key").agg(F.max("block").alias("_last"))
    held = (versions.join(last, "key").withColumn("block", F.explode(F.sequence(
        block(F.col("since")), F.coalesce(block(F.col("until")), "_last")))).drop("_last"))
    known = (F.col("v.since") <= F.col("c.at")) & (F.col("v.until").isNull() | (F.col("c.at") < F.col("v.until")))
    # With more versions there are more tasks, each of which needs no more memory.
    tasks = 1 + versions.count() // VERSIONS
    at_change = changes.repartition(tasks, "key", "block").alias("c").join(
        held.repartition(tasks, "key", "block").alias("v"), (F.col("c.key") == F.col("v.key")) & (F.col("c.block") == F.col("v.block")) & known, "left")
    # Grouping by the block as well leaves the rows where the join has put them.
    sizes = (at_change.select("c.key", "c.block", "c.at", F.when(F.col("v.index").isNotNull(), F.struct(
        *(F.col(f"v.{c}").alias(c) for c in ["index", "size", *BASE_NAMES, *HEADER]))).alias("entry"))
        .groupBy("key", "block", "at", "entry.size").agg(F.min_by("entry", "entry.index").alias("entry")))
    entry = F.transform(F.array_sort(F.collect_list("entry")), lambda e: F.struct(
        *(e[c].alias(c) for c in ["index", "size", *BASE_NAMES])))
    charts = sizes.groupBy("key", "block", "at").agg(
        F.min_by("entry", "entry.index").alias("_first"), entry.alias("chart")).select(
        "key", "block", "at", F.when(F.size("chart") > 0, F.struct(
            *(F.col(f"_first.{c}").alias(c) for c in HEADER), "chart")).alias("state"))
    in_block, order = Window.partitionBy("key", "block").orderBy("at"), Window.partitionBy("key").orderBy("at")
    moved = charts.withColumn("_new", _changed(F.col("state"), in_block)).filter("_new")
    return (moved.withColumn("_new", _changed(F.col("state"), order)).filter("_new")
            .select("key", F.col("at").alias("valid_from"), F.lead("at").over(order).alias("valid_to"), "state")
            .filter(F.col("state").isNotNull()).select("key", "valid_from", "valid_to", "state.*"))


def current_charts(history: DataFrame) -> DataFrame:
    """The charts that still hold, as ``size_charts`` returns them."""
    return history.filter(F.col("valid_to").isNull()).select("key", *HEADER, "chart")
