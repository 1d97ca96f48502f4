"""Garment and body dimensions, in one place.

Every operator that normalises, compares or scores measurements reads these
tables, so the mapping from raw columns to dimensions is written once.
Zero means "not measured" for a garment.  A flat width doubled is the
circumference, and a measured width wins over a round measurement.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeedDimension:
    """One normalised garment measure of the size feed."""

    name: str
    width: str | None      # flat width column, doubled when nonzero
    round_: str | None     # circumference column, used when the width is 0
    body: str              # fit_panel column the residual subtracts
    body_factor: float = 1.0  # garment multiplier in the residual


# The ten base measure columns of the feed, in table order.
FEED_BASE_MEASURES = [
    "shoulderWidth", "chestWidth", "chestRound", "waistWidth", "waistRound",
    "pelvisRound", "hipWidth", "hipRound", "thighWidth", "thighRound",
]
# Optional measures: null for garments listed without them.
FEED_EXTENDED_MEASURES = ["sleeveLength", "legLength", "calfWidth", "calfRound"]
FEED_MEASURES = FEED_BASE_MEASURES + FEED_EXTENDED_MEASURES

FEED_TEXT = ["name", "gender", "category", "size", "brand", "color"]
FEED_COLUMNS = (["ProductUrlId", "ProductId"] + FEED_TEXT + FEED_MEASURES
                + ["fetched_at"])

# Shoulder is a flat width that only the residual doubles; pelvis is a round
# measure that prefers the garment waist in the residual (see fit.py).
BASE_DIMENSIONS = [
    FeedDimension("shoulder", None, "shoulderWidth", "shoulder", 2.0),
    FeedDimension("chest", "chestWidth", "chestRound", "chest"),
    FeedDimension("waist", "waistWidth", "waistRound", "waist"),
    FeedDimension("pelvis", None, "pelvisRound", "pelvis"),
    FeedDimension("hip", "hipWidth", "hipRound", "hip"),
    FeedDimension("thigh", "thighWidth", "thighRound", "thigh"),
]
EXTENDED_DIMENSIONS = [
    FeedDimension("arm", None, "sleeveLength", "arm"),
    FeedDimension("leg", None, "legLength", "leg"),
    FeedDimension("calf", "calfWidth", "calfRound", "calf"),
]
BASE_NAMES = [d.name for d in BASE_DIMENSIONS]
EXTENDED_NAMES = BASE_NAMES + [d.name for d in EXTENDED_DIMENSIONS]

# Catalog exports name the same measures differently and carry no pelvis.
# (dimension, flat-width column, circumference column)
CATALOG_DIMENSIONS = [
    ("shoulder", None, "ShoulderWidth"),
    ("chest", "BreastSide", "BreastPeripheral"),
    ("waist", "WaistSection", "WaistCircumference"),
    ("hip", "HipSection", "HipCircumference"),
    ("thigh", "Thighsection", "ThighCircumference"),
]
CATALOG_MEASURES = [
    "ShoulderWidth", "BreastSide", "BreastPeripheral", "WaistSection",
    "WaistCircumference", "HipSection", "HipCircumference", "Thighsection",
    "ThighCircumference",
]
SHAPE_NAMES = [d[0] for d in CATALOG_DIMENSIONS]

# Shopper body measures, by the dimension they describe.
SHOPPER_BODY = [
    ("shoulder", "shoulderM"), ("chest", "chestM"), ("waist", "waistM"),
    ("hip", "hipM"), ("thigh", "thighM"),
]
SHOPPER_MEASURES = [c for _, c in SHOPPER_BODY]

# Garment gender -> wearer sex code in the fit panel.
GENDER_TO_SEX = {"male": "m", "female": "f"}
