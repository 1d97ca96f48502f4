"""Shared pieces of the reference SQL that states what the feed jobs return.

The SQL is written for DuckDB over the raw tables registered as views under
their own names.  Tests run it next to the Spark jobs and compare results.
"""

from __future__ import annotations

from fitweave.dimensions import FEED_BASE_MEASURES

# Unicode White_Space characters as an RE2 class (same set as the Spark side).
WS = (r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def num(x: str) -> str:
    return f"TRY_CAST({strip(x)} AS DOUBLE)"


def is_num(x: str) -> str:
    return (f"coalesce(regexp_full_match({strip(x)}, '{DECIMAL}') "
            f"AND isfinite({num(x)}), false)")


def width_or_round(w: str, r: str) -> str:
    return f"CASE WHEN {num(w)} <> 0 THEN 2 * {num(w)} ELSE {num(r)} END"


ALL_MEASURES_OK = " AND ".join(is_num(c) for c in FEED_BASE_MEASURES)
VALID_ROW = (f"name IS NOT NULL AND coalesce(gender IN ('male', 'female'), false) "
             f"AND {ALL_MEASURES_OK}")

NORMALISED = f"""
    ProductUrlId AS "index", ProductId AS key,
    {strip('brand')} AS brand, {strip('gender')} AS gender,
    {strip('category')} AS category, {strip('size')} AS size, {strip('name')} AS name,
    {num('shoulderWidth')} AS shoulder,
    {width_or_round('chestWidth', 'chestRound')} AS chest,
    {width_or_round('waistWidth', 'waistRound')} AS waist,
    {num('pelvisRound')} AS pelvis,
    {width_or_round('hipWidth', 'hipRound')} AS hip,
    {width_or_round('thighWidth', 'thighRound')} AS thigh"""


def num_or_zero(x: str) -> str:
    return f"CASE WHEN {is_num(x)} THEN {num(x)} ELSE 0.0 END"


EXTENDED = f"""
    {num_or_zero('sleeveLength')} AS arm, {num_or_zero('legLength')} AS leg,
    CASE WHEN {num_or_zero('calfWidth')} <> 0 THEN 2 * {num_or_zero('calfWidth')}
         ELSE {num_or_zero('calfRound')} END AS calf"""


def chart_ctes(extended: bool = False) -> str:
    """The chart CTEs, optionally carrying arm, leg and calf."""
    if not extended:
        return CHART_CTES
    return CHART_CTES.replace(f"SELECT {NORMALISED} FROM cur",
                              f"SELECT {NORMALISED}, {EXTENDED} FROM cur")


# cur: latest fetch per variant; norm: valid + normalised; kept: colourways
# collapsed; entries: kept rows with the product header and chart position.
CHART_CTES = f"""
cur AS (SELECT * FROM size_feed
        QUALIFY row_number() OVER (PARTITION BY ProductUrlId ORDER BY fetched_at DESC) = 1),
norm AS (SELECT {NORMALISED} FROM cur WHERE {VALID_ROW}),
kept AS (SELECT * FROM norm
         QUALIFY row_number() OVER (PARTITION BY key, size ORDER BY "index") = 1),
head AS (SELECT key, brand AS h_brand, gender AS h_gender, category AS h_category,
                name AS h_name FROM kept
         QUALIFY row_number() OVER (PARTITION BY key ORDER BY "index") = 1),
entries AS (SELECT k.*, h.h_brand, h.h_gender, h.h_category, h.h_name,
                   CAST(row_number() OVER (PARTITION BY k.key ORDER BY k."index") AS INTEGER) AS pos
            FROM kept k JOIN head h USING (key))"""


# Charts as CHART_CTES builds them, from the rows fetched up to each of points(key, known_at).
CHARTS_AT_CTES = f"""
listed AS (SELECT DISTINCT ProductId, ProductUrlId FROM size_feed),
cur_at AS (SELECT p.known_at, p.key AS product, f.*
           FROM points p JOIN listed v ON v.ProductId = p.key
           JOIN size_feed f ON f.ProductUrlId = v.ProductUrlId AND f.fetched_at <= p.known_at
           QUALIFY row_number() OVER (PARTITION BY p.key, p.known_at, f.ProductUrlId ORDER BY f.fetched_at DESC) = 1),
norm_at AS (SELECT known_at, {NORMALISED} FROM cur_at WHERE ProductId = product AND {VALID_ROW}),
kept_at AS (SELECT * FROM norm_at
            QUALIFY row_number() OVER (PARTITION BY key, known_at, size ORDER BY "index") = 1),
entries_at AS (SELECT key, known_at, "index", size, shoulder, chest, waist, pelvis, hip, thigh,
                      first(brand) OVER w AS h_brand, first(gender) OVER w AS h_gender,
                      first(category) OVER w AS h_category, first(name) OVER w AS h_name
               FROM kept_at WINDOW w AS (PARTITION BY key, known_at ORDER BY "index"))"""


def residual_sql(null_unmeasured: bool = False, e: str = "e", u: str = "u") -> str:
    miss = "NULL" if null_unmeasured else "0.0"
    return f"""
    CASE WHEN {e}.shoulder <> 0 THEN 2 * {e}.shoulder - {u}.shoulder ELSE {miss} END AS shoulder,
    CASE WHEN {e}.chest <> 0 THEN {e}.chest - {u}.chest ELSE {miss} END AS chest,
    CASE WHEN {e}.waist <> 0 THEN {e}.waist - {u}.waist ELSE {miss} END AS waist,
    CASE WHEN {e}.waist <> 0 THEN {e}.waist - {u}.pelvis
         WHEN {e}.pelvis <> 0 THEN {e}.pelvis - {u}.pelvis ELSE {miss} END AS pelvis,
    CASE WHEN {e}.hip <> 0 THEN {e}.hip - {u}.hip ELSE {miss} END AS hip,
    CASE WHEN {e}.thigh <> 0 THEN {e}.thigh - {u}.thigh ELSE {miss} END AS thigh"""


# Chart entries paired with panel wearers of the matching sex.
GENDER_PAIRS = """
pairs AS (SELECT e.*, u.user_id, u.shoulder AS u_shoulder, u.chest AS u_chest,
                 u.waist AS u_waist, u.pelvis AS u_pelvis, u.hip AS u_hip, u.thigh AS u_thigh
          FROM entries e JOIN fit_panel u
            ON u.top_size = e.size
           AND u.sex = CASE e.h_gender WHEN 'male' THEN 'm' WHEN 'female' THEN 'f' END)"""


def long_residuals_sql(src: str = "pairs") -> str:
    """Long residuals (category, gender, dimension, r) over pairs, nulls dropped."""
    parts = []
    for d, expr in [
        ("shoulder", "CASE WHEN shoulder <> 0 THEN 2 * shoulder - u_shoulder END"),
        ("chest", "CASE WHEN chest <> 0 THEN chest - u_chest END"),
        ("waist", "CASE WHEN waist <> 0 THEN waist - u_waist END"),
        ("pelvis", "CASE WHEN waist <> 0 THEN waist - u_pelvis "
                   "WHEN pelvis <> 0 THEN pelvis - u_pelvis END"),
        ("hip", "CASE WHEN hip <> 0 THEN hip - u_hip END"),
        ("thigh", "CASE WHEN thigh <> 0 THEN thigh - u_thigh END"),
    ]:
        parts.append(f"SELECT user_id, key, h_category AS category, h_gender AS gender, "
                     f"'{d}' AS dimension, {expr} AS r FROM {src}")
    return "(SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE r IS NOT NULL)"
