"""Catalog jobs: validation, shapes, materials, codebooks and group codes.

Each job takes a session and a folder holding ``garment_catalog`` (and, for
codebooks and the classifier, ``category_labels`` and ``title_labels``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitweave import schemas
from fitweave.operators import attributes, catalog as cat, classifier, codebooks
from fitweave.session import accept_repeated_names, new_work_path
from fitweave.sources.csv import read_csv, write_csv
from fitweave.sources.tables import read_table


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    accept_repeated_names(spark)
    return read_table(spark, data_dir, "garment_catalog")


def _shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_shapes(_catalog(spark, data_dir))


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.size_runs(_shapes(spark, data_dir))


def catalog_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid catalog rows reduced to five garment measures."""
    return cat.normalize_catalog(cat.validate_catalog(_catalog(spark, data_dir)))


def shape_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid row's five measures as rounded shares of their total."""
    return _shapes(spark, data_dir)


def top_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows shaped like tops: shoulder and chest measured, no waist."""
    return cat.select_tops(_shapes(spark, data_dir))


def proportion_range(spark: SparkSession, data_dir: str, gender: str = "female",
                     dimension: str = "shoulder", lo: float = 0.2,
                     hi: float = 0.33) -> DataFrame:
    """Rows of one gender whose rounded share of a dimension is in [lo, hi]."""
    return cat.filter_proportion_range(_shapes(spark, data_dir), gender, dimension, lo, hi)


def size_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product with its first row's shape and all its sizes."""
    return _products(spark, data_dir)


def catalog_identity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, brand, title and gender of every catalog row."""
    return cat.identity_view(_catalog(spark, data_dir))


def catalog_shape_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoulder and chest shares with gender, one row per product."""
    return cat.shape_view(_products(spark, data_dir))


def measure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the five measures each valid row has."""
    return cat.measure_count(catalog_normalization(spark, data_dir))


def size_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes offered per product (valid rows, repeats counted)."""
    return cat.size_counts(_shapes(spark, data_dir))


def title_suffix_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak category label per valid row: last two words of the title."""
    return cat.title_suffix_labels(cat.validate_catalog(_catalog(spark, data_dir)))


def material_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-character fabric code of every catalog row."""
    return attributes.material_codes(_catalog(spark, data_dir))


def distinct_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct material codes among products."""
    return attributes.distinct_materials(_products(spark, data_dir))


def material_parse_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose material cannot be encoded cleanly, with the issues."""
    return attributes.material_parse_issues(_catalog(spark, data_dir))


def material_mix_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer fibres per brand with product counts and mean share."""
    return attributes.material_mix_by_brand(cat.first_rows(
        _catalog(spark, data_dir).select("key", "row_id", "brand", "material")))


def size_detail_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement names in per-size details: objects and products holding each."""
    return attributes.size_detail_key_counts(_catalog(spark, data_dir))


def measurement_vocabulary(spark: SparkSession, data_dir: str,
                           target: str | None = None) -> DataFrame:
    """Measurement names of the first per-size object, written as UTF-8 CSV."""
    vocab = attributes.measurement_vocabulary(_catalog(spark, data_dir))
    path = target or new_work_path(spark, "measurement_vocabulary")
    write_csv(vocab, path)
    return read_csv(spark, path, "cate string")


def gender_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-letter gender codes of valid products, plus ('etc', 'e')."""
    return codebooks.gender_codebook(_shapes(spark, data_dir))


def category_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category name to 3-digit label code."""
    return codebooks.category_codebook(read_table(spark, data_dir, "category_labels"))


def shape_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product shapes numbered in ascending order."""
    return codebooks.shape_codebook(_products(spark, data_dir))


def codebook_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, gender, shape and fibre codes in one table."""
    return codebooks.codebook_legend(category_codebook(spark, data_dir),
                                     gender_codebook(spark, data_dir),
                                     shape_codebook(spark, data_dir))


def shape_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per gender, shape code and size count."""
    products = _products(spark, data_dir)
    shapes = codebooks.shape_codebook(products)
    return (products.join(shapes, ["shoulder", "chest", "waist", "hip", "thigh"])
            .groupBy("gender", F.col("code").alias("shape_code"),
                     F.size("size").cast("int").alias("size_count"))
            .agg(F.count("*").alias("products")))


def catalog_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as CSV, then land it: valid rows and a quarantine.

    The CSV is read back with the declared schema (JSON cells intact).  Valid
    rows go to the clean table, failing rows with a reason to the quarantine
    table; the clean table is returned.
    """
    base = new_work_path(spark, "catalog_landing")
    write_csv(_catalog(spark, data_dir), f"{base}/export")
    clean, _ = land_catalog(spark, f"{base}/export", f"{base}/clean", f"{base}/quarantine")
    return clean


def land_catalog(spark: SparkSession, source_csv: str, clean_path: str,
                 quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Land a catalog CSV export into clean and quarantine tables."""
    raw = read_csv(spark, source_csv, schemas.CATALOG).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cat.validate_catalog(raw).write.mode("overwrite").parquet(clean_path)
        cat.quarantine_catalog(raw).write.mode("overwrite").parquet(quarantine_path)
    finally:
        raw.unpersist()
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


def catalog_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as UTF-8 CSV with a header and read it back."""
    path = new_work_path(spark, "catalog_csv")
    write_csv(_catalog(spark, data_dir), path)
    return read_csv(spark, path, schemas.CATALOG)


# --- title classifier -------------------------------------------------------

def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_labels")


def _trained_model(spark: SparkSession, labelled: DataFrame) -> classifier.TitleModel:
    """Fit, save to the shared folder, and reload the title classifier."""
    path = new_work_path(spark, "title_model")
    classifier.train_title_model(labelled, path)
    return classifier.load_title_model(spark, path)


def title_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts of each labelled title."""
    return classifier.term_counts(_labels(spark, data_dir))


def title_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the classifier; predict its own training rows."""
    labels = _labels(spark, data_dir)
    model = _trained_model(spark, labels)
    return classifier.predict_titles(model, labels, keep=["row_id", "label"])


def title_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category label for every titled catalog row."""
    model = _trained_model(spark, _labels(spark, data_dir))
    return classifier.predict_titles(model, _catalog(spark, data_dir), keep=["row_id"])


def category_model_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label recall on held-out titles (row_id % 5 == 0 are held out)."""
    labels = _labels(spark, data_dir).filter(F.col("title").isNotNull())
    test = labels.filter(F.col("row_id") % 5 == 0)
    model = _trained_model(spark, labels.filter(F.col("row_id") % 5 != 0))
    scored = classifier.predict_titles(model, test, keep=["row_id", "label"])
    return (scored.groupBy("label")
            .agg(F.count("*").alias("n"),
                 F.sum(F.when(F.col("prediction") == F.col("label"), 1).otherwise(0))
                 .cast("bigint").alias("correct"))
            .withColumn("recall", F.col("correct") / F.col("n")))


def garment_group_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group code per product: gender letter, predicted category, shape, sizes."""
    from fitweave.operators.pipelines import grouping_pipeline
    model = _trained_model(spark, _labels(spark, data_dir))
    return grouping_pipeline(_catalog(spark, data_dir), model, new_work_path(spark, "products"))


# --- reference SQL (DuckDB) -------------------------------------------------

_FINITE = " AND ".join(f"coalesce(isfinite({m}), false)" for m in [
    "ShoulderWidth", "BreastSide", "BreastPeripheral", "WaistSection",
    "WaistCircumference", "HipSection", "HipCircumference", "Thighsection",
    "ThighCircumference"])
_NINE_SUM = ("(ShoulderWidth + BreastSide + BreastPeripheral + WaistSection + "
             "WaistCircumference + HipSection + HipCircumference + Thighsection + "
             "ThighCircumference)")
VALID_CATALOG = (f"title IS NOT NULL AND coalesce(gender IN ('male', 'female'), false) "
                 f"AND {_FINITE} AND {_NINE_SUM} <> 0")
_TEXT = "row_id, key, brand, category, title, gender, size, material"
_FIVE = """ShoulderWidth AS shoulder,
    CASE WHEN BreastSide <> 0 THEN 2 * BreastSide ELSE BreastPeripheral END AS chest,
    CASE WHEN WaistSection <> 0 THEN 2 * WaistSection ELSE WaistCircumference END AS waist,
    CASE WHEN HipSection <> 0 THEN 2 * HipSection ELSE HipCircumference END AS hip,
    CASE WHEN Thighsection <> 0 THEN 2 * Thighsection ELSE ThighCircumference END AS thigh"""

CATALOG_NORMALIZATION_SQL = f"""
SELECT {_TEXT}, {_FIVE} FROM garment_catalog WHERE {VALID_CATALOG}
"""

SHAPE_PROPORTIONS_SQL = f"""
SELECT {_TEXT}, round(shoulder / t, 1) AS shoulder, round(chest / t, 1) AS chest,
       round(waist / t, 1) AS waist, round(hip / t, 1) AS hip, round(thigh / t, 1) AS thigh
FROM (SELECT *, shoulder + chest + waist + hip + thigh AS t
      FROM ({CATALOG_NORMALIZATION_SQL})) WHERE t <> 0
"""

TOP_SHAPES_SQL = f"""
SELECT * FROM ({SHAPE_PROPORTIONS_SQL}) WHERE shoulder <> 0 AND chest <> 0 AND waist = 0
"""

PROPORTION_RANGE_SQL = f"""
SELECT * FROM ({SHAPE_PROPORTIONS_SQL})
WHERE gender = 'female' AND shoulder BETWEEN 0.2 AND 0.33
"""

SIZE_RUNS_SQL = f"""
WITH s AS ({SHAPE_PROPORTIONS_SQL}),
h AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY key ORDER BY row_id) = 1),
l AS (SELECT key, list(size ORDER BY row_id) AS sizes FROM s GROUP BY key)
SELECT h.key, brand, category, title, gender, l.sizes AS size, material,
       shoulder, chest, waist, hip, thigh
FROM h JOIN l USING (key)
"""

CATALOG_IDENTITY_VIEW_SQL = "SELECT key, brand, title, gender FROM garment_catalog"

CATALOG_SHAPE_VIEW_SQL = f"SELECT shoulder, chest, gender FROM ({SIZE_RUNS_SQL})"

MEASURE_COUNTS_SQL = f"""
SELECT row_id, CAST((shoulder <> 0)::INT + (chest <> 0)::INT + (waist <> 0)::INT
                    + (hip <> 0)::INT + (thigh <> 0)::INT AS INTEGER) AS count
FROM ({CATALOG_NORMALIZATION_SQL})
"""

SIZE_COUNTS_SQL = f"""
SELECT key, CAST(count(*) AS INTEGER) AS size_count FROM ({SHAPE_PROPORTIONS_SQL}) GROUP BY key
"""

TITLE_SUFFIX_LABELS_SQL = f"""
SELECT row_id, CASE WHEN len(p) < 2 THEN 'null' ELSE p[-2] || ' ' || p[-1] END AS label
FROM (SELECT row_id, string_split(title, ' ') AS p FROM garment_catalog
      WHERE {VALID_CATALOG})
"""

GENDER_CODEBOOK_SQL = f"""
SELECT DISTINCT gender AS value, substr(gender, 1, 1) AS code FROM ({SHAPE_PROPORTIONS_SQL})
UNION ALL SELECT 'etc', 'e'
"""

_PAD3 = "CASE WHEN {x} < 0 THEN '-' || printf('%03d', -{x}) ELSE printf('%03d', {x}) END"

CATEGORY_CODEBOOK_SQL = f"""
SELECT title, {_PAD3.format(x='label')} AS code
FROM (SELECT title, arg_max(label, row_id) AS label FROM category_labels GROUP BY title)
"""

SHAPE_CODEBOOK_SQL = f"""
SELECT shoulder, chest, waist, hip, thigh,
       {_PAD3.format(x='row_number() OVER (ORDER BY shoulder, chest, waist, hip, thigh)')}
         AS code
FROM (SELECT DISTINCT shoulder, chest, waist, hip, thigh FROM ({SIZE_RUNS_SQL}))
"""

CODEBOOK_LEGEND_SQL = f"""
SELECT 'category' AS kind, title AS value, code FROM ({CATEGORY_CODEBOOK_SQL})
UNION ALL SELECT 'gender', value, code FROM ({GENDER_CODEBOOK_SQL})
UNION ALL SELECT 'shape', printf('%.1f,%.1f,%.1f,%.1f,%.1f', shoulder, chest, waist, hip,
                                 thigh), code FROM ({SHAPE_CODEBOOK_SQL})
UNION ALL SELECT 'fibre', v, c FROM (VALUES ('면/코튼', '00'), ('폴리우레탄', '01'),
  ('폴리에스터', '02'), ('나일론', '03'), ('레이온', '04'), ('모/울', '05'),
  ('캐시미어', '06'), ('아크릴', '07'), ('스판덱스', '08'), ('실크', '09'),
  ('마/린넨', '10'), ('앙고라', '11')) f(v, c)
"""

SHAPE_GROUP_SIZES_SQL = f"""
SELECT p.gender, s.code AS shape_code, CAST(len(p.size) AS INTEGER) AS size_count,
       count(*) AS products
FROM ({SIZE_RUNS_SQL}) p JOIN ({SHAPE_CODEBOOK_SQL}) s
  USING (shoulder, chest, waist, hip, thigh)
GROUP BY ALL
"""

_DETAIL_ARRAYS = """
(SELECT key, size_detail AS d FROM garment_catalog
 WHERE coalesce(json_valid(size_detail), false) AND json_type(size_detail) = 'ARRAY')"""

SIZE_DETAIL_KEY_COUNTS_SQL = f"""
WITH e AS (SELECT key, unnest(json_extract(d, '$[*]')) AS elem FROM {_DETAIL_ARRAYS}),
k AS (SELECT key, unnest(list_distinct(json_keys(elem))) AS name FROM e
      WHERE json_type(elem) = 'OBJECT')
SELECT name, count(*) AS objects, count(DISTINCT key) AS products FROM k GROUP BY name
"""

MEASUREMENT_VOCABULARY_SQL = f"""
SELECT DISTINCT unnest(json_keys(json_extract(d, '$[0]'))) AS cate FROM {_DETAIL_ARRAYS}
WHERE json_type(json_extract(d, '$[0]')) = 'OBJECT'
"""

CATALOG_LANDING_LOAD_SQL = f"SELECT * FROM garment_catalog WHERE {VALID_CATALOG}"

CATALOG_CSV_ROUNDTRIP_SQL = "SELECT * FROM garment_catalog"




def garment_shape_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Products grouped by k-means over their five shares (cluster, distance)."""
    from fitweave.operators.clusters import shape_clusters
    return shape_clusters(_products(spark, data_dir), k=k)
