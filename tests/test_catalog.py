import json
import os
import re

import pandas as pd
import pytest

from fitweave.plans import catalog
from tests.conftest import assert_same_rows, check_against_sql, rows_of_spark

SQL_CASES = [
    ("catalog_normalization", catalog.CATALOG_NORMALIZATION_SQL),
    ("shape_proportions", catalog.SHAPE_PROPORTIONS_SQL),
    ("top_shapes", catalog.TOP_SHAPES_SQL),
    ("proportion_range", catalog.PROPORTION_RANGE_SQL),
    ("size_runs", catalog.SIZE_RUNS_SQL),
    ("catalog_identity_view", catalog.CATALOG_IDENTITY_VIEW_SQL),
    ("catalog_shape_view", catalog.CATALOG_SHAPE_VIEW_SQL),
    ("measure_counts", catalog.MEASURE_COUNTS_SQL),
    ("size_counts", catalog.SIZE_COUNTS_SQL),
    ("title_suffix_labels", catalog.TITLE_SUFFIX_LABELS_SQL),
    ("gender_codebook", catalog.GENDER_CODEBOOK_SQL),
    ("category_codebook", catalog.CATEGORY_CODEBOOK_SQL),
    ("shape_codebook", catalog.SHAPE_CODEBOOK_SQL),
    ("codebook_legend", catalog.CODEBOOK_LEGEND_SQL),
    ("shape_group_sizes", catalog.SHAPE_GROUP_SIZES_SQL),
    ("size_detail_key_counts", catalog.SIZE_DETAIL_KEY_COUNTS_SQL),
    ("measurement_vocabulary", catalog.MEASUREMENT_VOCABULARY_SQL),
    ("catalog_landing_load", catalog.CATALOG_LANDING_LOAD_SQL),
    ("catalog_csv_roundtrip", catalog.CATALOG_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_catalog_jobs_match_sql(spark, mid_dir, odd_dir, name, sql):
    for data_dir in (mid_dir, odd_dir):
        check_against_sql(getattr(catalog, name)(spark, data_dir), data_dir, sql)


# Fibre names and codes, as the material encoding defines them.
CODES = {"면/코튼": "00", "폴리우레탄": "01", "폴리에스터": "02", "나일론": "03",
         "레이온": "04", "모/울": "05", "캐시미어": "06", "아크릴": "07",
         "스판덱스": "08", "실크": "09", "마/린넨": "10", "앙고라": "11"}


def _share(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def code_by_hand(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    entries, layers = [], 0
    for pos, layer in enumerate(["겉감", "안감"]):
        v = obj.get(layer)
        if isinstance(v, dict):
            layers += 1
            for name, share in v.items():
                s = _share(share)
                entries.append((-s if s is not None else float("inf"), pos,
                                CODES.get(name, "99"), name))
    entries.sort()
    seen, codes = set(), []
    for e in entries:
        if e[3] not in seen:
            seen.add(e[3])
            codes.append(e[2])
    codes = (codes + ["99"] * 3)[:3]
    return str(layers) + "".join(codes)


def test_material_codes_brute_force(spark, mid_dir, odd_dir):
    for data_dir in (mid_dir, odd_dir):
        pdf = pd.read_parquet(os.path.join(data_dir, "garment_catalog.parquet"))
        want = [(int(r), code_by_hand(m)) for r, m in zip(pdf.row_id, pdf.material)]
        got = rows_of_spark(catalog.material_codes(spark, data_dir))
        assert_same_rows(got, want)


def test_material_code_examples(spark):
    from fitweave.functions.material import material_code
    # made-up material texts covering empty, quoted, repeated and unknown fibres
    cases = [
        ('{"겉감":{"면/코튼":60,"폴리에스터":35,"스판덱스":5},"안감":{}}', "2000208"),
        ('{"겉감":{"면/코튼":100},"안감":""}', "1009999"),
        ('{"겉감":{"모/울":70,"캐시미어":30},"안감":{"폴리에스터":100}}', "2020506"),
        ('{"겉감":{"나일론":50,"레이온":50},"안감":{"나일론":80,"실크":20}}', "2030409"),
        ('{"겉감":{"면/코튼":"45","울트라":55}}', "1990099"),
        ("면 100%", None),
        ("[1, 2]", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "m string, want string")
    got = df.select(material_code("m").alias("c"), "want").collect()
    assert [r.c for r in got] == [r.want for r in got]


def _issues_by_hand(text):
    if text is None:
        return ["null"]
    try:
        obj = json.loads(text)
    except ValueError:
        return ["invalid_json"]
    if not isinstance(obj, dict):
        return ["invalid_json"]
    out = []
    if not isinstance(obj.get("겉감"), dict):
        out.append("no_outer")
    if any(obj.get(l) == "" for l in ["겉감", "안감"]):
        out.append("empty_layer")
    entries = [kv for l in ["겉감", "안감"] if isinstance(obj.get(l), dict)
               for kv in obj[l].items()]
    if any(isinstance(v, str) for _, v in entries):
        out.append("quoted_share")
    if any(k not in CODES for k, _ in entries):
        out.append("unknown_fibre")
    return out


def test_material_parse_issues_brute_force(spark, odd_dir):
    pdf = pd.read_parquet(os.path.join(odd_dir, "garment_catalog.parquet"))
    want = [(int(r), i) for r, m in zip(pdf.row_id, pdf.material) for i in _issues_by_hand(m)]
    got = rows_of_spark(catalog.material_parse_issues(spark, odd_dir))
    assert_same_rows(got, want)


def test_material_mix_by_brand_brute_force(spark, odd_dir):
    pdf = pd.read_parquet(os.path.join(odd_dir, "garment_catalog.parquet"))
    first = pdf.sort_values("row_id").drop_duplicates("key")
    acc = {}
    for key, brand, m in zip(first.key, first.brand, first.material):
        try:
            obj = json.loads(m) if m is not None else None
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("겉감"), dict):
            continue
        for fibre, share in obj["겉감"].items():
            s = _share(share)
            if s is None:
                continue
            a = acc.setdefault((brand, fibre), [set(), []])
            a[0].add(key)
            a[1].append(s)
    want = [(b, f, len(k), sum(v) / len(v)) for (b, f), (k, v) in acc.items()]
    got = rows_of_spark(catalog.material_mix_by_brand(spark, odd_dir))
    assert_same_rows(got, [tuple(round(x, 6) if isinstance(x, float) else x for x in w)
                           for w in want])


def test_distinct_materials_are_product_codes(spark, mid_dir):
    got = {r[0] for r in catalog.distinct_materials(spark, mid_dir).collect()}
    products = catalog.size_runs(spark, mid_dir).toPandas()
    want = {code_by_hand(m) for m in products.material} - {None}
    assert got == want


def test_title_term_counts_brute_force(spark, odd_dir):
    pdf = pd.read_parquet(os.path.join(odd_dir, "title_labels.parquet"))
    want = []
    for rid, title in zip(pdf.row_id, pdf.title):
        if title is None:
            continue
        terms = [t for t in re.split(r"\s+", title.strip()) if t]
        for t in sorted(set(terms)):
            want.append((int(rid), t, terms.count(t)))
    got = rows_of_spark(catalog.title_term_counts(spark, odd_dir))
    assert_same_rows(got, want)


def test_title_model_training_accuracy(spark, mid_dir):
    out = catalog.title_model_training(spark, mid_dir).toPandas()
    labels = set(pd.read_parquet(os.path.join(mid_dir, "title_labels.parquet")).label)
    assert set(out.prediction) <= labels
    assert (out.prediction == out.label).mean() >= 0.85


def test_category_model_eval_recall(spark, mid_dir):
    out = catalog.category_model_eval(spark, mid_dir).toPandas()
    assert out.correct.sum() / out.n.sum() >= 0.8


def test_title_category_prediction_follows_last_token(spark, mid_dir):
    labels = pd.read_parquet(os.path.join(mid_dir, "title_labels.parquet")).dropna(
        subset=["title"])
    labels["last"] = labels.title.str.split().str[-1]
    common = labels.groupby("last").label.agg(lambda s: s.value_counts().idxmax())
    cat = pd.read_parquet(os.path.join(mid_dir, "garment_catalog.parquet")).dropna(
        subset=["title"])
    pred = catalog.title_category_prediction(spark, mid_dir).toPandas()
    merged = pred.merge(cat[["row_id", "title"]], on="row_id")
    merged["want"] = merged.title.str.split().str[-1].map(common)
    assert len(pred) == len(cat)
    assert (merged.prediction == merged.want).mean() >= 0.85


def test_garment_group_codes(spark, mid_dir):
    out = catalog.garment_group_codes(spark, mid_dir)
    runs = {r.key: r for r in catalog.size_runs(spark, mid_dir).collect()}
    rows = out.collect()
    assert sorted(r.key for r in rows) == sorted(runs)
    shape = ["shoulder", "chest", "waist", "hip", "thigh"]
    ranks = {s: i for i, s in enumerate(sorted({tuple(r[c] for c in shape) for r in rows}), start=1)}
    labels = {str(r.label) for r in spark.read.parquet(f"{mid_dir}/title_labels.parquet").select("label").distinct().collect()}
    codes = {r.code for r in catalog.distinct_materials(spark, mid_dir).toDF("code").collect()}
    for r in rows:
        gender, label, rank, sizes = r.group.split("-")
        assert gender == r.gender[0] and sizes == str(len(runs[r.key]["size"])) and label in labels
        assert rank == f"{ranks[tuple(r[c] for c in shape)]:03d}"
        assert r.material is None or r.material in codes


def test_shape_clusters_assign_nearest_centre(spark, mid_dir):
    import numpy as np
    from fitweave.operators.clusters import assign_shape_clusters, fit_shape_clusters
    products = catalog.size_runs(spark, mid_dir)
    model = fit_shape_clusters(products, k=6)
    out = assign_shape_clusters(products, model).toPandas()
    centres = np.array(model.clusterCenters())
    pts = out[["shoulder", "chest", "waist", "hip", "thigh"]].to_numpy()
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert len(out) == products.count()
    assert np.allclose(d.min(axis=1), out.distance.to_numpy())
    assert (d[np.arange(len(out)), out.cluster.to_numpy()] <= d.min(axis=1) + 1e-12).all()


def test_the_last_value_of_a_repeated_name_counts(spark, tmp_path):
    """Made-up JSON cells that repeat a fibre, a layer or a measurement name."""
    cells = [('{"겉감":{"나일론":10,"면/코튼":50,"나일론":90}}', '[{"a":1,"a":2,"b":3},{"a":1,"c":1,"c":2}]'),
             ('{"겉감":{"실크":100},"겉감":{"모/울":100},"안감":""}', '[{"b":1,"b":null}]')]
    rows = [(i, i, "brand", *cell) for i, cell in enumerate(cells)]
    spark.createDataFrame(rows, "row_id long, key long, brand string, material string, size_detail string").write.parquet(
        str(tmp_path / "garment_catalog.parquet"))
    found = {job.__name__: rows_of_spark(job(spark, str(tmp_path))) for job in (
        catalog.material_codes, catalog.material_parse_issues, catalog.size_detail_key_counts,
        catalog.measurement_vocabulary)}
    assert sorted(found["material_codes"]) == [(0, "1030099"), (1, "1059999")]
    assert found["material_parse_issues"] == [(1, "empty_layer")]
    assert sorted(found["size_detail_key_counts"]) == [("a", 2, 1), ("b", 2, 2), ("c", 1, 1)]
    assert sorted(found["measurement_vocabulary"]) == [("a",), ("b",)]
