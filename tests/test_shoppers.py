import os

import duckdb
import pandas as pd
import pytest

from fitweave.plans import shoppers
from tests.conftest import check_against_sql, duck

SQL_CASES = [
    ("adult_body_sizes", shoppers.ADULT_BODY_SIZES_SQL),
    ("shopper_body_profile", shoppers.SHOPPER_BODY_PROFILE_SQL),
    ("shopper_size_conflicts", shoppers.SHOPPER_SIZE_CONFLICTS_SQL),
    ("request_integrity", shoppers.REQUEST_INTEGRITY_SQL),
    ("request_daily_counts", shoppers.REQUEST_DAILY_COUNTS_SQL),
    ("top_requested_products", shoppers.TOP_REQUESTED_PRODUCTS_SQL),
    ("size_recommendation", shoppers.SIZE_RECOMMENDATION_SQL),
    ("recommended_size_mix", shoppers.RECOMMENDED_SIZE_MIX_SQL),
    ("recommendation_hit_rate", shoppers.RECOMMENDATION_HIT_RATE_SQL),
    ("recommendation_holdout", shoppers.RECOMMENDATION_HOLDOUT_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_shopper_jobs_match_sql(spark, mid_dir, odd_dir, name, sql):
    for data_dir in (mid_dir, odd_dir):
        check_against_sql(getattr(shoppers, name)(spark, data_dir), data_dir, sql)


def test_approx_distinct_requesters_within_five_percent(spark, mid_dir, odd_dir):
    for data_dir in (mid_dir, odd_dir):
        got = shoppers.approx_distinct_requesters(spark, data_dir).toPandas()
        exact = duck(data_dir).execute(shoppers.REQUEST_DAILY_COUNTS_SQL).df()
        got["day"] = got.day.astype(str)
        exact["day"] = exact.day.astype(str).str[:10]
        for f in (got, exact):
            f["category"] = f.category.fillna("<none>")
        m = exact.merge(got, on=["day", "category"], how="outer", suffixes=("", "_est"))
        assert len(m) == len(exact) == len(got)
        assert ((m.shoppers_est - m.shoppers).abs() <= 0.05 * m.shoppers).all()


def test_approx_body_quantiles_rank_error(spark, odd_dir):
    got = shoppers.approx_body_quantiles(spark, odd_dir).toPandas()
    con = duck(odd_dir)
    rows = con.execute("""
        SELECT s.gender, z.* FROM shoppers s JOIN shopper_sizes z ON s.key = z.userKey
    """).df()
    for _, g in got.iterrows():
        sel = rows[rows.gender.isna()] if g.gender is None else rows[rows.gender == g.gender]
        v = sel[g.measure].dropna()
        v = v[v != 0].sort_values().to_numpy()
        n = len(v)
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            lo = (v < g[col]).sum()
            hi = (v <= g[col]).sum()
            assert g[col] in set(v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1
