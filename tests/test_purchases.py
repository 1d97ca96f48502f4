import duckdb
import pytest

from fitweave.operators.purchases import OUTCOMES, predict_fit, train_fit_model
from fitweave.operators.recommend import SHOPPER_DIMS
from fitweave.plans import feed, fit, purchases
from fitweave.session import new_work_path
from tests.conftest import assert_same_rows, check_against_sql, duck, rows_of_duck, rows_of_spark

SQL_CASES = [
    (feed.size_run_gaps, feed.SIZE_RUN_GAPS_SQL),
    (purchases.advice_purchase_accuracy, purchases.ADVICE_PURCHASE_ACCURACY_SQL),
    (purchases.advice_kept_accuracy, purchases.ADVICE_KEPT_ACCURACY_SQL),
    (purchases.collaborative_size_advice, purchases.COLLABORATIVE_SIZE_ADVICE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[job.__name__ for job, _ in SQL_CASES])
def test_jobs_match_sql(spark, mid_dir, odd_dir, job, sql):
    for data_dir in (mid_dir, odd_dir):
        assert check_against_sql(job(spark, data_dir), data_dir, sql) > 0


def test_monthly_ease_is_the_ease_of_each_month_alone(spark, odd_dir):
    con = duck(odd_dir)
    months = con.execute("SELECT DISTINCT date_trunc('month', fetched_at)::DATE FROM size_feed").fetchall()
    want = []
    for (month,) in months:
        con.execute(f"""CREATE OR REPLACE VIEW size_feed AS
            SELECT * FROM read_parquet('{odd_dir}/size_feed.parquet')
            WHERE date_trunc('month', fetched_at) = DATE '{month}'""")
        want += [(month, *row) for row in rows_of_duck(con, fit.EASE_LEARNING_SQL)]
    assert len(months) > 1
    assert_same_rows(rows_of_spark(fit.ease_drift(spark, odd_dir)), want)


def test_fit_model_tells_returned_sizes_apart(spark, mid_dir, odd_dir):
    for data_dir in (mid_dir, odd_dir):
        got = purchases.purchase_fit_model(spark, data_dir).toPandas()
        assert got.purchase_id.is_unique and len(got) > 0
        chances = got[["p_small", "p_fits", "p_big"]]
        assert chances.min().min() >= 0 and (chances.sum(axis=1) - 1).abs().max() < 1e-9
        best = chances.idxmax(axis=1).map({"p_small": "too small", "p_fits": "fits", "p_big": "too big"})
        assert (best == got.prediction).all()
        returned = duckdb.sql(f"""SELECT DISTINCT purchase_id, return_reason
            FROM read_parquet('{data_dir}/purchases.parquet')
            WHERE returned_at IS NOT NULL AND return_reason IN ('too small', 'too big')""").df()
        both = got.merge(returned, on="purchase_id")
        right = (both.p_small > both.p_big) == (both.return_reason == "too small")
        assert len(both) < 100 or right.mean() >= 0.9


ROOM = "purchase_id long, category string, gender string, outcome int, " + ", ".join(
    f"r_{d} double" for d in SHOPPER_DIMS)


@pytest.mark.parametrize("outcomes", [[], [1, 1, 0], [1]])
def test_fit_model_knows_outcomes_that_never_occurred(spark, outcomes):
    """Made-up purchases: none at all, none too big, or only kept ones."""
    folder = new_work_path(spark, "fit_model")
    rows = [(i, "c", "male", o, *[float(o)] * len(SHOPPER_DIMS)) for i, o in enumerate(outcomes)]
    train_fit_model(spark.createDataFrame(rows, ROOM), folder)
    later = spark.createDataFrame([(9, None, "male", None, *[1.0] * len(SHOPPER_DIMS))], ROOM)
    found = predict_fit(later, folder).first()
    assert abs(found.p_small + found.p_fits + found.p_big - 1) < 1e-9
    assert min(found.p_small, found.p_fits, found.p_big) > 0 and found.prediction in OUTCOMES


def test_a_person_with_many_garments_is_paired_in_blocks(spark, odd_dir, monkeypatch):
    """Votes don't depend on the blocks; here they hold two garments."""
    monkeypatch.setattr("fitweave.operators.purchases.PAIRED", 2)
    check_against_sql(purchases.collaborative_size_advice(spark, odd_dir), odd_dir,
                      purchases.COLLABORATIVE_SIZE_ADVICE_SQL)
