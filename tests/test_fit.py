from fitweave.plans import fit
from tests.conftest import check_against_sql


def test_tee_fit_residuals_matches_sql(spark, mid_dir):
    n = check_against_sql(fit.tee_fit_residuals(spark, mid_dir), mid_dir,
                          fit.TEE_FIT_RESIDUALS_SQL)
    assert n > 0


def test_all_fit_residuals_matches_sql(spark, mid_dir):
    check_against_sql(fit.all_fit_residuals(spark, mid_dir), mid_dir,
                      fit.ALL_FIT_RESIDUALS_SQL)


def test_worn_size_matches_sql(spark, mid_dir):
    check_against_sql(fit.worn_size_matches(spark, mid_dir), mid_dir,
                      fit.WORN_SIZE_MATCHES_SQL)


def test_ease_learning_sql(spark, mid_dir):
    check_against_sql(fit.ease_learning(spark, mid_dir), mid_dir, fit.EASE_LEARNING_SQL)


def test_residual_histograms_sql(spark, mid_dir):
    check_against_sql(fit.residual_histograms(spark, mid_dir), mid_dir,
                      fit.RESIDUAL_HISTOGRAMS_SQL)


def test_wearer_fit_summary_sql(spark, mid_dir):
    check_against_sql(fit.wearer_fit_summary(spark, mid_dir), mid_dir,
                      fit.WEARER_FIT_SUMMARY_SQL)


def test_product_fit_coverage_sql(spark, mid_dir):
    check_against_sql(fit.product_fit_coverage(spark, mid_dir), mid_dir,
                      fit.PRODUCT_FIT_COVERAGE_SQL)


def test_extended_fit_residuals_sql(spark, mid_dir, odd_dir):
    for data_dir in (mid_dir, odd_dir):
        check_against_sql(fit.extended_fit_residuals(spark, data_dir), data_dir,
                          fit.EXTENDED_FIT_RESIDUALS_SQL)
