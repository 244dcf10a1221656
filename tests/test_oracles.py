"""Each job against an independently written DuckDB statement of the same result."""

import pytest

from orderlens import jobs
from orderlens.plans import analytics_sql, features_sql, operations_sql, profiling_sql
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [(m, name[: -len("_SQL")].lower()) for m in (features_sql, analytics_sql, profiling_sql, operations_sql)
         for name in dir(m) if name.endswith("_SQL") and not name.startswith("_")
         and hasattr(jobs, name[: -len("_SQL")].lower())]

# The slowest profiles are checked on one data set only.
HEAVY = {"correlation_matrix", "clipped_histograms", "decile_target_rate", "describe_features"}


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql_sf001(spark, sf001, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    actual = getattr(jobs, name)(spark, sf001).toPandas()
    expected = duck(sf001).execute(sql).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("module,name", [c for c in CASES if c[1] not in HEAVY], ids=[n for _, n in CASES if n not in HEAVY])
def test_job_matches_sql_odd_rows(spark, odd, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    actual = getattr(jobs, name)(spark, odd).toPandas()
    expected = duck(odd).execute(sql).df()
    assert_same_rows(actual, expected)


def test_review_delay_regression_fits_match_sql(spark, sf001):
    actual = jobs.review_delay_regression(spark, sf001).drop("p_value").toPandas()
    expected = duck(sf001).execute(analytics_sql.REVIEW_DELAY_FITS_SQL).df()
    assert_same_rows(actual, expected, rtol=1e-7)
    p = jobs.review_delay_regression(spark, sf001).toPandas()["p_value"]
    assert ((p >= 0) & (p <= 1)).all()
