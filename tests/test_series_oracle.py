"""The series and fixed-order forecasting jobs agree with their reference SQL on the
sf0.01 tables and on the small table with nulls, repeats and odd keys."""

import pytest

from folders import data_dir
from oracle import assert_same_rows, run_sql

from mercato.plans import series_jobs as J
from mercato.plans import series_sql as Q

CASES = [
    (J.daily_family_series, Q.DAILY_FAMILY_SERIES_SQL),
    (J.weekly_family_series, Q.WEEKLY_FAMILY_SERIES_SQL),
    (J.monthly_family_series, Q.MONTHLY_FAMILY_SERIES_SQL),
    (J.daily_series_gap_filled, Q.DAILY_SERIES_GAP_FILLED_SQL),
    (J.zero_sales_days, Q.ZERO_SALES_DAYS_SQL),
    (J.series_eligibility, Q.SERIES_ELIGIBILITY_SQL),
    (J.holdout_split_rows, Q.HOLDOUT_SPLIT_ROWS_SQL),
    (J.series_scalers, Q.SERIES_SCALERS_SQL),
    (J.scaled_training_series, Q.SCALED_TRAINING_SERIES_SQL),
    (J.future_promotion_steps, Q.FUTURE_PROMOTION_STEPS_SQL),
    (J.family_file_names, Q.FAMILY_FILE_NAMES_SQL),
    (J.family_inventory, Q.FAMILY_INVENTORY_SQL),
    (J.ingest_sales_tables, Q.INGEST_SALES_TABLES_SQL),
    (J.family_history, Q.FAMILY_HISTORY_SQL),
    (J.holdout_accuracy_fixed_order, Q.HOLDOUT_ACCURACY_FIXED_ORDER_SQL),
    (J.future_forecast_fixed_order, Q.FUTURE_FORECAST_FIXED_ORDER_SQL),
    (J.store_family_holdout_accuracy, Q.STORE_FAMILY_HOLDOUT_ACCURACY_SQL),
    (J.store_family_future_forecast, Q.STORE_FAMILY_FUTURE_FORECAST_SQL),
    (J.relative_rmse_fixed_order, Q.RELATIVE_RMSE_FIXED_ORDER_SQL),
    (J.rank_families_by_rmse, Q.RANK_FAMILIES_BY_RMSE_SQL),
    (J.recent_history_with_forecast, Q.RECENT_HISTORY_WITH_FORECAST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), run_sql(sql, d), rel=1e-6, abs_=1e-6)
