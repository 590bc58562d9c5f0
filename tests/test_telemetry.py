"""Telemetry queries against their SQL statements, on the sf0.01 tables."""

import pytest

from gamelens.plans import telemetry as P
from tests.conftest import assert_same_rows, spark_pdf

CASES = [
    ("fact_api_calls", P.fact_api_calls, P.FACT_API_CALLS_SQL),
    ("mart_api_reliability_daily", P.mart_api_reliability_daily, P.MART_API_RELIABILITY_DAILY_SQL),
    ("api_calls_hourly", P.api_calls_hourly, P.API_CALLS_HOURLY_SQL),
    ("api_calls_daily", P.api_calls_daily, P.API_CALLS_DAILY_SQL),
    ("source_reliability", P.source_reliability, P.SOURCE_RELIABILITY_SQL),
    ("source_daily_performance", P.source_daily_performance, P.SOURCE_DAILY_PERFORMANCE_SQL),
    ("action_distribution", P.action_distribution, P.ACTION_DISTRIBUTION_SQL),
    ("calls_by_action", P.calls_by_action, P.CALLS_BY_ACTION_SQL),
    ("errors_by_status", P.errors_by_status, P.ERRORS_BY_STATUS_SQL),
    ("recent_traffic", P.recent_traffic, P.RECENT_TRAFFIC_SQL),
    ("dim_api_action", P.dim_api_action, P.DIM_API_ACTION_SQL),
    ("dim_date", P.dim_date, P.DIM_DATE_SQL),
    ("key_responses", P.key_responses, P.KEY_RESPONSES_SQL),
    ("archive_responses", P.archive_responses, P.ARCHIVE_RESPONSES_SQL),
    ("export_api_calls", P.export_api_calls, P.EXPORT_API_CALLS_SQL),
    ("rebuild_minute_metrics", P.rebuild_minute_metrics, P.REBUILD_MINUTE_METRICS_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, plan, sql):
    assert_same_rows(spark_pdf(plan(spark, sf_dir)), duck.sql(sql).df())
