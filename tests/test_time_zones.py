"""Time-dependent queries give the same rows whatever the session time zone."""

import pytest

from tessera.plans import log_queries as lq
from tessera.plans import semantic_queries as sq
from tessera.plans import workload_queries as wq
from tessera.streaming import jobs
from tests.compare import assert_same, data_dir

CASES = [(sq.order_metric_by_grain, sq.ORDER_METRIC_BY_GRAIN_SQL),
         (sq.cumulative_order_total, sq.CUMULATIVE_ORDER_TOTAL_SQL),
         (wq.orders_in_last_months, wq.ORDERS_IN_LAST_MONTHS_SQL),
         (wq.weekly_events, wq.WEEKLY_EVENTS_SQL),
         (wq.recent_event_slice, wq.RECENT_EVENT_SLICE_SQL),
         (lq.api_log_page, lq.API_LOG_PAGE_SQL),
         (lq.time_unit_buckets, lq.TIME_UNIT_BUCKETS_SQL),
         (jobs.dashboard_refresh_stream, jobs.HOURLY_EVENT_METRIC_SQL)]


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_same_rows_in_any_zone(spark, zone, fn, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same(fn(spark, data_dir("sf0.001")), sql, data_dir("sf0.001"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
