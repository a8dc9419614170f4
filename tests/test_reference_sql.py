"""Each job with reference SQL agrees with DuckDB over the same tables."""

import decimal
import os

import duckdb
import pytest

from showstats import audience_jobs, history_jobs, host_jobs, jobs, user_jobs

PAIRS = {
    "table_scan": (jobs.table_scan, jobs.TABLE_SCAN_SQL),
    "daily_count": (jobs.daily_count, jobs.DAILY_COUNT_SQL),
    "daily_distinct_count": (jobs.daily_distinct_count, jobs.DAILY_DISTINCT_COUNT_SQL),
    "multi_distinct_agg": (jobs.multi_distinct_agg, jobs.MULTI_DISTINCT_AGG_SQL),
    "null_safe_sum": (jobs.null_safe_sum, jobs.NULL_SAFE_SUM_SQL),
    "first_seen_count": (jobs.first_seen_count, jobs.FIRST_SEEN_COUNT_SQL),
    "cumulative_distinct_count": (jobs.cumulative_distinct_count, jobs.CUMULATIVE_DISTINCT_COUNT_SQL),
    "category_counts": (jobs.category_counts, jobs.CATEGORY_COUNTS_SQL),
    "distinct_keys": (jobs.distinct_keys, jobs.DISTINCT_KEYS_SQL),
    "day_filter": (jobs.day_filter, jobs.DAY_FILTER_SQL),
    "through_day_filter": (jobs.through_day_filter, jobs.THROUGH_DAY_FILTER_SQL),
    "value_predicates": (jobs.value_predicates, jobs.VALUE_PREDICATES_SQL),
    "zero_fill": (jobs.zero_fill_series, jobs.ZERO_FILL_SQL),
    "host_series": (jobs.host_series, jobs.HOST_SERIES_SQL),
    "gift_series": (jobs.gift_series, jobs.GIFT_SERIES_SQL),
    "recharge_series": (jobs.recharge_series, jobs.RECHARGE_SERIES_SQL),
    "user_device_join": (jobs.user_device_join, jobs.USER_DEVICE_JOIN_SQL),
    "interval_containment_join": (jobs.interval_containment_join, jobs.INTERVAL_CONTAINMENT_JOIN_SQL),
    "composite_semi_join": (jobs.composite_semi_join, jobs.COMPOSITE_SEMI_JOIN_SQL),
    "through_day_join": (jobs.through_day_join, jobs.THROUGH_DAY_JOIN_SQL),
    "align_daily_series": (jobs.align_daily_series, jobs.ALIGN_DAILY_SERIES_SQL),
    "ordered_series": (jobs.ordered_series, jobs.ORDERED_SERIES_SQL),
    "new_compere": (jobs.new_compere, jobs.NEW_COMPERE_SQL),
    "active_compere": (jobs.active_compere, jobs.ACTIVE_COMPERE_SQL),
    "total_compere": (jobs.total_compere, jobs.TOTAL_COMPERE_SQL),
    "normal_show": (jobs.normal_show, jobs.NORMAL_SHOW_SQL),
    "paid_show": (jobs.paid_show, jobs.PAID_SHOW_SQL),
    "interactive_show": (jobs.interactive_show, jobs.INTERACTIVE_SHOW_SQL),
    "cheating_dice": (jobs.cheating_dice, jobs.CHEATING_DICE_SQL),
    "qna": (jobs.qna, jobs.QNA_SQL),
    "recipient": (jobs.recipient, jobs.RECIPIENT_SQL),
    "presenter": (jobs.presenter, jobs.PRESENTER_SQL),
    "vcy_received": (jobs.vcy_received, jobs.VCY_RECEIVED_SQL),
    "vfc_received": (jobs.vfc_received, jobs.VFC_RECEIVED_SQL),
    "user_registered": (jobs.user_registered, jobs.USER_REGISTERED_SQL),
    "user_recharged": (jobs.user_recharged, jobs.USER_RECHARGED_SQL),
    "recharged_amount": (jobs.recharged_amount, jobs.RECHARGED_AMOUNT_SQL),
    "day_bucket": (jobs.day_bucket, jobs.DAY_BUCKET_SQL),
    "shifted_day_bucket": (jobs.shifted_day_bucket, jobs.SHIFTED_DAY_BUCKET_SQL),
    "epoch_to_day": (jobs.epoch_to_day_of_users, jobs.EPOCH_TO_DAY_SQL),
    "day_key": (jobs.day_key_of_show_days, jobs.DAY_KEY_SQL),
    "union_logs": (jobs.union_logs, jobs.UNION_LOGS_SQL),
    "parse_log_time": (jobs.parse_log_time, jobs.PARSE_LOG_TIME_SQL),
    "bad_line_quarantine": (jobs.bad_line_quarantine, jobs.BAD_LINE_QUARANTINE_SQL),
    "success_filter": (jobs.success_filter, jobs.SUCCESS_FILTER_SQL),
    "request_prefix_filter": (jobs.request_prefix_filter, jobs.REQUEST_PREFIX_FILTER_SQL),
    "request_regex_filter": (jobs.request_regex_filter, jobs.REQUEST_REGEX_FILTER_SQL),
    "identity_enrichment": (jobs.identity_enrichment, jobs.IDENTITY_ENRICHMENT_SQL),
    "auth_events": (jobs.auth_events, jobs.AUTH_EVENTS_SQL),
    "auth_series": (jobs.auth_series, jobs.AUTH_SERIES_SQL),
    "second_log_day": (jobs.second_log_day, jobs.SECOND_LOG_DAY_SQL),
    "trim_partial_day": (jobs.trim_partial_day, jobs.TRIM_PARTIAL_DAY_SQL),
    "user_logined": (jobs.user_logined, jobs.USER_LOGINED_SQL),
    "dau": (jobs.dau, jobs.DAU_SQL),
    "history_report": (jobs.history_report, jobs.HISTORY_REPORT_SQL),
    "json_field": (jobs.json_field, jobs.JSON_FIELD_SQL),
    "exclusion_filter": (jobs.exclusion_filter, jobs.EXCLUSION_FILTER_SQL),
    "total_user": (jobs.total_user, jobs.TOTAL_USER_SQL),
    "log_day_scan": (jobs.log_day_scan, jobs.LOG_DAY_SCAN_SQL),
    "host_retention": (host_jobs.host_retention, host_jobs.HOST_RETENTION_SQL),
    "gift_per_show": (host_jobs.gift_per_show, host_jobs.GIFT_PER_SHOW_SQL),
    "host_monthly_statement": (host_jobs.host_monthly_statement, host_jobs.HOST_MONTHLY_STATEMENT_SQL),
    "access_log_table_metrics": (user_jobs.access_log_table_metrics, user_jobs.ACCESS_LOG_TABLE_METRICS_SQL),
    "rolling_active_users": (user_jobs.rolling_active_users, user_jobs.ROLLING_ACTIVE_USERS_SQL),
    "active_user_conversion": (user_jobs.active_user_conversion, user_jobs.ACTIVE_USER_CONVERSION_SQL),
    "log_coverage": (user_jobs.log_coverage, user_jobs.LOG_COVERAGE_SQL),
    "full_history_report": (history_jobs.full_history_report, history_jobs.FULL_HISTORY_REPORT_SQL),
    "statistics_reconciliation": (history_jobs.statistics_reconciliation, history_jobs.STATISTICS_RECONCILIATION_SQL),
    "gift_show_credit": (host_jobs.gift_show_credit, host_jobs.GIFT_SHOW_CREDIT_SQL),
    "rooms_on_air_peak": (host_jobs.rooms_on_air_peak, host_jobs.ROOMS_ON_AIR_PEAK_SQL),
    "heavy_clients": (audience_jobs.heavy_clients, audience_jobs.HEAVY_CLIENTS_SQL),
    "new_user_funnel": (audience_jobs.new_user_funnel, audience_jobs.NEW_USER_FUNNEL_SQL),
    "payer_cohort_value": (audience_jobs.payer_cohort_value, audience_jobs.PAYER_COHORT_VALUE_SQL),
}

TABLES = ["live_histories", "game_bonus_stats", "income_log", "payment_history", "users", "device", "access_lines"]


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value else "0"
    if isinstance(value, dict):
        value = value.values()
    elif not isinstance(value, (list, tuple)):
        return value
    return tuple(_norm(v) for v in value)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, folder, name):
    path, con = folder
    job, sql = PAIRS[name]
    got = [_norm(r) for r in job(spark, path).collect()]
    want = [_norm(r) for r in con.sql(sql).fetchall()]
    if name == "ordered_series":
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)
