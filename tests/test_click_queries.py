"""Click queries against DuckDB reference SQL, on the small and the odd tables."""

import pytest

from eventide.plans import clicks as q
from tests.compare import assert_same, duck

CASES = [
    (q.parse_timestamp, q.PARSE_TIMESTAMP_SQL),
    (q.rejected_clicks, q.CLICK_REJECTS_SQL),
    (q.click_dates, q.DATE_PARTS_SQL),
    (q.previous_click, q.PREVIOUS_CLICK_SQL),
    (q.click_gap, q.CLICK_GAP_SQL),
    (q.activity_time, q.ACTIVITY_TIME_SQL),
    (q.session_gap_split, q.SESSION_GAP_SPLIT_SQL),
    (q.click_sequence, q.CLICK_SEQUENCE_SQL),
    (q.time_spent_daily, q.TIME_SPENT_DAILY_SQL),
    (q.time_spent_monthly, q.TIME_SPENT_MONTHLY_SQL),
    (q.sessionize, q.SESSIONIZE_SQL),
    (q.sessionize_wide, q.SESSIONIZE_WIDE_SQL),
    (q.session_duration_cap, q.SESSION_DURATION_CAP_SQL),
    (q.session_keys, q.SESSION_KEY_SQL),
    (q.session_ids, q.MD5_ID_SQL),
    (q.session_summary, q.SESSION_SUMMARY_SQL),
]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, fn, sql):
    tables = request.getfixturevalue(which)
    assert_same(fn(spark, tables), duck(tables), sql)
