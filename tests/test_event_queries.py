"""Event-table queries against DuckDB reference SQL."""

import os

import pytest

from eventide.plans import events as q
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [(q.events_time_spent_daily, q.EVENTS_TIME_SPENT_DAILY_SQL),
                                    (q.events_sessionize, q.EVENTS_SESSIONIZE_SQL)])
def test_events_match_reference(spark, data_root, scale, fn, sql):
    tables = os.path.join(data_root, scale)
    assert_same(fn(spark, tables), duck(tables), sql)
