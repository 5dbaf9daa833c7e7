"""Page, funnel, cohort and concurrency reports against plain Python over the same rows."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from eventide.plans import users

EPOCH = dt.datetime(1970, 1, 1)


def seconds(text):
    try:
        t = dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return int((t - EPOCH).total_seconds()) if len(text) == 19 else None


def sessions_of(events):
    """Events (user, t, rest...) sorted per user and cut into sessions."""
    result, last = [], None
    for e in sorted(events, key=lambda e: e[:3]):
        new = last is None or last[0] != e[0] or e[1] - last[1] >= 3600 or e[1] - result[-1][0][1] >= 7200
        result.append([e]) if new else result[-1].append(e)
        last = e
    return result


@pytest.fixture(scope="module")
def events(spark, odd_dir):
    rows = {r.event_id: r for r in spark.read.parquet(f"{odd_dir}/page_events.parquet").collect()}.values()
    return [(r.user_id, seconds(r.click_ts), r.event_id, r.page, r.event_type) for r in rows if r.user_id is not None and seconds(r.click_ts) is not None]


@pytest.fixture(scope="module")
def clicks(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/clickstream.parquet").collect()
    return sorted({(r.user_id, seconds(r.click_ts), 0) for r in rows if r.user_id is not None and seconds(r.click_ts) is not None})


def test_user_reports(spark, odd_dir, clicks):
    days = defaultdict(set)
    for user, t, _ in clicks:
        days[user].add((EPOCH + dt.timedelta(seconds=t)).date())
    rolling = {r.activity_date: (r.wau, r.mau, r.new_users) for r in users.active_users_rolling(spark, odd_dir).collect()}
    assert rolling == {d: (*(sum(any(0 <= (d - x).days < n for x in own) for own in days.values()) for n in (7, 30)), sum(min(own) == d for own in days.values()))
                       for d in set().union(*days.values())}
    cohorts, sizes = Counter(), Counter()
    for own in days.values():
        weeks = {d - dt.timedelta(days=d.weekday()) for d in own}
        sizes[min(weeks)] += 1
        cohorts.update((min(weeks), (w - min(weeks)).days // 7) for w in weeks)
    found = {(r.cohort_week, r.week_number): (r.active_users, r.cohort_size, r.retention) for r in users.user_retention(spark, odd_dir).collect()}
    assert found == {k: (n, sizes[k[0]], n / sizes[k[0]]) for k, n in cohorts.items()}


def test_concurrency(spark, odd_dir, clicks):
    opened, at = Counter(), Counter()
    for s in sessions_of(clicks):
        opened.update(range(s[0][1] // 3600, s[-1][1] // 3600 + 1))
        at.update(range(s[0][1], s[-1][1] + 1))
    peak = Counter()
    for t, n in at.items():
        peak[t // 3600] = max(peak[t // 3600], n)
    found = {r.h: (r.sessions_open, r.peak_sessions) for r in users.session_concurrency(spark, odd_dir).selectExpr("*", "unix_seconds(hour_start) div 3600 as h").collect()}
    assert found == {h: (n, peak[h]) for h, n in opened.items()}
