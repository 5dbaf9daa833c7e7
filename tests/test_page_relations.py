"""Related pages and purchase credit against plain Python over the same rows."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from eventide.plans import page_relations
from tests.test_pages_and_users import seconds, sessions_of


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def table(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    rows = {r.event_id: r for r in spark.read.parquet(f"{folder}/page_events.parquet").collect()}.values()
    return folder, [(r.user_id, seconds(r.click_ts), r.event_id, r.page, r.event_type) for r in rows if r.user_id is not None and seconds(r.click_ts) is not None]


def related(events, most, least):
    single, both = Counter(), Counter()
    for s in sessions_of([e for e in events if e[3] is not None]):
        pages = sorted({e[3] for e in s})
        single.update(pages)
        both.update(combinations(pages, 2))
    found = defaultdict(list)
    for (a, b), n in both.items():
        if n >= least:
            for x, y in ((a, b), (b, a)):
                found[x].append((-n / (single[a] + single[b] - n), -n, y))
    return {(p, k): (y, -n, -s) for p, others in found.items() for k, (s, n, y) in enumerate(sorted(others)[:most], 1)}


def credit(events, within):
    purchases, shares, users = Counter(), Counter(), defaultdict(list)
    for e in sorted(events, key=lambda e: e[:3]):
        users[e[0]].append(e)
    for own in users.values():
        for i, e in enumerate(own):
            if e[4] == "purchase":
                pages = [v[3] for v in own[:i] if v[4] == "view" and v[3] is not None and e[1] - v[1] <= within] or [None]
                purchases.update(set(pages))
                for p in pages:
                    shares[p] += Fraction(1, len(pages))
    return {p: (n, pytest.approx(float(shares[p]), rel=1e-9)) for p, n in purchases.items()}


def test_related_pages(spark, table):
    folder, events = table
    found = {(r.page, r["rank"]): (r.related_page, r.shared_sessions, r.similarity) for r in page_relations.related_pages_job(spark, folder).collect()}
    assert found == related(events, 10, 5)


def test_purchase_credit(spark, table):
    folder, events = table
    assert {r.page: (r.purchases, r.credit) for r in page_relations.purchase_attribution_job(spark, folder).collect()} == credit(events, 604800)


def test_purchase_credit_at_the_edges(spark):
    rows = [("a", 0, 1, "/x", "view"), ("a", 5, 2, "/x", "view"), ("a", 10, 3, "/buy", "purchase"), ("a", 10, 4, "/y", "view"), ("a", 15, 5, None, "purchase"),
            ("a", 20, 6, "/buy", "purchase"), ("a", 21, 7, "/buy", "purchase"), ("a", 22, 8, None, "view"), ("b", 3, 9, "/x", "view"), ("c", 1, 10, "/x", "purchase"),
            ("a", 200000, 11, "/x", "view"), ("a", 200010, 12, "/x", "purchase"), ("a", 200011, 13, "/x", "purchase")]
    frame = spark.createDataFrame(rows, "user_id string, t long, event_id long, page string, event_type string")
    assert {r.page: (r.purchases, r.credit) for r in page_relations.purchase_credit(frame, within=10).collect()} == credit(rows, 10)
    assert page_relations.purchase_credit(frame.limit(0)).count() == 0


def test_no_step_computes_the_ones_before_it_again(spark, sf_small, monkeypatch):
    scans, stored = [], page_relations.stored

    def seen(table):
        scans.append(table._jdf.queryExecution().executedPlan().toString().count("FileScan"))
        return stored(table)

    monkeypatch.setattr(page_relations, "stored", seen)
    page_relations.purchase_attribution_job(spark, sf_small)
    assert max(scans) <= 8, scans
