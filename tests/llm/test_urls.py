"""Rules against their definition, and the classifier on addresses it was not trained on."""

import re

from eventide.llm.urls import ALLOW, BLOCK, UNWANTED, UNWANTED_FROM, WANTED, judged, train, unwanted, url_verdicts

WEIGHTS = train([(u, 1) for u in UNWANTED] + [(u, 0) for u in WANTED])


def rule_of(url):
    found = re.search(r"(?s)://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1], found[2]) if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in (*ALLOW, *BLOCK) if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return host, path, max(fits, key=len, default=None)


def test_odd_addresses(spark):
    urls = [None, "", "no scheme.org/", "http://A.Example.ORG/es/x?q#f", "http://example.org", "x://example.org/en/12#a/b", "http://myexample.org/es/", "http://b.com/de/?a://c.org/",
            "http://com/fr/", "http://É.com/de/", "http://h?x/y", "http://org/\nz", "http://example.org/en/2"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] + [(0, None, "again")], "page_id long, url string, host string")
    rows = judged(pages, WEIGHTS).collect()
    assert len(rows) == len(urls) + 1
    for row in rows:
        assert (row.host, row.path, row.rule) == rule_of(urls[row.page_id])
        if row.rule:
            assert row.verdict == ("allow" if row.rule in ALLOW else "block")
    assert rows[0].verdict == "allow" and judged(pages.limit(0), WEIGHTS).count() == 0


def test_unseen_addresses():
    # Invented hosts; none of them is in the labelled table.
    assert all(unwanted(WEIGHTS, h, "/en/77") >= UNWANTED_FROM for h in ("casino-bonus.example.com", "www.cheap-adult.example.net", "spam-tracker.example.org"))
    assert all(unwanted(WEIGHTS, h, "/en/77") < UNWANTED_FROM for h in ("history.example.com", "www.northern.example.net", "x.example.org", ""))


def test_whole_table(spark, odd_dir):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    rows = url_verdicts(spark, odd_dir).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in rows} == {i: rule_of(u) for i, u in urls.items()}
