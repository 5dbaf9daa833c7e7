"""Typed JSON records, event bodies and the batch/stream click difference."""

from pyspark.sql import functions as F

from eventide.functions.records import with_record
from eventide.operators.relational import symmetric_difference
from eventide.plans.hub import decode_body, hub_clicks
from eventide.plans.messages import accepted_records, parse_messages, rejected_records

# Made-up message values for the test, including deliberately broken ones.
VALUES = [
    (0, b'{"Name": "Ann", "Age": 30, "Salary": "100"}'),
    (1, b'{"Name": "Bob", "Age": "30", "Salary": "5"}'),
    (2, b'{"name": "carl", "Age": 41, "extra": true}'),
    (3, b'{"Name": "Dee", "Age": 3000000000}'),
    (4, b'{"Name": "Eve", "Age": null}'),
    (5, b'{"Name": "Fay", "Age": 2'),
    (6, b'{"Name": "\xff\xfe", "Age": 1}'),
    (7, None),
    (8, b'{"Name": 7, "Age": 7}'),
    (9, b'{"Name": "Gus", "Age": 30.5}'),
    (10, b'[1, 2]'),
    (11, b'{"Name": "J\\u00fcrgen", "Age": 5, "Salary": null}'),
]


def _messages(spark):
    return spark.createDataFrame([(0, off, v) for off, v in VALUES], "partition int, offset long, value binary")


def test_record_parsing_rules(spark):
    got = {r["offset"]: r for r in parse_messages(_messages(spark)).collect()}
    assert (got[0].Name, got[0].Age, got[0].Salary, got[0].is_corrupt) == ("Ann", 30, "100", False)
    assert (got[1].Name, got[1].Age, got[1].is_corrupt) == ("Bob", None, True)
    assert (got[2].Name, got[2].Age, got[2].is_corrupt, got[2].reason) == (None, 41, False, "missing_name")
    assert (got[3].Age, got[3].is_corrupt) == (None, True)
    assert (got[4].Name, got[4].Age, got[4].is_corrupt) == ("Eve", None, False)
    assert (got[5].Name, got[5].is_corrupt) == (None, True)
    assert (got[6].Name, got[6].is_corrupt) == (None, True)
    assert (got[7].Name, got[7].is_corrupt, got[7].reason) == (None, False, "null_value")
    assert (got[8].Name, got[8].Age, got[8].is_corrupt) == (None, 7, True)
    assert (got[9].Age, got[9].is_corrupt) == (None, True)
    assert (got[10].Name, got[10].is_corrupt) == (None, True)
    assert (got[11].Name, got[11].Salary, got[11].reason) == ("Jürgen", None, None)


def test_text_behind_the_value_is_corrupt(spark):
    # Made-up values: one object with something behind it, and one without.
    texts = ['{"Name": "a"}]', '{"Name": "a"}],[1', '{"Name": "a"}}', '{"Name": "a"}, {"Name": "b"}', '{"Name": "a"},1]', ' {"Name": "a"}\n']
    rows = with_record(spark.createDataFrame([(t,) for t in texts], "t string"), "t", {"Name": "string"}).collect()
    assert [r.is_corrupt for r in rows] == [True] * 5 + [False] and [r.Name for r in rows] == [None] * 5 + ["a"]


def test_json_is_parsed_once(spark, sf_small):
    plan = hub_clicks(spark.read.parquet(f"{sf_small}/hub_events.parquet")).dropna()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_accepted_and_rejected_partition_the_input(spark):
    parsed = parse_messages(_messages(spark))
    good = {r.offset for r in accepted_records(parsed).collect()}
    bad = {r.offset: r.reason for r in rejected_records(parsed).collect()}
    assert good == {0, 4, 11}
    assert not good & set(bad) and len(good) + len(bad) == len(VALUES)
    assert bad[7] == "null_value" and bad[2] == "missing_name" and bad[1] == "corrupt"


def test_decode_keeps_invalid_bytes(spark):
    df = spark.createDataFrame([(b"ok", "0"), (b"\xff\xfe", "1"), (None, "2")], "body binary, partition string")
    rows = {r.partition: r.Body for r in decode_body(df).collect()}
    assert rows["0"] == "ok" and rows["2"] is None
    assert rows["1"] is not None and rows["1"].encode("utf-8", "surrogateescape") != b""


def test_symmetric_difference_against_python(spark, sf_small):
    batch = spark.read.parquet(f"{sf_small}/clickstream.parquet").select("user_id", "click_ts").dropna()
    stream = hub_clicks(spark.read.parquet(f"{sf_small}/hub_events.parquet")).select("user_id", "click_ts").dropna()
    got = {tuple(r) for r in symmetric_difference(batch, stream, "batch_only", "stream_only").collect()}
    b = {tuple(r) for r in batch.collect()}
    s = {tuple(r) for r in stream.collect()}
    want = {("batch_only", *x) for x in b - s} | {("stream_only", *x) for x in s - b}
    assert got == want


def test_hub_clicks_need_string_fields(spark):
    # Made-up event bodies for the test.
    bodies = [b'{"user_id": "U1", "click_ts": "2025-02-01 00:00:00"}', b'{"user_id": 5, "click_ts": "x"}',
              b"plain text", None]
    df = spark.createDataFrame([(b,) for b in bodies], "body binary")
    rows = hub_clicks(df).select("user_id", "click_ts").collect()
    assert [tuple(r) for r in rows] == [("U1", "2025-02-01 00:00:00"), (None, "x"), (None, None), (None, None)]
    assert F is not None
