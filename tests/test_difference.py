from eventide.operators.relational import symmetric_difference


def test_difference_in_a_given_number_of_tasks(spark):
    a = spark.createDataFrame([("u", "1"), ("u", "1"), ("v", "2"), ("w", None)], "user_id string, click_ts string")
    b = spark.createDataFrame([("v", "2"), ("x", "3"), ("x", "3"), ("w", None)], "user_id string, click_ts string")
    expected = {("a", "u", "1"), ("b", "x", "3")}
    for tasks in (None, 13):
        found = symmetric_difference(a, b, "a", "b", tasks=tasks)
        assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert found.rdd.getNumPartitions() == 13
