"""Join queries against DuckDB reference SQL."""

import os

import pytest

from eventide.plans import people as q
from tests.compare import assert_same, duck

CASES = [(q.persons_with_programs, q.JOIN_INNER_SQL), (q.persons_programs_full, q.JOIN_FULL_OUTER_SQL),
         (q.persons_join_using, q.JOIN_USING_SQL), (q.persons_join_drop_key, q.JOIN_DROP_DUPLICATE_KEY_SQL),
         (q.person_statuses, q.EXPLODE_ARRAY_SQL), (q.person_status_names, q.PERSON_STATUS_JOIN_SQL)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_joins_match_reference(spark, data_root, scale, fn, sql):
    tables = os.path.join(data_root, scale)
    assert_same(fn(spark, tables), duck(tables), sql)


def test_join_columns_are_unique(spark, sf_small):
    for fn, _ in CASES:
        cols = fn(spark, sf_small).columns
        assert len(cols) == len(set(cols)), fn.__name__
