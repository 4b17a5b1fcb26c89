"""Each query with a SQL restatement must equal it on the sample and odd tables."""

import pytest

from tests.compare import assert_same, duck
from tillroll.operators import sql_statements
from tillroll.plans import jobs, legacy, reports, streams
from tillroll.streaming import sql_statements as stream_sql_statements

STATEMENTS = {**sql_statements(), **stream_sql_statements()}


def _runner(name):
    for module, suffix in ((reports, "_report"), (jobs, "_job"), (legacy, "_job"), (streams, "_job")):
        if hasattr(module, name + suffix):
            return getattr(module, name + suffix)
    raise KeyError(name)


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_equals_sql(spark, request, where, name):
    root = request.getfixturevalue(where)
    assert_same(_runner(name)(spark, root), duck(root), STATEMENTS[name])
