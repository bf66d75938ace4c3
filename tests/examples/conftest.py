"""Runs a module's ``EXAMPLES`` side by side. Each is a query with (tables, schema, rows)."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from tests.helpers import assert_same_rows
from tests.odd_tables import write_table
from touchline import tables as t
from touchline.scratch import checkpoint


@pytest.fixture(scope="module")
def check_example(request, spark, tmp_path_factory) -> Callable[[Callable], None]:
    examples = request.module.EXAMPLES
    root = tmp_path_factory.mktemp("examples")

    def compute(query):
        for table in (*t.BRONZE_TABLES, *t.DELIVERY_TABLES, t.TEAM_ALIASES):
            write_table(root / query.__name__, table, examples[query][0].get(table, []))
        return checkpoint(query(spark, str(root / query.__name__)))

    selected = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(max_workers=5) as pool:
        queries = (item.callspec.params["query"] for item in selected)
        results = {query: pool.submit(compute, query) for query in queries}

    def check(query):
        (_, schema, expected), result = examples[query], results[query].result()
        assert result.schema.simpleString() == StructType.fromDDL(schema).simpleString()
        assert_same_rows(result, expected)

    return check
