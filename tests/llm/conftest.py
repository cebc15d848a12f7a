import re

import pytest


@pytest.fixture
def assert_native(stored_plans):
    """Assert that neither a result nor its materialized intermediates use a Python UDF or a cross join."""

    def assert_native_plans(df):
        plans = "\n".join(
            [*stored_plans, df._jdf.queryExecution().executedPlan().toString()]
        )
        assert not re.search("EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plans)

    return assert_native_plans
