from __future__ import annotations

import re
import threading

import pytest

from kitwatch import runtime


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small inputs still exercise partition boundaries."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(autouse=True)
def plans(monkeypatch):
    """Capture the physical plans of staged DataFrames and fail on Cartesian or nested loop joins."""
    captured_plans = []
    original_stored = runtime._stored

    def capture_plan(df, *args):
        # Ignore background threads, which run the queries of other tests.
        if threading.current_thread() is threading.main_thread():
            captured_plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_stored(df, *args)

    monkeypatch.setattr(runtime, "_stored", capture_plan)
    yield captured_plans
    assert not re.findall("Cartesian|NestedLoop", "".join(captured_plans))


@pytest.fixture
def without_python(plans):
    yield
    assert plans and not re.findall("Python|Arrow|Pandas", "".join(plans))
