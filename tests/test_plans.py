"""Plan checks: no Python evaluation, bounded dimensions broadcast, narrow reads from the store."""

from __future__ import annotations

import inspect
import re
import tempfile

import pytest

from surveytab.plans import  population
from surveytab.plans.employment import occupation_mix


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_state_names_are_broadcast(spark, small_root):
    df = occupation_mix(spark, small_root)
    df.collect()
    assert "BroadcastHashJoin" in _plan(df)


def _static_plan(spark, df) -> str:
    """The physical plan without adaptive execution, where reused shuffles are visible."""
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
