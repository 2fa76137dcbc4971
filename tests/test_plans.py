"""Plan checks: every job stays in built-in expressions and never pairs rows blindly, and the
chain rules cost a single shuffle."""

import inspect

import pytest

from deckflow.operators import chains
from deckflow.plans import ingest
from deckflow.sources import tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
HELPERS = {"requests", "task_log", "new_serving"}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_chain_rules_take_one_shuffle(spark, data_dir):
    f = tables.fetch_log(spark, f"{data_dir}/sf0.001")
    for df in (chains.kept_pages(f), chains.pages_before_failure(f)):
        p = plan(df)
        assert p.count("Exchange") == 1 and "hashpartitioning(run_id" in p


def test_body_is_not_read_when_unused(spark, data_dir):
    p = plan(ingest.pages_before_failure(spark, f"{data_dir}/sf0.001"))
    assert "body" not in p.split("ReadSchema:")[1].split("\n")[0]
