"""Plan shape of the flagship: built-in expressions only, no Cartesian products, pruned scans."""

from __future__ import annotations

from roadtrace.operators import edges as E
from roadtrace.operators import standardize as S
from roadtrace.plans.context import Context

from .conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_edge_aggregation_plan(spark):
    ctx = Context(spark, data_dir("sf0.001"))
    plan = plan_text(E.edge_metadata(ctx.matched(), ctx.edges()))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def test_standardize_reads_only_the_needed_columns(spark):
    d = data_dir("sf0.001")
    ctx = Context(spark, d)
    pts = S.standardize_uploads(ctx.table("pings"), ctx.table("uploads")).points
    plan = plan_text(pts)
    assert "driving_mode" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "Exchange hashpartitioning" not in plan
