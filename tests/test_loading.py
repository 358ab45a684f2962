"""Rows load when they and their parents keep every constraint."""

from pyspark.sql import functions as F

from shoplens.operators import loading
from shoplens.operators.loading import Constraints, load_constrained


def rules():
    return {"parents": Constraints({"23514": F.col("size") < 0}), "children": Constraints(parents={"first": "parents", "second": "parents"})}


def family(spark, children):
    parents = spark.createDataFrame([(1, 5), (2, -1), (3, None), (None, 5)], "id bigint, size int")
    return {"parents": parents, "children": spark.createDataFrame(children, "id bigint, first bigint, second bigint, note string")}


def test_missing_ids_and_parents(spark):
    """A row without an id is judged like any other, NULL names no parent, and copies count once."""
    children = [(1, 1, 3, "a"), (2, 1, 2, "b"), (2, 1, 2, "b"), (3, None, None, None), (4, 9, 2, "d"), (None, 9, 1, "e"), (5, None, 9, "f")]
    loaded, refused = load_constrained(family(spark, children), rules())
    assert sorted(map(tuple, loaded["children"].collect())) == [(1, 1, 3, "a"), (3, None, None, None)]
    assert sorted(map(str, map(tuple, refused.collect()))) == sorted(map(str, [
        ("parents", 2, "23514"), ("children", 2, "23503"), ("children", 4, "23503"), ("children", None, "23503"), ("children", 5, "23503")]))


def test_only_ids_are_sent_to_the_parents(spark, monkeypatch):
    plans = []
    durable = loading.durable
    monkeypatch.setattr(loading, "durable", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or durable(df))
    load_constrained(family(spark, [(1, 1, 1, "a")]), rules())
    joins = [line for line in plans[-1].splitlines() if "Join LeftOuter" in line]
    assert len(joins) == 2 and not any("first#" in line or "second#" in line for line in joins)
