"""Run a caller's SELECT statement over the shop tables.

The statement runs in Spark's SQL dialect with named (``:name``) or
positional (``?``) parameters bound by Spark, never pasted into the text.
The result schema is whatever Spark derives at run time. Only queries are
accepted: ``spark.sql`` runs commands (DDL, DML, scripts) eagerly, so the
statement is parsed first, and refused unless every node of its plan is one
that queries are made of.

Statements may call ``user_statistics(user)``, a table function with the order
count, spend and mean order of one user: alone with a bound id, or ``LATERAL``
for every row of a table, which Spark plans as one grouped join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.tables import TABLE_NAMES, ShopTables

# Nodes of Spark's parsed plans that read, combine or arrange rows.
QUERY_NODES = {
    "Aggregate", "Distinct", "Except", "Filter", "Generate", "GlobalLimit", "Intersect", "Join", "LateralJoin",
    "LocalLimit", "LocalRelation", "Offset", "OneRowRelation", "PipeOperator", "Pivot", "PlanWithUnresolvedIdentifier",
    "Project", "RelationTimeTravel", "RepartitionByExpression", "Sample", "Sort", "SubqueryAlias", "Union",
    "UnresolvedHaving", "UnresolvedHint", "UnresolvedInlineTable", "UnresolvedRelation", "UnresolvedSubqueryColumnAliases",
    "UnresolvedTVFAliases", "UnresolvedTableValuedFunction", "UnresolvedWith", "Unpivot", "WithWindowDefinition",
}

USER_STATISTICS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION user_statistics(of_user BIGINT)
RETURNS TABLE (total_orders BIGINT, total_spent DECIMAL(38,2), avg_order_value DECIMAL(38,2))
RETURN SELECT count(*), coalesce(sum(total_amount), 0), coalesce(round(sum(total_amount) / count(total_amount), 2), 0)
       FROM shop_orders WHERE user_id = of_user
"""


def _is_query(spark: SparkSession, sql: str) -> bool:
    """Whether the parsed plan, with its subqueries and common table expressions, holds only query nodes."""
    nodes = [spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)]
    while nodes:
        node = nodes.pop()
        if node.getClass().getSimpleName() not in QUERY_NODES:
            return False
        for below in (node.children(), node.innerChildren()):
            nodes += [below.apply(i) for i in range(below.size())]
    return True


def run_sql(spark: SparkSession, tables: ShopTables, sql: str, args=None, names=TABLE_NAMES) -> DataFrame:
    """Register the shop tables as temporary views and run ``sql`` with bound ``args``."""
    if not _is_query(spark, sql):
        raise ValueError("only SELECT statements are accepted")
    tables.register_views(names)
    if "shop_orders" in names:
        spark.sql(USER_STATISTICS_FUNCTION)
    return spark.sql(sql, args=args)
