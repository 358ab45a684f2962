"""Bad inputs are refused, deep trees are walked whole, and a restart keeps what was final."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from shoplens.operators import hierarchy, logs, sellers
from shoplens.operators import orders as order_reports
from shoplens.operators.base import durable
from shoplens.plans import catalog as catalog_jobs
from shoplens.session import checkpoint_root
from shoplens.sources.sql import run_sql
from shoplens.sources.tables import SCHEMAS, ShopTables, read_table
from shoplens.streaming import runner

T0 = dt.datetime(2024, 5, 1)


@pytest.fixture
def fresh(spark):
    return f"{checkpoint_root(spark)}/strict-{uuid.uuid4().hex}"


@pytest.mark.parametrize("columns", ["id bigint, order_id bigint, product_id bigint, quantity int",
                                     "id int, order_id bigint, product_id bigint, quantity int, price decimal(18,2)",
                                     "id bigint, order_id bigint, product_id bigint, quantity int, price decimal(10,2)"])
def test_files_that_do_not_fit_the_schema_are_refused(spark, fresh, columns):
    spark.createDataFrame([], columns).write.parquet(fresh)
    with pytest.raises(ValueError, match="does not fit"):
        read_table(spark, fresh, SCHEMAS["order_items"])


def test_a_bad_price_fails_the_csv_load(spark, fresh):
    spark.createDataFrame([("S1,n,d,1.50,7",), ("S2,n,d,oops,7",)], "line string").write.text(fresh)
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|oops"):
        catalog_jobs.catalog_csv_load(spark, fresh).count()


@pytest.mark.parametrize("sql", [
    "WITH q AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '{0}' USING parquet SELECT * FROM q",
    "FROM shop_users INSERT OVERWRITE DIRECTORY '{0}' USING parquet SELECT *",
    "EXECUTE IMMEDIATE 'INSERT OVERWRITE DIRECTORY \"{0}\" USING parquet SELECT 1'", "LOAD DATA INPATH '{0}' INTO TABLE t",
    "CACHE TABLE shop_users", "USE other", "ANALYZE TABLE shop_users COMPUTE STATISTICS", "BEGIN SELECT 1; END",
    "SELECT transform(id) USING 'cat' AS a FROM shop_users", "SELECT (SELECT transform(id) USING 'cat' AS a FROM shop_users)",
    "WITH q AS (SELECT transform(id) USING 'cat' AS a FROM shop_users) SELECT a FROM q",
    "DROP VIEW shop_users", "CREATE TABLE t (a int)", "SET a = b", "INSERT INTO shop_users VALUES (1)",
])
def test_only_queries_run(spark, sf0001, fresh, sql):
    with pytest.raises(ValueError, match="only SELECT"):
        run_sql(spark, ShopTables(spark, sf0001), sql.format(fresh))


def test_queries_of_every_form_run(spark, sf0001):
    tables = ShopTables(spark, sf0001)
    for sql in ["SELECT 1 AS a", "WITH q AS (SELECT 1 AS a) SELECT a FROM q", "VALUES (1)", "-- note\n(SELECT 1) UNION ALL SELECT 2",
                "SELECT status, sum(id) OVER w FROM shop_orders TABLESAMPLE (50 PERCENT) WINDOW w AS (ORDER BY id) ORDER BY 1 LIMIT 3 OFFSET 1",
                "SELECT * FROM range(5) AS r(x), LATERAL (SELECT x + 1) y", "FROM shop_orders |> WHERE id > 1 |> AGGREGATE count(*) GROUP BY status",
                "SELECT * FROM VALUES (1, 2) AS t(a, b) UNPIVOT (v FOR n IN (a, b))", "SELECT 1 EXCEPT SELECT 2",
                "SELECT count(*) FROM shop_users u WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = u.id)"]:
        assert run_sql(spark, tables, sql).count() >= 1


def test_user_statistics_can_be_called_in_sql(spark, sf0001):
    tables = ShopTables(spark, sf0001)
    want = {tuple(r) for r in order_reports.user_statistics(tables.shop_orders, tables.shop_users, key="id").collect()}
    got = run_sql(spark, tables, "SELECT u.id, s.* FROM shop_users u, LATERAL user_statistics(u.id) s")
    assert {tuple(r) for r in got.collect()} == want
    one = run_sql(spark, tables, "SELECT :id, * FROM user_statistics(:id)", {"id": 1}).collect()
    assert [tuple(r) for r in one] == [w for w in want if w[0] == 1]
    assert run_sql(spark, tables, "SELECT total_orders, total_spent FROM user_statistics(?)", [-5]).first() == (0, 0)


def test_deep_organizations_keep_their_revenue(spark):
    units = spark.createDataFrame([(i, f"u{i}", "OFFICE", i - 1 or None, True) for i in range(1, 121)], SCHEMAS["org_units"])
    staff = spark.createDataFrame([(9, "n", "e", None, 120, None, "ACTIVE")], SCHEMAS["employees"])
    order = (1, 1, Decimal("50.00"), "COMPLETED", "R", None, T0, 9, None, None)
    rows = {r.unit_id: r for r in hierarchy.org_sales_hierarchy(units, staff, spark.createDataFrame([order], SCHEMAS["shop_orders"])).collect()}
    assert len(rows) == 120 and rows[120].level == 120
    assert rows[1].total_revenue == rows[120].own_revenue == Decimal("50.00")


def test_a_chain_of_a_thousand_levels_takes_ten_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(hierarchy, "durable", lambda df: rounds.append(1) or durable(df))
    # A chain, two loops, what hangs below a loop, and a node whose parent does not exist.
    links = [(i, i - 1 or None) for i in range(1, 1001)] + [(2001, 2003), (2002, 2001), (2003, 2002), (2004, 2001), (2005, 2005), (2006, 9999)]
    nodes = spark.createDataFrame([(i, f"n{i}", up, True) for i, up in links], "id long, name string, parent_id long, is_active boolean")
    tree = {r.id: r for r in hierarchy.walk_tree(nodes, "/").collect()}
    assert sorted(tree) == list(range(1, 1001)) and len(rounds) <= 11
    assert all(r.level == i and r.root_id == 1 and r.path_ids == list(range(1, i + 1)) for i, r in tree.items())
    assert tree[3].path == "n1/n2/n3"
    assert {r.id for r in hierarchy.walk_tree(nodes, "/", max_depth=9).collect()} == set(range(1, 10))
    above = {}
    for i, up in hierarchy.ancestors(nodes.filter("id <= 40 or id > 2000")).collect():
        above.setdefault(i, set()).add(up)
    assert above[40] == set(range(1, 41)) and above[2002] == {2001, 2002, 2003} and above[2004] == {2001, 2002, 2003, 2004}
    assert above[2005] == {2005} and above[2006] == {2006}


def test_final_days_survive_a_run_without_new_rows(spark, fresh):
    days = spark.createDataFrame([("N", dt.date(2024, 5, 1), 3), ("N", dt.date(2024, 6, 1), 1)], "region string, day date, orders long")
    runner.write_final_days(days, dt.datetime(2024, 5, 20), fresh)
    runner.write_final_days(days, None, fresh)
    assert [r.orders for r in runner.read_version(spark, fresh).collect()] == [3]
    runner.write_final_days(days, dt.datetime(2024, 7, 1), fresh)
    assert runner.read_version(spark, fresh).count() == 2


def test_a_waiter_that_also_holds_the_lock_sees_the_other_holder(spark):
    row = lambda i, session, granted, state="active": (i, 1, T0, session, "u", state, "q" * 250, T0 - dt.timedelta(seconds=45 - i), "row", "t", None, "X", granted)
    locks = [row(1, 10, True), row(2, 10, False), row(3, 11, True), row(4, 12, False, "idle"), row(5, 13, True, None)]
    pairs = logs.blocking_pairs(spark.createDataFrame(locks, SCHEMAS["lock_snapshots"])).collect()
    assert [(p.waiting_id, p.blocking_id, p.severity, p.blockers, p.is_head, len(p.waiting_query)) for p in pairs] == [(2, 3, "HIGH", 1, True, 203)]


def test_statements_count_together_whatever_their_values(spark):
    runs = [("SELECT a FROM t WHERE id = 5", 300), ("select a\n from t  where id = $1 -- é", 100), ("select a from t where id = 'x''y'", None),
            ("", 900), (None, 900), ("select 1", 10), ("SELECT b FROM t JOIN s ON t.k = s.k", 150)]
    rows = [(i, T0, q, None if d is None else Decimal(d)) for i, (q, d) in enumerate(runs)]
    found = logs.slow_queries(spark.createDataFrame(rows, SCHEMAS["query_log"])).orderBy("rank").collect()
    assert [(r.query, r.calls, r.mean_ms, r.where_columns, r.join_columns) for r in found] == [
        ("select a from t where id = ?", 2, 200.0, ["id"], []), ("select b from t join s on t.k = s.k", 1, 150.0, [], ["k"]),
    ]


def test_ranking_audit_reports_every_broken_row(spark):
    columns = "seller_id long, name string, region string, total_sales decimal(38,2), transaction_count long, region_rank int, dense_rank int, row_number int, market_share_percent decimal(38,2)"
    good, bad = (1, "a", "R", Decimal(5), 1, 1, 1, 1, Decimal(1)), [(2, "b", "R", Decimal(5), 1, 1, 2, 2, Decimal(1)), (3, "c", "R", Decimal(5), 1, 3, 2, 2, Decimal(1)), (4, "d", "R", Decimal(-5), 1, 4, 4, 4, Decimal(1))]
    assert {r.seller_id for r in sellers.ranking_violations(spark.createDataFrame([good, *bad], columns)).collect()} == {2, 3, 4}


def test_every_file_of_a_table_must_fit(spark, fresh):
    good, bad = SCHEMAS["order_items"], "id int, order_id int, product_id bigint, quantity int, price decimal(10,2)"
    spark.createDataFrame([(1, 1, 1, 1, Decimal("1.00"))], good).coalesce(1).write.parquet(fresh)
    assert read_table(spark, fresh, good).count() == 1
    spark.createDataFrame([(2, 1, 1, 1, Decimal("1.00"))], bad).coalesce(1).write.mode("append").parquet(fresh)
    with pytest.raises(ValueError, match="does not fit"):
        read_table(spark, fresh, good)
