"""Names found in SQL texts, against a direct search."""

import re

import pytest

from tessera.operators import sql_names


def occurs(name, sql):
    code = re.sub(r"(?s)--[^\n]*|/\*.*?(?:\*/|\Z)|'[^']*(?:'|\Z)", " ", sql)
    return re.search(rf"(?<!\w){re.escape(name)}(?!\w)", code, re.I) is not None


def test_names_in_statements(spark):
    """Names with spaces, dots and signs; comments and quoted text do not count."""
    names = ["orders", "order items", "sales.orders", "a$b", "2024 plan", "x", "été", "$", "order", "it's", "back\\slash", "", "A-1"]
    statements = [
        "SELECT x FROM Orders", "select 'orders' from order items", "-- orders\nselect \"sales.orders\".x", "/* x\norders */ select a$b",
        "select 'it''s x' , 2024 plan", "select orders_x, xorders, x1, ÉTÉ", "select $ from t", "'open x", "/* open x", "select it's x",
        "back\\slash a-1", "order--items\norder\nitems", "", "order  items order items2", "x-- 'a\nfrom orders -- it's\n, order"]
    left = spark.createDataFrame([(p, 10 * p + i, s) for p in (1, 2) for i, s in enumerate(statements)],
                                 "project_id long, statement_id long, sql string").where("project_id = 1")
    right = spark.createDataFrame([(p, n) for p in (1, 3) for n in names + ["ORDERS"]], "project_id long, name string")
    got = sorted((r.statement_id - 10, r.name) for r in sql_names.mentioned_names(left, right).collect())
    assert got == sorted((i, n.lower()) for i, s in enumerate(statements) for n in names if n and occurs(n, s))
