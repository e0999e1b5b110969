"""Tests for extracting table and column references from SQL text."""

import random
import re

import pytest
from flowatlas.plans import collection
from tests.documents import element, export_a, write_tables
from tests.rows import assert_rows_equal, collect_tuples

# Synthetic statements mapped to their source references (``table`` or ``table:column``) and any ``!problem`` code.
EXPECTED_SQL_REFERENCES = {
    'SELECT a, größe, PHONE#\r\nFROM "Orders" t': "ORDERS ORDERS:A ORDERS:GRÖSSE ORDERS:PHONE#",
    "SELECT a FROM o t WHERE EXISTS (SELECT 1 FROM c x WHERE x.id = t.cid AND b > 0)": "O C O:A O:CID C:ID C:B",
    "select o.a, c.b, z from o left join crm.customer as c on o.k = c.k": (
        "O CRM.CUSTOMER O:A O:K CRM.CUSTOMER:B CRM.CUSTOMER:K :Z"
    ),
    "SELECT x.a FROM one x JOIN two y ON coalesce(x.k, x.j) = y.k, three": "ONE TWO THREE ONE:A ONE:K ONE:J TWO:K",
    "SELECT a FROM one t UNION ALL SELECT t.b FROM two t; SELECT c FROM three": "ONE TWO THREE ONE:A TWO:B THREE:C",
    "WITH r (n) AS (SELECT a FROM one), s AS (SELECT n FROM r) SELECT s.n FROM s": "ONE ONE:A",
    "SELECT d.total FROM (SELECT sum(abs(a)) total FROM one GROUP BY (b)) d": "ONE ONE:A ONE:B",
    "SELECT a AS x, b y, 'FROM fake' z, 1 w /* FROM no */ FROM one -- JOIN never": "ONE ONE:A ONE:B",
    "SELECT TOP 5 a, EXTRACT(YEAR FROM d), CAST(e AS INTEGER) FROM one": "ONE ONE:A ONE:D ONE:E",
    "SELECT CASE WHEN a IS NULL THEN b ELSE 'it''s' END c FROM one ORDER BY d DESC": "ONE ONE:A ONE:B ONE:D",
    'SELECT "t"."a" FROM "s"."t" WHERE b > $$SINCE AND c = ?PORT? AND d = :x': "S.T S.T:A S.T:B S.T:C S.T:D",
    "SELECT one.*, count(*) FROM $$SCHEMA.one WHERE SYSDATE > 1e5": "ONE",
    "INSERT INTO log (a, b) SELECT c, d FROM one": "ONE ONE:C ONE:D",
    "SELECT a FROM one WHERE b IN ("
    + "1, " * 50_000
    + "2) AND c = 1": "ONE ONE:A ONE:B ONE:C",
    "SELECT a FROM one WHERE " + "(" * 3000 + "b" + ")" * 3000: "ONE ONE:A ONE:B",
    "SELECT SUBSTRING(a FROM 1 FOR 2), b FROM customer": "CUSTOMER CUSTOMER:A CUSTOMER:B",
    "SELECT TRIM(BOTH ' ' FROM name), b FROM customer": "CUSTOMER CUSTOMER:NAME CUSTOMER:B",
    "SELECT EXTRACT(QUARTER FROM d), DATEADD(day, 1, e), f::int FROM o": "O O:D O:E O:F",
    "SELECT a FROM o WHERE b IS NOT DISTINCT FROM c AND d > DATE '2024-01-01' - INTERVAL 1 DAY": "O O:A O:B O:C O:D",
    "SELECT [a] FROM [dbo].[Order Details]": "DBO.ORDER_DETAILS DBO.ORDER_DETAILS:A",
    'SELECT `from`, "a""b" FROM `my db`.`t`': 'MY_DB.T MY_DB.T:FROM MY_DB.T:A"B',
    "SELECT o.date, o.first, o.last, o.end, o.x FROM o": "O O:DATE O:FIRST O:LAST O:END O:X",
    "SELECT a FROM db..orders": "DB.ORDERS DB.ORDERS:A",
    "SELECT o.a FROM orders@remote o": "ORDERS@REMOTE ORDERS@REMOTE:A",
    "SELECT o.a FROM orders o WITH (NOLOCK, INDEX(i)), stock (NOLOCK)": "ORDERS STOCK ORDERS:A",
    "SELECT a.x FROM ((a JOIN b USING (k)) LEFT JOIN c ON c.y = 1)": "A B C A:X C:Y :K",
    "SELECT sum(a) OVER (PARTITION BY b ROWS UNBOUNDED PRECEDING) AS s FROM o ORDER BY s NULLS LAST": "O O:A O:B",
    "SELECT keys.NEXTVAL FROM o FETCH FIRST 5 ROWS ONLY FOR UPDATE": "O",
    "WITH o AS (SELECT a FROM o) SELECT b FROM o": "O O:A",
    "WITH r AS (SELECT a FROM o UNION ALL SELECT r.a FROM r) SELECT a FROM r": "O O:A",
    "UPDATE t SET a = b, (c, d) = (SELECT e, f FROM s)": "T S T:B S:E S:F",
    "UPDATE t SET a = 1": "",
    "UPDATE x SET a = b FROM orders x WHERE x.c = 1": "ORDERS ORDERS:B ORDERS:C",
    "DELETE FROM t WHERE a IN (SELECT b FROM s)": "T S T:A S:B",
    "INSERT INTO log (a, b) VALUES (?A?, 2)": "",
    """MERGE INTO tgt t USING src s ON (t.k = s.k) WHEN MATCHED THEN UPDATE SET t.a = s.b, c = 1
       WHEN NOT MATCHED THEN INSERT (k, d) VALUES (s.k, s.e)""": "TGT SRC TGT:K SRC:K SRC:B SRC:E",
    "SELECT a FROM one WHERE (b = 'cut off": "!unclosed_quote",
    "SELECT a FROM (SELECT b FROM one": "!unbalanced_brackets",
    "SELECT o.a, p.b FROM o JOIN $$TABLE p ON 1 = 1": "O O:A !unknown_table",
    "SELECT a FROM sales_$$YEAR": "!unknown_table",
    "SELECT f.a FROM rows_of(1) f": "!unknown_table",
    "SELECT * FROM {oj a LEFT OUTER JOIN ONLY b ON a.k = b.k} FOR UPDATE OF a.x, b.y": "A B A:K B:K A:X B:Y",
    "UPDATE a, b SET a.x = b.y": "B B:Y",
    "DELETE FROM t RETURNING a, b": "T T:A T:B",
    "SELECT sum(a) OVER w FROM t WINDOW w AS (PARTITION BY b), v AS (w ORDER BY c)": "T T:A T:B T:C",
    "SELECT sum(a) OVER (w ORDER BY b), max(c) OVER (ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) FROM t": "T T:A T:B T:C",
    "SELECT a FROM t START WITH b IS NULL CONNECT BY NOCYCLE PRIOR a = b ORDER SIBLINGS BY c": "T T:A T:B T:C",
    "SELECT a FROM t OPTION (HASH JOIN, RECOMPILE)": "T T:A",
    "SELECT a FROM t GROUP BY GROUPING SETS ((a), (b)) FETCH FIRST ROW ONLY": "T T:A T:B",
    "SELECT a FROM t FOR UPDATE SKIP LOCKED; SELECT b FROM u FOR READ ONLY": "T U T:A U:B",
    "SELECT (SELECT a FROM t FOR XML PATH(''), TYPE), b FROM u": "T U T:A U:B",
    "SELECT NEXT VALUE FOR s.ids, f(p => a), b AT TIME ZONE c, d + INTERVAL e DAY FROM t": "T T:A T:B T:C T:D T:E",
    "SELECT interval, siblings, first FROM t WHERE a NOT SIMILAR TO b": "T T:INTERVAL T:SIBLINGS T:FIRST T:A T:B",
    "SELECT a FROM t FOR SYSTEM_TIME AS OF '2020' x, u": "T T:A !unknown_table",
    "SELECT * FROM t CLUSTER BY a, b": "T !unknown_table",
    "SELECT a FROM my-project.sales": "!unknown_table",
    "SELECT a FROM": ":A !unknown_table",
    "CALL refresh(?ID?); SELECT a FROM one": "ONE ONE:A !not_a_query",
    "take it from here": "!not_a_query",
    " ": "",
}


def test_extracts_sql_lineage_with_origin_from_both_dialects(spark, tmp_path):
    def make_transformation(name, attributes):
        attribute_elements = (
            element("TABLEATTRIBUTE", NAME=key, VALUE=value)
            for key, value in attributes.items()
        )
        return element("TRANSFORMATION", *attribute_elements, NAME=name)

    mapping = element(
        "MAPPING",
        make_transformation(
            "read", {"Sql Query": "", "Source Filter": "NOT ISNULL(day)"}
        ),
        make_transformation(
            "lost", {"Source Filter": "x = 1", "Filter Condition": "y = 1"}
        ),
        make_transformation(
            "find",
            {
                "Lookup Sql Override": "SELECT 1 FROM rates",
                "Sql Query": "SELECT 2 FROM rates",
            },
        ),
        make_transformation("call", {"SQL Query": "CALL refresh()"}),
        element(
            "INSTANCE", element("ASSOCIATED_SOURCE_INSTANCE", NAME="src"), NAME="read"
        ),
        element("INSTANCE", NAME="src", TYPE="SOURCE", TRANSFORMATION_NAME="Orders"),
    )
    source = element("anonymousDso", name="Stock", filterCondition="n+%3E+%27a%27")
    transformations_b = element(
        "AbstractTransformation", source, name="read"
    ) + element("AbstractTransformation", name="run", sqlQuery="SELECT 1 FROM jobs")
    tables_dir = write_tables(
        tmp_path,
        exports_a=[export_a(mapping)],
        exports_b=[element("IMX/Mapping/transformations", transformations_b)],
    )
    lineage_df = collection.sql_text_lineage(spark, tables_dir)
    assert_rows_equal(
        collect_tuples(
            lineage_df,
            "dialect",
            "transformation_name",
            "origin",
            "table_name",
            "column_name",
        ),
        [
            ("A", "read", "source_filter", "ORDERS", None),
            ("A", "read", "source_filter", "ORDERS", "DAY"),
            ("A", "lost", "source_filter", None, "X"),
            ("A", "find", "sql_override", "RATES", None),
            ("A", "call", "sql_transformation", None, None),
            ("B", "read", "source_filter", "STOCK", None),
            ("B", "read", "source_filter", "STOCK", "N"),
            ("B", "run", "sql_transformation", "JOBS", None),
        ],
    )
    assert collect_tuples(
        lineage_df.filter("problem IS NOT NULL"), "transformation_name", "problem"
    ) == [("call", "not_a_query")]
