"""Tests for SQL expressions on text, arrays, dates and graphs stored in a single row."""

import random
from datetime import date

import pytest

from flowatlas.functions import arrays, dates, graphs, text
from flowatlas.nested import with_columns_once, unnest
from tests.model.corpus import group, hops_from
from tests.rows import collect_tuples


def evaluate(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "x string").coalesce(1)
    return dict(collect_tuples(df.selectExpr("x", expression)))


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (text.text_before("x", "="), {"a = b=c": "a ", "=b": "", "ab": "", "": ""}),
        (
            text.text_after("x", "%2F"),
            {"t%2Fdate%2Ftime": "date%2Ftime", "int": "int", "%2F": ""},
        ),
        (
            text.first_word("x"),
            {
                "Source Qualifier": "Source",
                "C Procedure": "C Procedure",
                "ab c": "ab",
                "A": "A",
            },
        ),
        (
            text.truncate_with_ellipsis("x", 5),
            {"12345": "12345", "😀23456": "😀2...", "": ""},
        ),
        (
            text.form_decode("x"),
            {"a+%3D+%C3%A9": "a = é", "%ef%bf%bd+": "\N{REPLACEMENT CHARACTER} "},
        ),
        (text.form_decode("x"), {"5%+a": "5%+a", "%FF+a": "%FF+a", "%+1+a": "%+1+a"}),
        (
            text.words("x"),
            {
                "f(größe, 'a''b') || 名_1'open": ["f", "größe", "名_1"],
                "a'x'b a": ["a", "b"],
            },
        ),
        (
            text.extract_function_names("x"),
            {"IIF (f\r\n(a), 'g(b)', f())": ["IIF", "f", "f"], "a 'x' (b)": []},
        ),
        (arrays.key_part(arrays.compound_key("'a'", "x"), 2), {"": "", "b,c": "b,c"}),
        (
            dates.utc_date("timestamp(x)"),
            {"1969-12-31 23:59:59.9Z": date(1969, 12, 31)},
        ),
    ],
)
def test_scalar_expression(spark, expression, expected):
    assert evaluate(spark, expression, [*expected, None]) == {**expected, None: None}


def test_literal_round_trips_through_sql_parser(spark):
    value = "it's \\d \\% \\u0041 \" \n 😀"
    assert spark.range(1).selectExpr(text.literal(value)).first()[0] == value


def test_iterate_stops_at_condition_or_limit(spark):
    counter_expr = arrays.iterate("0", "state + 1", until="state = 21", limit="int(id)")
    assert collect_tuples(spark.range(40).selectExpr(counter_expr)) == [
        (min(limit, 21),) for limit in range(40)
    ]


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_index_lookup_returns_distinct_values_per_key(spark, size):
    rng = random.Random(size)
    keys = [None, "", *map(str, range(size // 3))]
    pairs = [(rng.choice(keys), rng.randrange(4)) for _ in range(size)]
    df = spark.createDataFrame(
        [(pairs, keys)], "pairs array<struct<k: string, v: int>>, keys array<string>"
    )
    indexed_df = with_columns_once(df, index=arrays.index_by("pairs", "k", value="v"))
    actual, key_count = indexed_df.selectExpr(
        f"transform(keys, k -> {arrays.lookup('index', 'k')})",
        arrays.key_count("index"),
    ).first()
    expected = {
        key: sorted(set(values))
        for key, values in group(pairs).items()
        if key is not None
    }
    assert (actual, key_count) == ([expected.get(key) for key in keys], len(expected))


def test_shortest_distances_match_reference_on_random_graphs(spark):
    rng = random.Random(1)
    edge_lists = [
        [(str(rng.randrange(n)), str(rng.randrange(n))) for _ in range(2 * n)]
        for n in range(40)
    ]
    edge_lists.append([(str(n), str(n + 1)) for n in range(300)])
    df = spark.createDataFrame(
        [(edges,) for edges in edge_lists],
        "edges array<struct<src: string, dst: string>>",
    )
    distances_df = with_columns_once(
        df, next_nodes=graphs.successors("edges")
    ).selectExpr(
        graphs.shortest_distances("next_nodes", "array('0', '1')"),
        graphs.shortest_distances("next_nodes", "array('0', '1')", 2),
    )
    for edges, (unlimited, limited) in zip(
        edge_lists, distances_df.collect(), strict=True
    ):
        assert unlimited == hops_from(edges, ["0", "1"])
        assert limited == {node: hops for node, hops in unlimited.items() if hops <= 2}


def test_longest_distances_exclude_cycles_and_their_descendants(spark):
    edges = [tuple(pair) for pair in "ab bc ac cd xy yx yz az".split()]
    df = spark.createDataFrame(
        [(edges,)], "edges array<struct<src: string, dst: string>>"
    )
    indexed_df = with_columns_once(
        df, ahead=graphs.successors("edges"), behind=graphs.predecessors("edges")
    )
    graph_args = "split('a b c d q x y z', ' ')", "ahead", "behind"
    levels, cycle_nodes = indexed_df.selectExpr(
        graphs.longest_distances(*graph_args), graphs.find_cycle_nodes(*graph_args)
    ).first()
    assert levels == {"a": 0, "q": 0, "b": 1, "c": 2, "d": 3}
    assert sorted(cycle_nodes) == ["x", "y"]


def test_unnest_renames_fields_and_can_keep_empty_arrays(spark):
    df = spark.createDataFrame(
        [(1, [("a", 2)]), (2, [])], "id int, items array<struct<id: string, size: int>>"
    )
    assert unnest(df, "items", item_id="id").columns == ["id", "item_id", "size"]
    assert collect_tuples(unnest(df, "items", outer=True, item_id="id")) == [
        (1, "a", 2),
        (2, None, None),
    ]
