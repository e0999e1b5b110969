"""Tests for the Main report, using small mappings with manually derived step orders."""

import pytest

from flowatlas.operators import build_order
from flowatlas.plans.inputs import STANDARD_PATH_LIMITS
from flowatlas.sinks.preview import preview
from flowatlas.sources import dialect_a
from tests.documents import export_a, mapping_a, make_input_df
from tests.rows import assert_rows_equal, collect_tuples


def make_chain(num_edges):
    return " ".join(["sq", *(f"e{i:02d}" for i in range(1, num_edges)), "tgt"])


def build_step_graphs(spark, *chains):
    return build_order.step_graphs_a(
        dialect_a.mappings(
            make_input_df(spark, "exports_a", export_a(mapping_a(*chains)))
        )
    )


def get_added_transformations(report_df):
    return " ".join(
        row.object_name
        for row in report_df.collect()
        if row.step_name == "ADD_TRANSFORMATION"
    )


def test_main_report_rows_for_linear_mapping(spark):
    assert collect_tuples(
        build_order.main_report(build_step_graphs(spark, "sq exp tgt"))
    ) == [
        (
            1,
            1,
            "m",
            0,
            "K1",
            "CREATE_MAPPING",
            "m",
            "Mapping",
            "This is Test Mapping",
            "",
            None,
        ),
        (1, 1, "m", 1, "K1", "ADD_TRANSFORMATION", "sq", "Source", "", "m", None),
        (1, 1, "m", 2, "K1", "ADD_TRANSFORMATION", "exp", "Expression", "", "m", None),
        (1, 1, "m", 3, "K1", "ADD_TRANSFORMATION", "tgt", "target", "", "m", None),
        (1, 1, "m", 4, "K1", "LINK_TRANSFORMATION", "", "", "", "m", None),
    ]


@pytest.mark.parametrize(
    ("chains", "order"),
    [
        pytest.param(
            ["sq z a tgt", "sq y b tgt", "sq p q r tgt"],
            "sq y z a b tgt",
            id="ties-by-name-and-no-detour",
        ),
        pytest.param(
            ["sq e tgt", "seq1 tgt", "seq2 e"],
            "sq e seq1 tgt",
            id="sequence-only-when-wired-to-a-target",
        ),
        pytest.param(
            ["sq tgt2", "sq tgt1"], "sq tgt1 tgt2", id="direct-source-listed-once"
        ),
        pytest.param(["sq a b a tgt"], "sq a tgt", id="cycle"),
        pytest.param(["sq joiner1 tgt"], "sq tgt", id="edge-filter"),
        pytest.param([make_chain(10)], make_chain(10), id="ten-links"),
        pytest.param([make_chain(11)], "sq tgt", id="eleven-links"),
        pytest.param([], "", id="empty-mapping"),
    ],
)
def test_step_order_with_standard_path_limits(spark, chains, order):
    assert (
        get_added_transformations(
            build_order.main_report(
                build_step_graphs(spark, *chains), **STANDARD_PATH_LIMITS
            )
        )
        == order
    )


def test_max_hops_and_edge_filter_apply_only_when_set(spark):
    assert get_added_transformations(
        build_order.main_report(build_step_graphs(spark, make_chain(1100)))
    ) == make_chain(1100)
    assert (
        get_added_transformations(
            build_order.main_report(build_step_graphs(spark, "sq a tgt"), max_hops=1)
        )
        == "sq tgt"
    )
    assert (
        get_added_transformations(
            build_order.main_report(build_step_graphs(spark, "sq joiner1 tgt"))
        )
        == "sq joiner1 tgt"
    )
    filtered_report_df = build_order.main_report(
        build_step_graphs(spark, "sq a tgt", "sq b c tgt"), edge_filter="dst != 'a'"
    )
    assert get_added_transformations(filtered_report_df) == "sq b c tgt"


def test_shortest_path_members_scales_to_a_billion_tied_paths(spark):
    diamonds = [
        f"{f'j{n}' if n else 'sq'} {side}{n} j{n + 1}"
        for n in range(30)
        for side in "lr"
    ]
    members_df = build_order.shortest_path_members(
        build_step_graphs(spark, *diamonds, "j30 tgt")
    )
    assert_rows_equal(
        collect_tuples(members_df, "hops", "path_position"),
        [(61, position) for position in [*range(62), *range(1, 60, 2)]],
    )


def test_step_with_high_fan_in_and_fan_out(spark):
    graphs_df = build_step_graphs(spark, *(f"sq{n} hub tgt{n}" for n in range(300)))
    assert get_added_transformations(build_order.main_report(graphs_df)).split()[
        299:302
    ] == ["sq99", "hub", "tgt0"]
    assert build_order.shortest_path_members(graphs_df).count() == 300 * 300 * 3


def test_reasons_for_missing_steps(spark):
    long_chain = " ".join(["sq", *"abcdefghij", "tgt"])
    chains = [
        "sq exp tgt",
        "alone",
        "orphan exp",
        "sq stub",
        "seq exp",
        "sq side exp",
        long_chain,
    ]
    assert build_order.steps_missing_from_main(
        build_step_graphs(spark, long_chain)
    ).isEmpty()
    missing_df = build_order.steps_missing_from_main(
        build_step_graphs(spark, *chains), max_hops=10
    )
    reasons = dict(collect_tuples(missing_df, "transformation_name", "reason"))
    assert reasons == dict.fromkeys("abcdefghij", "too_far") | {
        "alone": "unlinked",
        "orphan": "no_source",
        "stub": "no_target",
        "seq": "sequence",
        "side": "detour",
    }


def test_preview_respects_row_limit_and_width(spark):
    report_df = build_order.main_report(build_step_graphs(spark, "sq tgt"))
    assert collect_tuples(
        preview(report_df, ["step_no"], rows=2, width=6), "step_name"
    ) == [("CRE...",), ("ADD...",)]
    assert collect_tuples(
        preview(report_df, ["step_no"], rows=1, width=None), "step_name"
    ) == [("CREATE_MAPPING",)]
    with pytest.raises(ValueError, match="width"):
        preview(report_df, ["step_no"], width=3)
