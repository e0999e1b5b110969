"""Contract tests for the output schemas (column names and types) and CSV headers that users depend on."""

from pathlib import Path

import pytest
from flowatlas.jobs import conversion
from tests.documents import make_input_df
from tests.samples import DIALECT_A_XML, DIALECT_B_XML


def load_expected(file_name):
    lines = (Path(__file__).parent / "expected" / file_name).read_text().splitlines()
    return dict(line.split(": ") for line in lines)


EXPECTED_COLUMNS = load_expected("columns.txt")


@pytest.mark.parametrize("dialect", ["A", "B"])
def test_csv_reports_have_expected_headers(spark, tmp_path, dialect):
    if dialect == "A":
        conversion.convert_a(
            make_input_df(spark, "exports_a", DIALECT_A_XML),
            make_input_df(spark, "workflow_exports"),
            str(tmp_path),
            "x",
        )
    else:
        conversion.convert_b(
            make_input_df(spark, "exports_b", DIALECT_B_XML), str(tmp_path), "x"
        )
    actual_headers = {
        f"{dialect} {path.parent.name}": path.read_text().partition("\n")[0]
        for path in tmp_path.rglob("*.csv")
    }
    assert actual_headers == {
        name: header
        for name, header in load_expected("headers.txt").items()
        if name.startswith(dialect)
    }
