"""Tests that Python XML traversal uses bounded memory regardless of files per task. All files are synthetic."""

import tracemalloc
from functools import partial

import pyarrow as pa
import pytest

from flowatlas.plans import collection
from flowatlas.sources import elements
from tests.documents import element

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_rows_and_peak_memory(map_batches, **columns):
    """Return the output row count and peak Python memory in bytes when ``map_batches`` processes one batch."""
    batch = pa.record_batch(columns)
    tracemalloc.start()
    try:
        return (
            sum(map(len, map_batches(iter([batch[:0], batch])))),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


def test_element_search_uses_bounded_memory():
    xml = element(
        "IMX/Mapping", *(element("Instance", name="x" * 500) for _ in range(20))
    )
    search_batches = partial(elements._search_batches, root="IMX", names=["Instance"])
    (small_rows, small_peak), (large_rows, large_peak) = (
        measure_rows_and_peak_memory(
            search_batches, file_id=range(num_files), xml=[xml] * num_files
        )
        for num_files in (300, 1500)
    )
    assert (small_rows, large_rows) == (300 * 20, 1500 * 20)
    assert large_peak < 1.5 * small_peak


@pytest.mark.parametrize(
    "query", [collection.schema_paths, collection.elements_at_any_depth]
)
def test_arrow_batch_size_limit_is_set_unless_already_configured(
    spark, settings, empty, query
):
    settings({MAX_BATCH_BYTES_KEY: "1m"})
    query(spark, empty.path)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1m"
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    query(spark, empty.path)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "4m"
