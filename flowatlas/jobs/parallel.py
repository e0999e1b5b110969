"""Run independent Spark actions concurrently, so that query planning and straggler tasks do not idle the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_WORKERS = 8


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], None]]) -> None:
    """Run all ``actions`` to completion, then raise the first error. They inherit the caller's job group and tags."""
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def write_tables(tables: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write each table as Parquet to ``<output_dir>/<name>``, which must not exist yet."""
    spark = next(iter(tables.values())).sparkSession
    run_in_parallel(
        spark,
        [
            partial(df.write.parquet, f"{output_dir}/{name}")
            for name, df in tables.items()
        ],
    )
