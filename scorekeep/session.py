"""Utilities for Spark sessions and the shared directory that holds intermediate job data."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SIZE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB", "PiB", "EiB")
# The optimizer's estimate for a source without size statistics exceeds this threshold.
UNKNOWN_SIZE = 2**62

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("scorekeep").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="scorekeep-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_unique_name(prefix: str) -> str:
    """Generate a unique, chronologically sortable name for a directory or catalog object."""
    return (
        f"{prefix}_{datetime.now(timezone.utc):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:12]}"
    )


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{make_unique_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory and read them back, so they survive executor loss.

    Parquet enables column pruning and lets the optimizer plan joins using the actual data size.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute `aggregate` in the same pass, returning both results."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


def _get_plan_size_estimates(rows: DataFrame, node_pattern: str = "") -> list[int]:
    """Return the optimizer's size estimates in bytes for plan nodes matching `node_pattern`."""
    (plan,) = rows.sparkSession.sql(
        "EXPLAIN COST SELECT * FROM {rows}", rows=rows
    ).collect()[0]
    sizes = re.findall(
        rf"{node_pattern}sizeInBytes=([\d.E+]+) (\w+)", plan, re.MULTILINE
    )
    return [
        int(Decimal(amount) * 1024 ** SIZE_UNITS.index(unit)) for amount, unit in sizes
    ]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return _get_plan_size_estimates(rows)[0]


def estimate_scanned_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of `rows`, skipping those of unknown size."""
    return sum(
        size
        for size in _get_plan_size_estimates(rows, r"^[ :+-]*\w*Relation.*")
        if size < UNKNOWN_SIZE
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Outcome], items: Sequence[Item]
) -> list[Outcome]:
    """Run independent Spark jobs concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
