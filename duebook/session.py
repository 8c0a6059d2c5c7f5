"""Helpers for configuring the Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Applied only where neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Streaming tables accept arbitrarily late data, so their state must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the web UI disabled. Leave ``master`` unset under ``spark-submit``."""
    conf = SparkConf().setAppName("duebook").set("spark.ui.enabled", "false")
    if master:
        conf.setMaster(master)
    sc = SparkContext.getOrCreate(conf.setAll(list((settings or {}).items())))
    active_conf = sc.getConf()
    defaults = {
        name: value
        for name, value in SQL_DEFAULTS.items()
        if not active_conf.contains(name)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a few items in a thread pool, so one job's straggler tasks don't leave the cluster idle.

    Waits for all calls to finish, then raises the first exception, if any, in the order of ``items``.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
