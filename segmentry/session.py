"""SparkSession factory with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from segmentry.workspace import is_local

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SQL_DEFAULTS = {
    # The JVM does not JIT-compile methods above this size, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Defaults never override the master or SQL settings passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("segmentry").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(SQL_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
