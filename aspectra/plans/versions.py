"""Tables that grow or change by versions, of which readers only see whole ones.

A version is written to folders of its own.  A one-row marker under
``commits/version=<n>/``, written last, makes it count.  A job that stopped
before its marker writes the same version again, and readers meanwhile keep to
the last one with a marker.  One job at a time writes to a table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_there(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` if nothing was written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Versions whose commit marker was written (one row per version, so a short list)."""
    commits = read_if_there(spark, f"{table}/commits", "committed int, version int")
    if commits is None:
        return []
    return sorted(r.version for r in commits.select("version").distinct().collect())


def last_version(spark: SparkSession, table: str) -> int:
    """The number of the last committed version, 0 without one."""
    return max(committed_versions(spark, table), default=0)


def commit_version(spark: SparkSession, table: str, version: int) -> None:
    spark.createDataFrame([(version,)], "committed int").write.mode("overwrite").parquet(
        f"{table}/commits/version={version}")
