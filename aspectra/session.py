"""Where jobs keep the tables and checkpoints they write.

A cluster names one shared folder in ``spark.checkpoint.dir``; every job that
needs to persist something (reports, ingested tables, streaming checkpoints,
cut lineage) makes a fresh sub-folder under it.  The setting is read from the
session and never invented here, so a job never falls back to a folder that
only one machine can see.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that persist tables need a "
            "folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{shared_root(spark)}/aspectra/{name}-{uuid.uuid4().hex[:12]}"


#: Where :func:`cut_lineage` stored the tables that are still in use.
_stored: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


#: A task writes about so many bytes of a table whose size is known to be small.
PART_BYTES = 16 * 2**20


def cut_lineage(df: DataFrame, parts: int | None = None) -> DataFrame:
    """Store ``df`` as Parquet in the shared checkpoint folder and read it back.

    The plan runs once, and a lost executor doesn't force it to run again.
    Spark plans what follows from the table's true size: a checkpointed
    DataFrame would keep the estimate of its old plan, which every join
    multiplies, so that loops end with numbers of thousands of digits.

    The table gets at most so many ``parts``: a small one is written much faster
    as a few files than as one for each shuffle partition.
    """
    if parts:
        df = df.coalesce(parts)
    folder = fresh_dir(df.sparkSession, "step")
    df.write.option("compression", "zstd").parquet(folder)
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    _stored[table] = folder
    return table


def parts_of(table: DataFrame) -> int:
    """How many parts a table needs that is no larger than this one, which :func:`cut_lineage` returned."""
    files, path = _files(table, _stored[table])
    return 1 + files.getContentSummary(path).getLength() // PART_BYTES


def _files(table: DataFrame, folder: str):
    """Hadoop's file system of the folder, and its path there."""
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`cut_lineage` returned and that nothing will read again.

    That includes unfinished plans: only discard what everything built from it
    has itself been stored or written.
    """
    for table in tables:
        folder = _stored.pop(table, None)
        if folder is not None:
            files, path = _files(table, folder)
            files.delete(path, True)
