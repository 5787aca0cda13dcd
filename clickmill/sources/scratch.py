"""Scratch space in the shared folder that `spark.checkpoint.dir` names. It outlives any lost executor."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clickmill.sources.files import HadoopFileSystem, OwnFolder

_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, fall back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        local_root = Path(tempfile.gettempdir()).as_uri()
        temp_dir = HadoopFileSystem(spark, local_root).new_folder(
            local_root, "clickmill"
        )
        temp_dir.remove_at_exit()
        checkpoint_dir = temp_dir.path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory, deleted when the enclosing `scratch_scope` ends or otherwise on application exit."""
    root = get_shared_folder(spark)
    scratch_dir = HadoopFileSystem(spark, root).new_folder(root, prefix)
    if (scoped_dirs := _scoped_folders.get()) is None:
        scratch_dir.remove_at_exit()
    else:
        scoped_dirs.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block so they do not accumulate in long-running jobs."""
    scoped_dirs: list[OwnFolder] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, to avoid recomputation when reused or used in a loop.

    Unlike a checkpoint, the table gives the optimiser accurate size statistics and supports column pruning.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(path, compression="snappy")
    return spark.read.schema(rows.schema).parquet(path)


def materialise_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialise`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    materialised_df = materialise(
        rows.observe(
            observation, *(measure.alias(name) for name, measure in measures.items())
        )
    )
    return materialised_df, observation.get


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint, which is cheaper than a table when all columns are read back.

    Only Spark can delete a checkpoint, so inside a `scratch_scope` this falls back to a scratch table.
    """
    if _scoped_folders.get() is not None:
        return materialise(rows)
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
