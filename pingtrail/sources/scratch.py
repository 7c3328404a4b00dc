"""Scratch storage in the cluster's shared checkpoint directory, where data survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pingtrail.sources.filesystem import Folder, generate_unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pingtrail-"))
    return sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage. It is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = Folder(
            spark, _get_checkpoint_dir(spark)
        ).create_until_exit("pingtrail")
    return _application_folders[app_id]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or else on application exit."""
    return (
        f"{_scope.get() or application_folder(spark)}/{prefix}-{generate_unique_name()}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch data when it completes, so that it does not accumulate in long-running jobs."""
    app_dir = Folder(spark, application_folder(spark))
    with app_dir.staging("scope") as scope_dir:
        token = _scope.set(app_dir / scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet, using ``codec`` if given, and read it back.

    This truncates lineage in iterative jobs and avoids recomputing a reused result.
    Unlike a row-based checkpoint, Parquet supports column pruning and gives the planner accurate size statistics.
    """
    return _write_and_reload(df, scratch_path(df.sparkSession, "table"), codec)


def _write_and_reload(df: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoint loop state, retaining only the latest checkpoint to keep storage bounded."""

    def __init__(self) -> None:
        self._held = ExitStack()

    def keep(self, df: DataFrame) -> DataFrame:
        """Like ``materialize``, but invalidate the DataFrame returned by the previous call."""
        spark = df.sparkSession
        cleanup_stack = ExitStack()
        scratch_dir = Folder(spark, _scope.get() or application_folder(spark))
        checkpoint_df = _write_and_reload(
            df,
            scratch_dir
            / f"{cleanup_stack.enter_context(scratch_dir.staging('turn'))}/table",
        )
        self.clear()
        self._held = cleanup_stack
        return checkpoint_df

    def clear(self) -> None:
        """Delete the current checkpoint."""
        self._held.close()
