"""Scratch directories on shared storage that are accessible to all executors and survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tapeworks.session import get_unset_defaults, is_local_mode, scoped_settings
from tapeworks.sources.files import Folder, OwnedFolder
from tapeworks.sources.parquet import write_parquet

Materializer = Callable[[DataFrame], DataFrame]
"""A function that writes a DataFrame to a table and returns a scan of that table."""

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = (
    WeakKeyDictionary()
)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir`` that lasts until the application exits."""
    scratch_root = _get_scratch_root(spark)
    app_paths = _application_folders.setdefault(spark.sparkContext, {})
    if scratch_root not in app_paths:
        app_folder = Folder(spark, scratch_root).create_child(
            f"tapeworks-{uuid.uuid4().hex}"
        )
        app_folder.remove_at_exit()
        app_paths[scratch_root] = app_folder.path
    return f"{app_paths[scratch_root]}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a scan of that table.

    This truncates the lineage, keeps non-deterministic results stable across retries, and gives
    the optimizer accurate size statistics for broadcast decisions.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, "step"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`materialize` variant whose tables are deleted on exit and must not be referenced afterwards."""
    folder = OwnedFolder(spark, scratch_path(spark, "work"))
    try:
        yield lambda rows: _write_and_read_back(
            rows, f"{folder.path}/{uuid.uuid4().hex[:12]}"
        )
    finally:
        folder.remove()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with scoped_settings(spark, get_unset_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS)):
        write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
    )
