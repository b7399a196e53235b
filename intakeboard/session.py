"""Spark session helpers with defaults tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from intakeboard.sources.folders import create_scratch_folder, write_file

DEFAULT_SPARK_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer shuffled hash join over sort-merge join when runtime partition sizes are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_ARCHIVE_NAME = "intakeboard.zip"
_DISTRIBUTION_LOCK = Lock()


def get_or_create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` to use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("intakeboard").config(
        map={**DEFAULT_SPARK_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply `func` to each item in a thread pool, inheriting the caller's job group. Intended for small Spark jobs."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors so that Python workers can import it without installing it."""
    package_dir = Path(__file__).parent
    with _DISTRIBUTION_LOCK:
        # If the package was imported from an archive, it has already been distributed via --py-files.
        if not package_dir.is_dir() or any(
            file.endswith(_ARCHIVE_NAME) for file in spark.sparkContext.listFiles
        ):
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module_path.relative_to(package_dir.parent)),
                    module_path.read_bytes(),
                )
        archive_path = f"{create_scratch_folder(spark, 'library')}/{_ARCHIVE_NAME}"
        write_file(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)
