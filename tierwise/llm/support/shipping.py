"""Distribute this library so that Python workers on the executors can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import tierwise
from tierwise.sources import files
from tierwise.sources.scratch import create_scratch_folder

_ARCHIVE_NAME = "tierwise-modules.zip"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's modules to the executors, once per application.

    Skipped if the library was imported from an archive, as with ``--py-files``, since the executors
    already have it.
    """
    package_dir = Path(tierwise.__file__).parent
    with _lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = create_scratch_folder(spark, "code")
        files.create_file(spark, folder, _ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(
            files.qualify_path(spark, f"{folder}/{_ARCHIVE_NAME}")
        )
        _shipped_contexts.add(spark.sparkContext)
