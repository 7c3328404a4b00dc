"""Distribute this package to executors that do not have it installed."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from pingtrail.sources.filesystem import Folder
from pingtrail.sources.scratch import application_folder

_PACKAGE = Path(__file__).resolve().parent
_ARCHIVE = f"{_PACKAGE.name}-modules.zip"
_shipped_app_ids: set[str] = set()
_SHIPPING_LOCK = threading.Lock()


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in _PACKAGE.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(_PACKAGE.parent))
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to all executors via the shared directory, once per application."""
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        # A package loaded from an archive was submitted with --py-files, so the executors already have it.
        if sc.applicationId not in _shipped_app_ids and _PACKAGE.is_dir():
            folder = Folder(spark, application_folder(spark))
            folder.write_bytes(_ARCHIVE, _zip_modules())
            sc.addPyFile(f"{folder.uri()}/{_ARCHIVE}")
            _shipped_app_ids.add(sc.applicationId)
