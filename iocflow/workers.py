"""Distribute this library to Python workers, which may not have it installed."""

import io
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import SparkSession

import iocflow
from iocflow.sources.scratch import create_scratch_dir

_DISTRIBUTION_LOCK = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship the library's source to all executors, including replacements for lost executors."""
    with _DISTRIBUTION_LOCK:
        _distribute_once(spark)


@cache
def _distribute_once(spark: SparkSession) -> None:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for filename, module in _iter_modules(files(iocflow), iocflow.__name__):
            archive.writestr(filename, module.read_bytes())
    scratch_dir = create_scratch_dir(spark)
    filename = f"{iocflow.__name__}-{scratch_dir.name}.zip"
    scratch_dir.write_file(filename, zip_buffer.getvalue())
    spark.sparkContext.addPyFile((scratch_dir / filename).path)


def _iter_modules(package: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
