"""Folders for what a job writes down between its steps."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starhouse.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that doesn't exist yet, next to the session's checkpoints."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Only the code that made it in the same run may do so."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder that is deleted at the end, also after a failure."""
    path = new_folder(spark, name)
    try:
        yield path
    finally:
        remove_folder(spark, path)
