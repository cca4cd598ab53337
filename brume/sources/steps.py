"""A record of finished steps, so that a chain of stored tables can be resumed after a stop."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from brume.sources.store import read_text, write_text


class Steps:
    """The steps of one run, recorded below ``root``.

    A finished step is not repeated when the run is started again: its table is read back. A step
    that was stopped midway leaves files that nothing refers to and starts anew in a fresh folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _record(self, name: str) -> str:
        return posixpath.join(self.root, f"{name}.finished")

    def value(self, name: str, compute: Callable[[], str]) -> str:
        """A line of text that is decided once and stays the same for the whole run."""
        found = read_text(self.spark, self._record(name))
        if found is None:
            found = compute()
            write_text(self.spark, self._record(name), found)
        return found

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The step's table, built and stored unless that was finished before."""

        def store() -> str:
            path = posixpath.join(self.root, name, uuid.uuid4().hex)
            build().write.parquet(path)
            return path

        return self.spark.read.parquet(self.value(name, store))

    def do(self, name: str, act: Callable[[], None]) -> None:
        """Change something outside the run, such as a stored table. ``act`` may run again after a
        stop, so it has to lead to the same state from wherever it was left."""

        def acted() -> str:
            act()
            return "done"

        self.value(name, acted)
