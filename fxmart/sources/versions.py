"""Complete versions of one small table, of which readers see exactly one.

A new version is written beside the others and checked before a small pointer file names it, so
readers see the old rows or the new ones, never a mix, wherever a job stops. The version before stays readable, and
:meth:`Versions.roll_back` returns to it. Meant for tables as small as the mart, which has one row per day and currency
however many operations there are.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.sources import fs
from fxmart.specs import TableSpec


class VersionError(ValueError):
    """A new version breaks a rule of its table; readers keep the old one."""


class Versions:
    """The versions of the table ``spec`` under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec

    def _pointer(self) -> dict[str, str | None]:
        path = f"{self.root}/current.json"
        return json.loads(fs.read_text(self.spark, path)) if fs.exists(self.spark, path) else {"current": None, "previous": None}

    def publish(self, rows: DataFrame) -> None:
        """Write and check ``rows`` as a new version, then let readers see it. ``rows`` may come from the version before."""
        name = uuid.uuid4().hex
        # One task writes it, since a version is small.
        rows.select(*self.spec.columns).coalesce(1).write.parquet(f"{self.root}/{name}")
        written = self._rows(name)
        key = list(self.spec.key)
        if not written.groupBy(*key).count().where("count > 1").isEmpty():
            raise VersionError(f"{self.spec.name}: a key occurs twice")
        if not written.where(" or ".join(f"{k} is null" for k in key)).isEmpty():
            raise VersionError(f"{self.spec.name}: a key is null")
        self._point(name, self._pointer()["current"])

    def _point(self, current: str, previous: str | None) -> None:
        fs.write_text(self.spark, f"{self.root}/current.json", json.dumps({"current": current, "previous": previous}))

    def _rows(self, name: str | None) -> DataFrame:
        if name is None:
            return self.spark.createDataFrame([], self.spec.schema)
        return self.spark.read.schema(self.spec.schema).parquet(f"{self.root}/{name}")

    def read(self, version: str = "current") -> DataFrame:
        """The rows of the ``current`` or the ``previous`` version; none before there is one."""
        return self._rows(self._pointer()[version])

    def both(self) -> DataFrame:
        """The rows of both versions, told apart by the column ``version``."""
        pointer = self._pointer()
        previous, current = (self._rows(pointer[v]).select(F.lit(v).alias("version"), "*") for v in ("previous", "current"))
        return previous.unionByName(current)

    def roll_back(self) -> None:
        """Let readers see the previous version again; doing so twice undoes it."""
        pointer = self._pointer()
        if pointer["previous"] is None:
            raise VersionError(f"{self.spec.name}: there is no previous version")
        self._point(pointer["previous"], pointer["current"])
