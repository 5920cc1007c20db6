"""Run folders: where a job keeps the results it computed until they are published.

A job computes its output, writes it to its run folder, and only then
replaces the target partitions from that copy, so it never reads a table while
replacing it. A job that is started again computes its output anew.

Run folders live under the session's scratch folder (``spark.checkpoint.dir``),
which every executor can reach, and also cut lineage for results that are
read several times.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from fxmart.session import scratch_root
from fxmart.sources import fs

_SAFE = re.compile(r"[^A-Za-z0-9_.=-]+")


class RunFolder:
    """Named, materialised intermediate results of one job run."""

    def __init__(self, spark: SparkSession, scope: str, run_id: str):
        self.spark = spark
        self.name = _SAFE.sub("_", run_id)
        self.base = f"{scratch_root(spark)}/runs/{_SAFE.sub('_', scope)}/{_SAFE.sub('_', run_id)}"

    @classmethod
    def all(cls, spark: SparkSession, scope: str) -> list[RunFolder]:
        """The run folders of ``scope`` that were not released."""
        return [cls(spark, scope, name) for name in fs.list_names(spark, f"{scratch_root(spark)}/runs/{_SAFE.sub('_', scope)}")]

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def done(self, name: str) -> bool:
        return fs.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` under ``name`` and return the written copy; it is read only once or twice, so it is packed tightly."""
        df.write.mode("overwrite").option("compression", "zstd").parquet(self.path(name))
        return self.load(name)

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def release(self, first: str | None = None) -> None:
        """Drop this run's folder, completion markers before data and that of ``first`` before all."""
        for name in sorted(fs.list_names(self.spark, self.base), key=lambda n: n != first):
            fs.remove(self.spark, f"{self.path(name)}/_SUCCESS")
        fs.remove(self.spark, self.base)
