"""Rewriting staged rows grouped into age tiers.

Recent days stay on their own, older days group by month and the oldest by
year (see :mod:`fxmart.functions.tiers`), so old data sits in few, large
files. The copy goes to its own destination and keeps ``day`` as a column;
the source stays as it is.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.functions.tiers import storage_tier
from fxmart.functions.timefn import day_of
from fxmart.sources import fs
from fxmart.specs import TRANSFERS


def compact(staged: DataFrame, dest: str, as_of: dt.date | str, months: int = 3, years: int = 2) -> DataFrame:
    """Write a tier-partitioned copy of ``staged`` to ``dest`` and return it read back.

    Rows are range-partitioned on (tier, day, time), so a tier holding a third
    of all rows is still split across many tasks, and each file covers a
    contiguous stretch of time.
    """
    rows = staged.select(*TRANSFERS.columns).withColumn("day", day_of(TRANSFERS.time_col))
    rows = rows.withColumn("tier", storage_tier("day", as_of, months, years))
    rows = rows.repartitionByRange("tier", "day", TRANSFERS.time_col).sortWithinPartitions("tier", "day", TRANSFERS.time_col)
    rows.write.mode("overwrite").partitionBy("tier").parquet(dest)
    return staged.sparkSession.read.parquet(dest)


def tier_summary(compacted: DataFrame) -> DataFrame:
    """Per tier: rows, distinct days, first and last day."""
    return compacted.groupBy("tier").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("day").alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


class TieredCopy:
    """A tiered copy that moves on with time, rewriting only the tiers whose days change.

    A small record says for every tier where its files lie and how many rows of which days it holds. Moving on
    writes the changed tiers beside the others and then replaces the record in one step. So a run that
    stops leaves the copy as it was, and the files of unchanged tiers are never touched. Files
    that the record no longer names can be deleted once nobody reads them.
    """

    def __init__(self, spark: SparkSession, root: str, months: int = 3, years: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.months, self.years = months, years

    def record(self) -> dict[str, dict]:
        """``{tier: {"path": its files, "days": {day: rows}}}``, with dates as text."""
        return json.loads(fs.read_text(self.spark, f"{self.root}/tiers.json"))

    def _replace_record(self, tiers: dict[str, dict]) -> None:
        fs.write_text(self.spark, f"{self.root}/tiers.json", json.dumps(tiers))

    def start(self, staged: DataFrame, as_of: dt.date | str) -> None:
        """Write the first copy of ``staged``."""
        folder = f"{self.root}/{uuid.uuid4().hex}"
        copy = compact(staged, folder, as_of, self.months, self.years)
        tiers: dict[str, dict] = {}
        for r in copy.groupBy("tier", "day").count().collect():
            tier = tiers.setdefault(str(r["tier"]), {"path": f"{folder}/tier={r['tier']}", "days": {}})
            tier["days"][str(r["day"])] = r["count"]
        self._replace_record(tiers)

    def advance(self, as_of: dt.date | str) -> DataFrame:
        """Regroup the copy for a later date; returns each tier's ``change`` and its rows before and after."""
        old = self.record()
        lies_in = {day: tier for tier, held in old.items() for day in held["days"]}
        days = self.spark.createDataFrame([(dt.date.fromisoformat(d),) for d in lies_in], "day date")
        new: dict[str, dict] = {}
        for r in days.select("day", storage_tier("day", as_of, self.months, self.years).alias("tier")).collect():
            day = str(r["day"])
            new.setdefault(str(r["tier"]), {"days": {}})["days"][day] = old[lies_in[day]]["days"][day]
        kept = {tier for tier in new if tier in old and new[tier]["days"] == old[tier]["days"]}
        moving = {day: tier for tier, held in new.items() if tier not in kept for day in held["days"]}
        if moving:
            folder = f"{self.root}/{uuid.uuid4().hex}"
            rows = self.spark.read.parquet(*sorted({old[lies_in[day]]["path"] for day in moving}))
            compact(rows.where(F.col("day").isin([dt.date.fromisoformat(d) for d in moving])), folder, as_of, self.months, self.years)
        for tier, held in new.items():
            held["path"] = old[tier]["path"] if tier in kept else f"{folder}/tier={tier}"
        self._replace_record(new)
        report = []
        for tier in sorted(old.keys() | new.keys()):
            before, after = (sum(held.get(tier, {"days": {}})["days"].values()) for held in (old, new))
            change = "kept" if tier in kept else "written" if tier in new else "removed"
            report.append((dt.date.fromisoformat(tier), change, before, after))
        return self.spark.createDataFrame(report, "tier date, change string, rows_before long, rows_after long")

    def read(self) -> DataFrame:
        """All rows of the copy, in staging columns and with their ``day``."""
        paths = [held["path"] for held in self.record().values()]
        return self.spark.read.parquet(*paths).select(*TRANSFERS.columns, "day")
