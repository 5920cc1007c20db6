"""Late arrivals, loading through files, restated rate gaps and monthly reports, on small made-up tables and the smallest given ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fxmart import entrypoints as ep
from fxmart.operators import reports
from fxmart.plans import arrivals, day_files, monthly_reports, restate
from fxmart.session import fresh_folder
from fxmart.sources import csv_files
from fxmart.sources.parquet import read_table
from fxmart.sources.warehouse import MART_TABLE, QUARANTINE_LINES, STAGED_RATES, STAGED_TRANSFERS
from fxmart.specs import MART_COLUMNS, MART_SCHEMA
from tests.compare import rows_of
from tests.rows import rates, transfers, ts, tx_row
from tests.test_edge_cases import new_wh


def test_late_rows_refresh_their_own_day(spark):
    wh = new_wh(spark)
    wh.adopt(STAGED_TRANSFERS, transfers(spark, [tx_row("a", when="2022-10-01 10:00:00"), tx_row("b", when="2022-10-03 10:00:00")]))
    late = transfers(spark, [tx_row("late", frm=5, amount=11, when="2022-10-01 12:00:00"), tx_row("dateless", when=None)])
    late = late.withColumn("arrived_at", F.lit("2022-10-05 08:00:00").cast("timestamp_ntz"))
    assert arrivals.ingest_arrivals(wh, late, "2022-10-06", "2022-10-07") == {"days": []}
    for _ in range(2):
        assert arrivals.ingest_arrivals(wh, late, "2022-10-05", "2022-10-06")["days"] == [dt.date(2022, 10, 1)]
        mart = [(r.date_update, r.amount_total, r.cnt_transactions) for r in wh.read(MART_TABLE).collect()]
        assert mart == [(ts("2022-10-01"), Decimal("111.00"), 2)]


def test_files_load_like_the_source(spark, small_dir):
    day = "2023-07-24"
    assert rows_of(ep.load_csv_day(spark, small_dir, day)) == rows_of(ep.ingest_transfers_day(spark, small_dir, day))


def test_unreadable_records_are_quarantined(spark):
    wh, folder = new_wh(spark), fresh_folder(spark, "bad-records")
    rows = transfers(spark, [tx_row("a", country=' two\nlines, "quoted" '), tx_row("b"), tx_row("c", country="")])
    # The amount of b is made unreadable for this test.
    broken = rows.withColumn("amount", F.when(F.col("operation_id") == "b", "12a").otherwise(F.col("amount").cast("string")))
    csv_files.write_day_csv(broken, folder, "transfers", "2022-10-01")
    counts = day_files.load_folder(wh, day_files.TRANSFER_LOAD, f"{folder}/transfers/2022-10-01", "files")
    assert (counts["unreadable_records"], counts["inserted_rows"]) == (1, 2)
    stored = {r.operation_id: r.country for r in wh.read(STAGED_TRANSFERS).collect()}
    assert stored == {"a": ' two\nlines, "quoted" ', "c": ""}
    assert [(r.line.split(",")[0], r.reason) for r in wh.read(QUARANTINE_LINES).collect()] == [("b", day_files.UNREADABLE)]


def test_gaps_take_the_last_known_rate(spark):
    wh = new_wh(spark)
    wh.adopt(
        STAGED_TRANSFERS,
        transfers(
            spark,
            [
                tx_row("known", cur=430, when="2022-10-01 10:00:00"),
                tx_row("gap", cur=430, when="2022-10-04 10:00:00"),
                tx_row("own", cur=420, when="2022-10-04 10:00:00"),
                tx_row("never", cur=440, when="2022-10-04 10:00:00"),
            ],
        ),
    )
    wh.adopt(STAGED_RATES, rates(spark, [("2022-10-01", 430, 420, "0.5"), ("2022-10-05", 430, 420, "0.9"), ("2022-10-04", 430, 410, "0.7")]))
    one = (1, Decimal(1), 1)
    stored = [(ts("2022-10-01"), 430, Decimal(50), *one), *((ts("2022-10-04"), c, Decimal(100), *one) for c in (420, 430, 440))]
    wh.adopt(MART_TABLE, spark.createDataFrame(stored, MART_SCHEMA))
    for _ in range(2):
        gaps = {r.currency_code: (r.rate, r.rate_day) for r in restate.restate_rate_gaps(wh).collect()}
        assert gaps == {430: (Decimal("0.500"), dt.date(2022, 10, 1)), 440: (None, None)}
        mart = {(r.date_update.day, r.currency_from): int(r.amount_total) for r in wh.read(MART_TABLE).collect()}
        assert mart == {(1, 430): 50, (4, 420): 100, (4, 430): 50, (4, 440): 100}


def test_repair_runs_once(spark, small_dir):
    wh = ep.new_warehouse(spark, small_dir, "mart_metrics")
    expected = rows_of(reports.repair_mart_columns(read_table(spark, small_dir, "mart_metrics")))
    for _ in range(2):
        restate.repair_stored_mart(wh)
        assert rows_of(wh.read(MART_TABLE).select(*MART_COLUMNS)) == expected


def test_monthly_reports_are_ordered_and_replaced(spark, small_dir):
    mart, folder = read_table(spark, small_dir, "mart_metrics"), fresh_folder(spark, "reports-test")
    names = monthly_reports.write_monthly_reports(mart, folder)
    assert monthly_reports.write_monthly_reports(mart, folder) == names
    got = monthly_reports.read_monthly_reports(spark, folder)
    assert rows_of(got.select(*MART_COLUMNS)) == rows_of(mart)
    lines = sorted(got.collect(), key=lambda r: (r.month, r.line_no))
    assert [(r.date_update, r.currency_from) for r in lines] == sorted((r.date_update, r.currency_from) for r in mart.collect())
    assert all(a.line_no + 1 == b.line_no if a.month == b.month else b.line_no == 1 for a, b in zip(lines, lines[1:]))
    assert f"{lines[0].month:%Y-%m}.csv" == names[0]
