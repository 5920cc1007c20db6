"""Streams give the same tables as one batch load, whatever the arrival order and batching."""

from __future__ import annotations

import os
import uuid

from fxmart.operators.metrics import global_metrics
from fxmart.session import fresh_folder
from fxmart.sources import landed
from fxmart.sources.warehouse import Warehouse
from fxmart.specs import LANDED_LINES_SCHEMA, TRANSFERS_SCHEMA
from fxmart.streaming import landed_files, live_mart
from tests.rows import rates, transfers, tx_row


def new_wh(spark) -> Warehouse:
    wh = Warehouse(spark, fresh_folder(spark, "stream-warehouse"), f"s_{uuid.uuid4().hex[:10]}")
    wh.init_tables()
    return wh


# Made-up arrivals: re-sent rows, a tie, a late row for an old day, a rejected row.
ARRIVALS = [
    tx_row("a", amount=1, when="2022-10-01 10:00:00.100"),
    tx_row("a", amount=3, when="2022-10-01 10:00:00.400"),
    tx_row("b", amount=1, when="2022-10-01 11:00:00.200"),
    tx_row("b", amount=2, when="2022-10-01 11:00:00.200"),
    tx_row("c", when="2022-10-02 23:59:59.600", cur=440),
    tx_row("old", amount=50, when="2022-09-01 08:00:00"),
    tx_row("x" * 61),
    tx_row("a", amount=1, when="2022-10-01 10:00:00.100"),
]
START = [tx_row("b", amount=9, when="2022-10-01 11:00:00"), tx_row("keep", when="2022-10-01 12:00:00")]


def _deliver(spark, rows, folder):
    """Write rows as one file per row, newest first, so they arrive out of order."""
    for i, row in enumerate(reversed(rows)):
        transfers(spark, [row]).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"part={i:03d}"))


def _stream(spark, folder):
    return spark.readStream.schema(TRANSFERS_SCHEMA).option("maxFilesPerTrigger", 3).option(
        "recursiveFileLookup", "true"
    ).parquet(folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_live_mart_equals_batch_mart(spark, monkeypatch):
    monkeypatch.setattr(live_mart, "FOLD_EVERY", 2)
    rate_rows = rates(spark, [("2022-10-01 00:00:00", 430, 420, "1.500")])
    wh, inbox, checkpoint = new_wh(spark), fresh_folder(spark, "inbox"), fresh_folder(spark, "checkpoint")
    live_mart.prepare_live_mart(wh)
    assert live_mart.live_metrics(wh, rate_rows).isEmpty()
    # Made-up later arrivals: a repeated row, a known operation from a new sender, nulls, and an old day again.
    later = [
        tx_row("a", amount=3, when="2022-10-01 10:00:00.400"),
        tx_row("a", frm=7, amount=None, when="2022-10-01 12:00:00"),
        tx_row(None, cur=None, amount=4, when="2022-10-01 12:00:00"),
        tx_row("old", amount=51, when="2022-09-01 08:00:00.000001"),
        tx_row("open", status="queued"),
    ]
    arrived = []
    for wave in (ARRIVALS, later):
        _deliver(spark, wave, os.path.join(inbox, f"wave={len(arrived)}"))
        arrived += wave
        live_mart.start_live_mart(wh, _stream(spark, inbox), checkpoint).awaitTermination()
        assert _rows(live_mart.live_metrics(wh, rate_rows)) == _rows(global_metrics(transfers(spark, arrived), rate_rows))


def test_live_batch_run_again_counts_once(spark):
    wh = new_wh(spark)
    live_mart.prepare_live_mart(wh)
    rate_rows = rates(spark, [])
    keys = live_mart.mart_keys(transfers(spark, ARRIVALS)).distinct()
    for _ in range(2):
        live_mart.handle_batch(wh, keys, 3)
    assert _rows(live_mart.live_metrics(wh, rate_rows)) == _rows(global_metrics(transfers(spark, ARRIVALS), rate_rows))


def test_landed_files_are_parsed_once(spark):
    header = "operation_id,account_number_from,account_number_to,currency_code,country,status,transaction_type,amount,transaction_dt"
    files = {
        "transactions/2022-10-01/shard-0000.csv": [header, "a,1,2,430,x,done,sbp_incoming,5,2022-10-01 10:00:00", "bad,1"],
        "transactions/2022-10-02/shard-0000.csv": [header, 'b,1,2,430,"y, z",done,sbp_incoming,6,2022-10-02 10:00:00.250'],
    }
    watch = fresh_folder(spark, "watched")
    wh = new_wh(spark)
    landed_files.prepare_landed_stream(wh)
    checkpoint = fresh_folder(spark, "checkpoint")
    for name, lines in files.items():
        path = os.path.join(watch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        landed_files.start_landed_stream(wh, watch, checkpoint).awaitTermination()
    got = sorted((r.file_name, r.line_no, r.operation_id, r.country) for r in wh.read(landed_files.LANDED_ROWS).collect())
    expected_lines = spark.createDataFrame(
        [(n, i + 1, line) for n, lines in files.items() for i, line in enumerate(lines)], LANDED_LINES_SCHEMA
    )
    want = sorted(
        (r.file_name, r.line_no, r.operation_id, r.country)
        for r in landed.good_rows(expected_lines, landed.TRANSFER_FILES).collect()
    )
    assert got == want and len(got) == 2


def test_large_landed_file_is_numbered_across_tasks(spark, tmp_path):
    from pyspark.sql import functions as F

    from fxmart.plans.runs import RunFolder

    (tmp_path / "in" / "d").mkdir(parents=True)
    (tmp_path / "in" / "d" / "a.csv").write_text("".join(f"line {i}\n" for i in range(1, 5001)))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "5000")
    found = []

    def keep(batch, batch_id):
        run = RunFolder(batch.sparkSession, "numbering", str(batch_id))
        numbered = landed_files.numbered(run, batch)
        wrong = numbered.where(F.concat(F.lit("line "), F.col("line_no").cast("string")) != F.col("line"))
        found.append((numbered.count(), wrong.count(), batch.select("block").distinct().count()))

    try:
        lines = landed_files.landed_lines_stream(spark, str(tmp_path / "in"))
        writer = lines.writeStream.option("checkpointLocation", str(tmp_path / "cp")).foreachBatch(keep)
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(key, before)
    assert found[0][:2] == (5000, 0) and found[0][2] > 1
