"""The physical plans do what the design promises: pushed filters, pruned columns, checked broadcasts, no Python."""

from __future__ import annotations

import os

from fxmart.operators.approx import approx_daily_senders
from fxmart.operators.metrics import global_metrics
from fxmart.sources import landed
from fxmart.sources.parquet import read_table
from fxmart.specs import LANDED_LINES_SCHEMA
from tests.conftest import data_root


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(spark):
    folder = os.path.join(data_root(), "sf0.001")
    return read_table(spark, folder, "transfers"), read_table(spark, folder, "currencies")


def test_single_day_reaches_the_scan(spark):
    tx, rates = _tables(spark)
    plan = _plan(global_metrics(tx, rates, "keep", "2024-01-15", "2024-01-15"))
    pushed = [part.split("], ReadSchema")[0] for part in plan.split("PushedFilters: [")[1:]]
    assert any("GreaterThanOrEqual(transaction_dt," in p and "LessThan(transaction_dt," in p for p in pushed)
    assert any("EqualTo(status,done)" in p for p in pushed)


def test_scan_reads_only_needed_columns(spark):
    tx, _ = _tables(spark)
    plan = _plan(approx_daily_senders(tx))
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all("country" not in s and "amount:" not in s for s in schemas)


def test_rates_are_broadcast_and_no_python_runs(spark):
    tx, rates = _tables(spark)
    plan = _plan(global_metrics(tx, rates))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_batch_preparation_has_no_key_window(spark):
    from fxmart.operators.merge import prepare_transfers

    tx, _ = _tables(spark)
    plan = _plan(prepare_transfers(tx))
    assert "Window" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan


def test_mart_combines_before_every_shuffle(spark):
    tx, rates = _tables(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(global_metrics(tx, rates))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = [line.strip() for line in plan.splitlines()]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    for i in exchanges:
        assert "Aggregate" in lines[i + 1], lines[i : i + 2]


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark):
    from fxmart.operators.merge import prepare_transfers

    tx, _ = _tables(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(prepare_transfers(tx))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.split("Union", 1)[1].splitlines()[1:]
    second = next(i for i, line in enumerate(lines) if line.startswith("+- "))
    moved = [line for line in lines[:second] if "Exchange hashpartitioning(" in line]
    assert moved and all("hashpartitioning(_hash#" in line or "hashpartitioning(_bucket#" in line for line in moved)


def test_load_moves_kept_rows_once(spark, monkeypatch):
    import uuid

    from fxmart.plans import ingest
    from fxmart.plans.runs import RunFolder
    from fxmart.session import fresh_folder
    from fxmart.sources.warehouse import STAGED_TRANSFERS, Warehouse
    from tests.rows import transfers, tx_row

    plans = {}
    write, insert = RunFolder.write, Warehouse._insert
    monkeypatch.setattr(RunFolder, "write", lambda run, name, df: plans.update({name: _plan(df)}) or write(run, name, df))
    monkeypatch.setattr(
        Warehouse, "_insert", lambda wh, table, df, *how: plans.update({table: _plan(df)}) or insert(wh, table, df, *how)
    )
    wh = Warehouse(spark, fresh_folder(spark, "once"), f"w_{uuid.uuid4().hex[:10]}")
    wh.init_tables()
    # A staging table that holds a key twice still loses both rows to one row of the batch.
    wh.adopt(STAGED_TRANSFERS, transfers(spark, [tx_row("a", amount=1), tx_row("a", amount=2), tx_row("b")]))
    batch = transfers(spark, [tx_row("a", amount=3), tx_row("c", when="2022-10-02 10:00:00")])
    counts = ingest.load_batch(wh, ingest.TRANSFER_LOAD, batch, "batch")
    assert (counts["updated_rows"], counts["inserted_rows"], counts["rows_after"]) == (1, 1, 3)
    assert not [line for line in plans["merged"].splitlines() if "Join" in line and "operation_id" in line]
    assert "Exchange" not in plans[STAGED_TRANSFERS]


def test_copies_for_one_run_are_packed_tightly(spark):
    from fxmart.plans.runs import RunFolder

    run = RunFolder(spark, "packing", "packing")
    files = run.write("rows", spark.range(10)).inputFiles()
    run.release()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_each_field_of_a_landed_line_is_taken_once(spark):
    lines = spark.createDataFrame([("transactions/a.csv", 1, "operation_id")], LANDED_LINES_SCHEMA)
    plan = landed.parse_lines(lines, landed.TRANSFER_FILES)._jdf.queryExecution().optimizedPlan().toString()
    # Taking a field looks up its place twice: whether it is there, and where.
    assert 0 < plan.count("array_position(") <= 2 * len(landed.TRANSFER_FILES.columns)
