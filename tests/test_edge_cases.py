"""One test per rule where the data can go wrong: rounding, checks, merges, landed lines, tiers."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxmart.functions.tiers import storage_tier, tier_grain
from fxmart.functions.timefn import round_to_second
from fxmart.operators import quality
from fxmart.operators.merge import KEPT, REJECTED, SUPERSEDED, prepare_rates, prepare_transfers, upsert, upsert_by_accounts
from fxmart.plans import ingest, mart
from fxmart.session import fresh_folder
from fxmart.sources import landed
from fxmart.sources.warehouse import MART_TABLE, QUARANTINE_LINES, QUARANTINE_TRANSFERS, STAGED_TRANSFERS, Warehouse
from fxmart.specs import LANDED_LINES_SCHEMA, MART_COLUMNS, TRANSFER_COLUMNS
from tests.rows import rates, transfers, ts, tx_row


def new_wh(spark) -> Warehouse:
    wh = Warehouse(spark, fresh_folder(spark, "test-warehouse"), f"t_{uuid.uuid4().hex[:10]}")
    wh.init_tables()
    return wh


def test_rounding_half_up_moves_late_times_to_next_day(spark):
    df = spark.createDataFrame(
        [(ts("2022-10-01 23:59:59.600"),), (ts("2022-10-01 10:00:00.500"),), (ts("2022-10-01 10:00:00.499999"),), (None,)],
        "t timestamp_ntz",
    )
    got = [r[0] for r in df.select(round_to_second("t")).collect()]
    assert got == [ts("2022-10-02 00:00:00"), ts("2022-10-01 10:00:01"), ts("2022-10-01 10:00:00"), None]


def test_conform_puts_rounded_row_in_next_day(spark):
    tx = transfers(spark, [tx_row("a", when="2022-10-01 23:59:59.600")])
    row = quality.conform_transfers(tx).first()
    assert row.transaction_dt == ts("2022-10-02 00:00:00") and row.day == dt.date(2022, 10, 2)


def test_constraint_reasons(spark):
    long_id = "x" * 61
    tx = transfers(
        spark,
        [
            tx_row(long_id),
            tx_row("b", status=None),
            (*tx_row("c")[:8], None),
            tx_row("d", country="y" * 31, status="done"),
        ],
    )
    reasons = {(r.operation_id, r.reason) for r in quality.constraint_violations_transfers(tx).collect()}
    assert reasons == {(long_id, "id_too_long"), ("b", "null_status"), ("c", "null_time"), ("d", "country_too_long")}


def test_rate_checks_and_pair_quoted_twice(spark):
    r = rates(
        spark,
        [
            ("2022-10-01 00:00:00", 430, 420, "1.050"),
            ("2022-10-01 12:00:00", 430, 420, "1.070"),
            ("2022-10-01 00:00:00", None, 420, "1.000"),
            ("2022-10-01 00:00:00", 440, 440, "0.000"),
        ],
    )
    reasons = {(x.currency_code, x.reason) for x in quality.constraint_violations_rates(r).collect()}
    assert reasons == {(None, "null_code"), (440, "rate_not_positive"), (440, "self_pair")}
    kinds = {(x.currency_code, x.kind, x.n_rows) for x in quality.key_violations_rates(r).collect()}
    assert (430, "rates_per_day", 2) in kinds and (None, "null_key", 1) in kinds


def test_batch_latest_time_wins_and_ties_conflict(spark):
    tx = transfers(
        spark,
        [
            tx_row("a", amount=1, when="2022-10-01 10:00:00.100"),
            tx_row("a", amount=2, when="2022-10-01 10:00:00.300"),
            tx_row("b", amount=1, when="2022-10-01 11:00:00.200"),
            tx_row("b", amount=2, when="2022-10-01 11:00:00.200"),
            tx_row("c", status=None),
        ],
    )
    out = {(r.operation_id, r.amount, r.outcome, r.reason) for r in prepare_transfers(tx).collect()}
    assert out == {
        ("a", 1, SUPERSEDED, None),
        ("a", 2, KEPT, None),
        ("b", 1, REJECTED, "conflict"),
        ("b", 2, REJECTED, "conflict"),
        ("c", 100, REJECTED, "null_status"),
    }


def test_rates_with_same_rate_agree_and_different_rates_conflict(spark):
    r = rates(
        spark,
        [
            ("2022-10-01 00:00:00.200", 430, 420, "1.050"),
            ("2022-10-01 00:00:00.300", 430, 420, "1.050"),
            ("2022-10-01 00:00:00", 440, 420, "1.000"),
            ("2022-10-01 00:00:00.100", 440, 420, "1.100"),
        ],
    )
    out = sorted((r.currency_code, r.outcome) for r in prepare_rates(r).collect())
    assert out == [(430, KEPT), (430, SUPERSEDED), (440, REJECTED), (440, REJECTED)]


def test_upsert_updates_inserts_and_keeps(spark):
    target = transfers(spark, [tx_row("a", amount=1), tx_row("keep", amount=5)])
    batch = transfers(spark, [tx_row("a", amount=None), tx_row("new", amount=7)])
    key = ["operation_id", "transaction_dt", "status"]
    merged = upsert(target, batch, key)
    got = sorted((r.operation_id, r.amount) for r in merged.collect())
    assert got == [("a", None), ("keep", 5), ("new", 7)]
    again = sorted((r.operation_id, r.amount) for r in upsert(merged, batch, key).collect())
    assert again == got


def test_upsert_by_accounts_updates_every_matching_row(spark):
    target = transfers(spark, [tx_row("a", status="queued"), tx_row("a", status="in_progress"), tx_row("z")])
    batch = transfers(spark, [tx_row("a", status="done", amount=9), tx_row("n", frm=None)])
    got = sorted((r.operation_id, r.status, r.amount) for r in upsert_by_accounts(target, batch).collect())
    assert got == [("a", "done", 9), ("a", "done", 9), ("n", "done", 100), ("z", "done", 100)]


def test_load_refuses_repeated_key_and_append_refuses_stored_key(spark):
    wh = new_wh(spark)
    day = [tx_row("a", when="2022-10-01 10:00:00")]
    wh.adopt(STAGED_TRANSFERS, transfers(spark, day))
    with pytest.raises(ingest.DuplicateKeyError):
        ingest.append_batch(wh, ingest.TRANSFER_LOAD, transfers(spark, day), "append-test")
    assert wh.count(STAGED_TRANSFERS) == 1


def test_empty_day_writes_nothing(spark):
    wh = new_wh(spark)
    wh.adopt(STAGED_TRANSFERS, transfers(spark, [tx_row("a")]))
    source = transfers(spark, [tx_row("b", when="2022-10-03 10:00:00")])
    counts = ingest.ingest_transfers_day(wh, source, "2022-10-05")
    assert counts["rows_after"] == counts["rows_before"] == 1
    assert wh.count(QUARANTINE_TRANSFERS) == 0


def test_ingest_is_repeatable_and_quarantines(spark):
    wh = new_wh(spark)
    wh.adopt(STAGED_TRANSFERS, transfers(spark, [tx_row("a", amount=1)]))
    source = transfers(spark, [tx_row("a", amount=2), tx_row("x" * 61), tx_row("b", when="2022-10-01 23:59:59.700")])
    first = ingest.ingest_transfers_day(wh, source, "2022-10-01")
    snapshot = sorted(map(tuple, wh.read(STAGED_TRANSFERS).select(*TRANSFER_COLUMNS, "day").collect()))
    ingest.ingest_transfers_day(wh, source, "2022-10-01")
    assert sorted(map(tuple, wh.read(STAGED_TRANSFERS).select(*TRANSFER_COLUMNS, "day").collect())) == snapshot
    assert first["updated_rows"] == 1 and first["inserted_rows"] == 1 and first["rejected_rows"] == 1
    days = {r.operation_id: r.day for r in wh.read(STAGED_TRANSFERS).collect()}
    assert days["b"] == dt.date(2022, 10, 2)
    assert [r.reason for r in wh.read(QUARANTINE_TRANSFERS).collect()] == ["id_too_long"]


def test_refresh_empties_a_day_without_eligible_rows(spark):
    wh = new_wh(spark)
    old = spark.createDataFrame(
        [
            (ts("2022-10-01 00:00:00"), 430, Decimal(1), 1, Decimal(1), 1),
            (ts("2022-10-02 00:00:00"), 430, Decimal(2), 2, Decimal(2), 2),
        ],
        "date_update timestamp_ntz, currency_from int, amount_total decimal(16,2), cnt_transactions int, "
        "avg_transactions_per_account decimal(16,2), cnt_accounts_make_transactions int",
    )
    wh.adopt(MART_TABLE, old)
    wh.adopt(STAGED_TRANSFERS, transfers(spark, [tx_row("a", status="queued", when="2022-10-01 10:00:00")]))
    mart.refresh_mart_day(wh, "2022-10-02")
    mart.refresh_mart_day(wh, "2022-10-02")
    left = [r.date_update for r in wh.read(MART_TABLE).select(*MART_COLUMNS).collect()]
    assert left == [ts("2022-10-02 00:00:00")]


def test_backfill_equals_daily_runs(spark):
    rows = [
        tx_row("a", when="2022-10-01 23:59:59.700", amount=1),
        tx_row("a", when="2022-10-02 00:00:00.200", amount=2),
        tx_row("b", when="2022-10-02 12:00:00"),
        tx_row("c", when="2022-10-03 08:00:00", cur=440),
        tx_row("c", when="2022-10-03 08:00:00.100", cur=440, status="chargeback"),
    ]
    source = transfers(spark, rows)
    rate_src = rates(spark, [("2022-10-02 00:00:00", 430, 420, "1.500"), ("2022-10-03 00:00:00", 440, 420, "0.500")])
    from fxmart.plans import daily

    one = new_wh(spark)
    daily.backfill(one, source, rate_src, "2022-10-01", "2022-10-03")
    other = new_wh(spark)
    for d in ("2022-10-01", "2022-10-02", "2022-10-03"):
        ingest.ingest_rates_day(other, rate_src, d)
        ingest.ingest_transfers_day(other, source, d)
    for d in ("2022-10-02", "2022-10-03", "2022-10-04"):
        mart.refresh_mart_day(other, d)
    for table in (STAGED_TRANSFERS, MART_TABLE):
        assert sorted(map(tuple, one.read(table).collect())) == sorted(map(tuple, other.read(table).collect()))
    amounts = {r.operation_id: r.amount for r in one.read(STAGED_TRANSFERS).collect()}
    assert amounts["a"] == 2


@pytest.mark.parametrize(
    "day,tier,grain",
    [
        ("2022-12-31", "2022-01-01", "year"),
        ("2023-01-15", "2023-01-01", "month"),
        ("2023-11-30", "2023-11-01", "month"),
        ("2023-12-02", "2023-12-02", "day"),
    ],
)
def test_storage_tiers(spark, day, tier, grain):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date")
    row = df.select(storage_tier("d", "2024-02-15").alias("t"), tier_grain("d", "2024-02-15").alias("g")).first()
    assert row.t == dt.date.fromisoformat(tier) and row.g == grain


def test_landed_lines(spark):
    header = "operation_id,account_number_from,account_number_to,currency_code,country,status,transaction_type,amount,transaction_dt"
    name = "transactions/2022-10-01/shard-0000.csv"
    made_up = [
        (name, 1, header),
        (name, 2, 'a,1,2,430,"Isles of Vey, The",done,sbp_incoming,5,2022-10-01 10:00:00.123\r'),
        (name, 3, "b,1,,430,,done,sbp_incoming, 7 ,2022-10-01T10:00:00"),
        (name, 4, "c,1,2,430,x,done,sbp_incoming,12a,2022-10-01 10:00:00"),
        (name, 5, "d,1,2,430,x,done,sbp_incoming,5,2022-10-01 10:00:00,EXTRA"),
        (name, 6, "   "),
        (name, 7, "e,1,2,430,x,,sbp_incoming,5,2022-10-01 10:00:00"),
        (name, 8, "f,1,2,430,x,done,sbp_incoming,5,2022-13-01 10:00:00"),
        (name, 9, 'g,1,2,430,"say ""hi""",done,sbp_incoming,5,2022-10-01 10:00:00'),
    ]
    lines = spark.createDataFrame(made_up, LANDED_LINES_SCHEMA)
    good = {r.operation_id: r for r in landed.good_rows(lines, landed.TRANSFER_FILES).collect()}
    assert set(good) == {"a", "b", "g"}
    assert good["a"].country == "Isles of Vey, The" and good["a"].transaction_dt == ts("2022-10-01 10:00:00.123")
    assert good["b"].account_number_to is None and good["b"].country is None and good["b"].amount == 7
    assert good["g"].country == 'say "hi"'
    bad = {r.line_no: r.reason for r in landed.rejects(lines).collect()}
    assert bad == {4: "bad_number", 5: "field_count", 7: "null_value", 8: "bad_timestamp"}


def test_very_long_malformed_lines_are_rejected_quickly(spark):
    # Invented damaged lines: 100,000 pairs of quotes, as many commas, and a quoted field that holds both.
    damaged = ['""' * 100_000, "," * 100_000, 'a,"' + '"",' * 100_000 + '",b', '"' + "," * 100_000]
    header = ",".join(TRANSFER_COLUMNS)
    lines = [("transactions/2024-01-01/shard-0001.csv", i, line) for i, line in enumerate([header, *damaged], 1)]
    began = time.monotonic()
    found = landed.rejects(spark.createDataFrame(lines, LANDED_LINES_SCHEMA)).select("line_no", "reason").collect()
    assert {tuple(r) for r in found} == {(i, "field_count") for i in range(2, 6)}
    assert time.monotonic() - began < 60


def test_landed_values_too_long_are_quarantined_with_their_line(spark):
    header = ",".join(TRANSFER_COLUMNS)
    name = "transactions/2022-10-01/shard-0000.csv"
    good = "a,1,2,430,x,done,sbp_incoming,5,2022-10-01 10:00:00"
    made_up = [
        (name, 1, header),
        (name, 2, good),
        (name, 3, good),
        (name, 4, f"b,1,2,430,{'y' * 31},done,sbp_incoming,5,2022-10-01 10:00:00"),
        (name, 5, "c,1,2,430,x,done,sbp_incoming,many,2022-10-01 10:00:00"),
    ]
    wh = new_wh(spark)
    counts = ingest.load_landed(wh, spark.createDataFrame(made_up, LANDED_LINES_SCHEMA), ingest.TRANSFER_LOAD, "landed")
    lines = sorted((r.file_name, r.line_no, r.reason) for r in wh.read(QUARANTINE_LINES).collect())
    assert lines == [(name, 4, "country_too_long"), (name, 5, "bad_number")]
    assert [r.operation_id for r in wh.read(STAGED_TRANSFERS).collect()] == ["a"]
    assert (counts["source_rows"], counts["distinct_rows"], counts["malformed_lines"]) == (2, 1, 2)


def test_landed_rate_lines(spark):
    name = "currencies/2022-10-01/shard-0000.csv"
    made_up = [
        (name, 1, "date_update,currency_code,currency_code_with,currency_code_div"),
        (name, 2, "2022-10-01 00:00:00,430,420,1.080"),
        (name, 3, '2022-10-01 00:00:00,430,410,"0,264"'),
        (name, 4, "2022-10-01 00:00:00,430,440,"),
        (name, 5, "2022-10-01 00:00:00,430,450,100.000"),
        (name, 6, "2022-10-01 00:00:00,430,460,1.0805"),
    ]
    lines = spark.createDataFrame(made_up, LANDED_LINES_SCHEMA)
    assert [r.line_no for r in landed.good_rows(lines, landed.RATE_FILES).collect()] == [2]
    bad = {r.line_no: r.reason for r in landed.rejects(lines).collect()}
    assert bad == {3: "bad_number", 4: "null_value", 5: "bad_number", 6: "bad_number"}


def test_csv_round_trip(spark):
    from fxmart.sources import csv_files
    from fxmart.specs import TRANSFERS_SCHEMA

    rows = transfers(
        spark,
        [
            tx_row("a", country='comma, "quote"', when="2022-10-01 10:00:00.123456"),
            tx_row("b", country=None, amount=None),
            tx_row("c", country="line\nbreak"),
            tx_row("d", country=" lead and trail "),
            tx_row("e", country=""),
            tx_row("f", country='"'),
        ],
    )
    root = fresh_folder(spark, "csv-test")
    folder = csv_files.write_day_csv(rows, root, "transactions", "2022-10-01")
    csv_files.write_day_csv(rows, root, "transactions", "2022-10-01")
    back = csv_files.read_day_csv(spark, folder, TRANSFERS_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    text = "".join(r.value for r in spark.read.text(folder).collect())
    assert '"comma, ""quote"""' in text and "2022-10-01 10:00:00.123456" in text


def test_restart_after_partial_publish(spark):
    source = transfers(spark, [tx_row("a", when="2022-10-01 23:59:59.800"), tx_row("b", when="2022-10-01 09:00:00")])
    start = transfers(spark, [tx_row("old", when="2022-10-02 09:00:00")])
    clean = new_wh(spark)
    clean.adopt(STAGED_TRANSFERS, start)
    ingest.ingest_transfers_day(clean, source, "2022-10-01")
    stopped = new_wh(spark)
    stopped.adopt(STAGED_TRANSFERS, start)
    rows = ingest.extract_day(source, "transaction_dt", "2022-10-01")
    run = ingest.stage_load(stopped, ingest.TRANSFER_LOAD, rows, "transfers-2022-10-01", run_id="r1")
    merged = run.load("merged")
    stopped.overwrite_days(STAGED_TRANSFERS, merged.where(F.col("day") == F.lit(dt.date(2022, 10, 2))))
    ingest.ingest_transfers_day(stopped, source, "2022-10-01", run_id="r1")
    assert sorted(map(tuple, clean.read(STAGED_TRANSFERS).collect())) == sorted(
        map(tuple, stopped.read(STAGED_TRANSFERS).collect())
    )


def test_csv_checked_read_splits_rejects(spark):
    import os

    from fxmart.sources import csv_files
    from fxmart.specs import TRANSFERS_SCHEMA

    folder = fresh_folder(spark, "csv-rejects")
    os.makedirs(folder, exist_ok=True)
    header = ",".join(TRANSFER_COLUMNS)
    # Made-up lines: one good, one with a non-numeric amount, one with an extra field.
    lines = [
        header,
        "a,1,2,430,x,done,sbp_incoming,5,2022-10-01 10:00:00.000000",
        "b,1,2,430,x,done,sbp_incoming,12a,2022-10-01 10:00:00.000000",
        "c,1,2,430,x,done,sbp_incoming,5,2022-10-01 10:00:00.000000,EXTRA",
    ]
    with open(os.path.join(folder, "part-0000.csv"), "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    read = csv_files.read_day_csv_labelled(spark, folder, TRANSFERS_SCHEMA).collect()
    assert [r.operation_id for r in read if r[csv_files.CORRUPT] is None] == ["a"]
    assert sorted(r[csv_files.CORRUPT].split(",")[0] for r in read if r[csv_files.CORRUPT] is not None) == ["b", "c"]


def test_reset_empties_tables(spark):
    wh = new_wh(spark)
    wh.adopt(STAGED_TRANSFERS, transfers(spark, [tx_row("a"), tx_row("b", when="2022-10-02 10:00:00")]))
    wh.init_tables()
    assert wh.count(STAGED_TRANSFERS) == 2
    wh.init_tables(reset=True)
    assert wh.count(STAGED_TRANSFERS) == 0


def test_restart_keeps_rows_that_other_loads_stored_since(spark):
    early = transfers(spark, [tx_row("a", when="2022-10-01 23:59:59.800")])
    both = transfers(spark, [tx_row("a", when="2022-10-01 23:59:59.800"), tx_row("b", when="2022-10-02 09:00:00")])
    wh = new_wh(spark)
    # The first day's load stops before it replaces any day; its row rounds into the second day.
    rows = ingest.extract_day(early, "transaction_dt", "2022-10-01")
    ingest.stage_load(wh, ingest.TRANSFER_LOAD, rows, "transfers-2022-10-01")
    ingest.ingest_transfers_day(wh, both, "2022-10-02")
    ingest.ingest_transfers_day(wh, both, "2022-10-01")
    assert sorted(r.operation_id for r in wh.read(STAGED_TRANSFERS).collect()) == ["a", "b"]


def test_stopped_merge_by_accounts_is_finished_first(spark):
    rows = transfers(spark, [tx_row("a", frm=None), tx_row("b", when="2022-10-02 10:00:00")])
    clean, stopped = new_wh(spark), new_wh(spark)
    ingest.load_by_accounts(clean, rows, "m")
    publish = ingest._publish_by_accounts

    def stop_midway(wh, run):
        merged = run.load("merged")
        wh.overwrite_days(STAGED_TRANSFERS, merged.where(F.col("day") == F.lit(dt.date(2022, 10, 1))))
        raise OSError("stopped")

    ingest._publish_by_accounts = stop_midway
    try:
        with pytest.raises(OSError):
            ingest.load_by_accounts(stopped, rows, "m")
    finally:
        ingest._publish_by_accounts = publish
    other = transfers(spark, [tx_row("c", when="2022-10-02 11:00:00")])
    for wh in (clean, stopped):
        ingest.load_batch(wh, ingest.TRANSFER_LOAD, other, "other")
    got = [sorted(map(str, wh.read(STAGED_TRANSFERS).collect())) for wh in (clean, stopped)]
    assert got[0] == got[1] and len(got[0]) == 3


def test_corrected_rows_leave_quarantine(spark):
    wh = new_wh(spark)
    ingest.ingest_transfers_day(wh, transfers(spark, [tx_row("a", country="x" * 31)]), "2022-10-01")
    assert wh.read("quarantine_transfers").count() == 1
    ingest.ingest_transfers_day(wh, transfers(spark, [tx_row("a", country="x")]), "2022-10-01")
    assert wh.read("quarantine_transfers").count() == 0 and wh.count(STAGED_TRANSFERS) == 1


def test_landed_times_and_open_quotes(spark):
    # Made-up lines of an export, each with one thing to check.
    rates = ["date_update,currency_code,currency_code_with,currency_code_div", "2022-10-01 00:00:59,430,420,1.5"]
    rates += ["2022-10-01T00:00:00,430,420,1.5", "2022-10-01 00:00:60,430,420,1.5"]
    moves = [",".join(TRANSFER_COLUMNS), "a,1,2,430,x,done,sbp_incoming,5,2022-10-01T10:00:00", '"a,1,2,430,x,done,sbp_incoming,5,2022-10-01 10:00:00']
    named = [("currencies/d/s.csv", i, t) for i, t in enumerate(rates, 1)] + [("transactions/d/s.csv", i, t) for i, t in enumerate(moves, 1)]
    lines = spark.createDataFrame(named, "file_name string, line_no int, line string")
    assert sorted((r.file_name[0], r.line_no, r.reason) for r in landed.rejects(lines).collect()) == [
        ("c", 3, "bad_timestamp"),
        ("c", 4, "bad_timestamp"),
        ("t", 3, "field_count"),
    ]


def test_repeats_are_found_however_few_bits_mark_them(spark, monkeypatch):
    from fxmart.operators import merge

    rows = [tx_row("a", amount=i % 3, when=f"2022-10-01 10:00:00.{i % 4}00") for i in range(8)]
    rows += [tx_row(f"single{i}") for i in range(20)] + [tx_row("t", status=None)] * 2 + [tx_row("x" * 61)]
    tx = transfers(spark, rows)

    def outcomes():
        return sorted(map(str, prepare_transfers(tx, F.to_date("transaction_dt")).collect()))

    key = merge.typed_key(merge.TRANSFERS)
    marked = {r.operation_id for r in merge.mark_repeats(tx, key).where("_repeats").collect()}
    assert marked == {"a", "t"}
    few = outcomes()
    monkeypatch.setattr(merge, "REPEAT_BITS", 1)
    assert merge.mark_repeats(tx, key).where("not _repeats").isEmpty()
    assert outcomes() == few
