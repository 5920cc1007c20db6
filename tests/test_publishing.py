"""Tables that start from rows elsewhere, published mart versions, late chargebacks and the first set-up, on made-up rows."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from fxmart import entrypoints as ep
from fxmart.operators import metrics
from fxmart.plans import chargebacks, compaction, ingest, mart, setup
from fxmart.session import fresh_folder
from fxmart.sources.versions import VersionError
from fxmart.sources.warehouse import MART_TABLE, STAGED_TRANSFERS, Warehouse
from fxmart.specs import MART_COLUMNS, MART_SCHEMA, TRANSFER_COLUMNS
from tests.compare import rows_of
from tests.rows import rates, transfers, ts, tx_row
from tests.test_edge_cases import new_wh

FIRST, SECOND, THIRD = (dt.date(2022, 10, d) for d in (1, 2, 3))


def mart_row(day: str, total: str, n: int = 1):
    return (ts(day), 430, Decimal(total), n, Decimal("1.00"), n)


def test_a_daily_job_writes_only_the_days_it_touches(spark, small_dir):
    start = ep.read_table(spark, small_dir, "staged_transfers")
    wh = new_wh(spark)
    wh.start_from(STAGED_TRANSFERS, start)
    before = wh.count(STAGED_TRANSFERS)
    counts = ingest.ingest_transfers_day(wh, ep.read_table(spark, small_dir, "transfers"), "2023-07-20")
    assert counts["inserted_rows"] + counts["updated_rows"] > 0
    assert set(wh.written_days(STAGED_TRANSFERS)) <= {dt.date(2023, 7, 20), dt.date(2023, 7, 21)}
    assert wh.count(STAGED_TRANSFERS) == before + counts["inserted_rows"] == counts["rows_after"]


def test_starting_rows_give_way_to_written_days(spark):
    start = transfers(spark, [tx_row("a"), tx_row("b", when="2022-10-02 10:00:00"), tx_row("c", when="2022-10-03 10:00:00")])
    wh = new_wh(spark)
    wh.start_from(STAGED_TRANSFERS, start)

    def ids(warehouse=wh, days=None):
        return sorted(r.operation_id for r in warehouse.read(STAGED_TRANSFERS, days).collect())

    ingest.append_batch(wh, ingest.TRANSFER_LOAD, transfers(spark, [tx_row("d")]), "append")
    assert ids() == ["a", "b", "c", "d"] and wh.written_days(STAGED_TRANSFERS) == [FIRST]
    wh.clear_days(STAGED_TRANSFERS, [SECOND])
    assert ids() == ["a", "c", "d"] and ids(days=[SECOND, THIRD]) == ["c"] and ids(days=[]) == []
    # The same folder opened under another name, as a later session would.
    later = Warehouse(spark, wh.root, f"t_{uuid.uuid4().hex[:10]}")
    later.init_tables()
    later.start_from(STAGED_TRANSFERS, start)
    assert ids(later) == ["a", "c", "d"]


def test_readers_see_one_version(spark):
    versions = ep.mart_versions(new_wh(spark))
    assert versions.read().count() == 0
    with pytest.raises(VersionError):
        versions.roll_back()
    old, new = (spark.createDataFrame([mart_row("2022-10-01", total)], MART_SCHEMA) for total in ("1.00", "2.00"))
    versions.publish(old)
    versions.publish(new)
    for broken in (new.unionByName(new), new.selectExpr("cast(null as timestamp_ntz) date_update", *MART_COLUMNS[1:])):
        with pytest.raises(VersionError):
            versions.publish(broken)
    assert rows_of(versions.read()) == rows_of(new) and rows_of(versions.read("previous")) == rows_of(old)
    versions.roll_back()
    assert rows_of(versions.read()) == rows_of(old)


def test_a_late_chargeback_rewrites_the_day_of_its_operation(spark):
    wh = new_wh(spark)
    wh.start_from(STAGED_TRANSFERS, transfers(spark, [tx_row("a"), tx_row("b"), tx_row("c", when="2022-10-02 10:00:00")]))
    versions = ep.mart_versions(wh)
    # Totals that don't follow from the rows, to show which days stay as they are.
    versions.publish(spark.createDataFrame([mart_row("2022-10-01", "7.00"), mart_row("2022-10-02", "8.00")], MART_SCHEMA))
    arriving = transfers(spark, [tx_row("a", status="chargeback", when="2022-12-01 10:00:00"), tx_row("d", when="2022-12-01 11:00:00")])
    for _ in range(2):
        done = chargebacks.restate_chargebacks(wh, versions, arriving, rates(spark, []), "2022-12-01", "2022-12-01")
        assert done["restated_days"] == [FIRST]
        totals = {r.date_update.date(): r.amount_total for r in versions.read().collect()}
        assert totals == {FIRST: Decimal("100.00"), SECOND: Decimal("8.00"), dt.date(2022, 12, 1): Decimal("100.00")}


def test_a_figure_that_does_not_fit_keeps_the_live_version(spark):
    wh = new_wh(spark)
    wh.start_from(STAGED_TRANSFERS, transfers(spark, [tx_row("a", amount=10**17)]))
    versions = ep.mart_versions(wh)
    live = spark.createDataFrame([mart_row("2022-10-01", "7.00")], MART_SCHEMA)
    versions.publish(live)
    with pytest.raises(mart.MartValueError):
        mart.publish_days(wh, versions, [FIRST], "too-large")
    assert rows_of(versions.read()) == rows_of(live)


def test_set_up_refuses_tables_that_exist(spark):
    wh = Warehouse(spark, fresh_folder(spark, "new"), f"t_{uuid.uuid4().hex[:10]}")
    tx = transfers(spark, [tx_row("a"), tx_row("a", amount=200, when="2022-10-01 10:00:00.100"), tx_row("x", when=None)])
    setup.init_warehouse(wh, tx, rates(spark, []))
    assert [(r.amount_total, r.cnt_transactions) for r in wh.read(MART_TABLE).collect()] == [(Decimal("200.00"), 1)]
    with pytest.raises(setup.TableExistsError):
        setup.init_warehouse(wh, tx, rates(spark, []))
    setup.init_warehouse(wh, transfers(spark, [tx_row("b", amount=5)]), rates(spark, []), reset=True)
    stored = wh.read(STAGED_TRANSFERS).select(*TRANSFER_COLUMNS)
    assert rows_of(metrics.global_metrics(stored, rates(spark, []))) == rows_of(wh.read(MART_TABLE).select(*MART_COLUMNS))
    assert stored.count() == 1


def test_moving_tiers_on_keeps_rows_and_unchanged_files(spark):
    start = transfers(spark, [tx_row(f"{m}-{d}", when=f"2023-{m:02}-{d:02} 10:00:00") for m in (1, 2, 5, 6) for d in (1, 2)])
    copy = compaction.TieredCopy(spark, fresh_folder(spark, "tiers"))
    copy.start(start, "2023-06-30")
    before = copy.record()
    changes = {str(r.tier): (r.change, r.rows_before, r.rows_after) for r in copy.advance("2023-08-31").collect()}
    assert changes == {
        "2023-01-01": ("kept", 2, 2),
        "2023-02-01": ("kept", 2, 2),
        "2023-05-01": ("written", 1, 2),
        "2023-05-02": ("removed", 1, 0),
        "2023-06-01": ("kept", 1, 1),
        "2023-06-02": ("kept", 1, 1),
    }
    after = copy.record()
    assert all(after[tier]["path"] == before[tier]["path"] for tier, (change, _, _) in changes.items() if change == "kept")
    assert rows_of(copy.read().drop("day")) == rows_of(start)
    assert {r.change for r in copy.advance("2023-08-31").collect()} == {"kept"}
