"""A hand-checked case covering every filter, day edges, the rate fallback and the chargeback modes."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fxmart.operators.metrics import global_metrics, ordered
from tests.rows import rates, transfers

# Made-up operations of October 2022.
GOLDEN_TX = [
    ("a", 1, 2, 430, "x", "queued", "sbp_incoming", 1000, "2022-10-01 09:59:59"),
    ("a", 1, 2, 430, "x", "done", "sbp_incoming", 1000, "2022-10-01 10:00:00"),
    ("b", 1, 3, 430, "x", "done", "transfer_incoming", 201, "2022-10-01 11:00:00"),
    ("c", 2, 1, 430, "x", "done", "sbp_outgoing", -100, "2022-10-01 12:00:00"),
    ("d", 3, 1, 420, "x", "done", "c2a_incoming", 500, "2022-10-01 13:00:00"),
    ("d", 3, 1, 420, "x", "chargeback", "c2a_incoming", 500, "2022-10-02 13:00:00"),
    ("d", 3, 1, 420, "x", "chargeback", "c2a_incoming", 500, "2022-10-03 13:00:00"),
    ("e", 4, 1, 420, "x", "done", "transfer_outgoing", 70, "2022-10-01 23:59:59"),
    ("f", 5, 1, 450, "x", "done", "c2b_partner_incoming", 300, "2022-10-01 00:00:00"),
    ("g", -1, 1, 430, "x", "done", "sbp_incoming", 999, "2022-10-01 14:00:00"),
    ("h", 1, 0, 430, "x", "done", "sbp_incoming", 999, "2022-10-01 14:00:00"),
    ("i", None, 2, 430, "x", "done", "sbp_incoming", 999, "2022-10-01 14:00:00"),
    ("j", 1, 2, 430, "x", "done", "authorisation", 999, "2022-10-01 14:00:00"),
    ("k", 1, 2, 430, "x", "done", "c2b_partner_outgoing", 999, "2022-10-01 14:00:00"),
    ("l", 1, 2, 430, "x", "done", "sbp_incoming", 10, "2022-10-02 00:00:00"),
]
GOLDEN_RATES = [
    ("2022-10-01 00:00:00", 430, 420, "1.050"),
    ("2022-10-01 00:00:00", 430, 410, "9.000"),
    ("2022-10-02 00:00:00", 430, 420, "2.000"),
]

SHARED = [
    ("2022-10-01", 430, "1156.05", 3, "1.50", 2),
    ("2022-10-01", 450, "300.00", 1, "1.00", 1),
    ("2022-10-02", 430, "20.00", 1, "1.00", 1),
]
EXPECTED = {
    "keep": [("2022-10-01", 420, "570.00", 2, "1.00", 2), *SHARED],
    "fanout": [("2022-10-01", 420, "1070.00", 2, "1.00", 2), *SHARED],
    "exclude": [("2022-10-01", 420, "70.00", 1, "1.00", 1), *SHARED],
}


@pytest.mark.parametrize("mode", ["keep", "fanout", "exclude"])
def test_golden_mart(spark, mode):
    out = ordered(global_metrics(transfers(spark, GOLDEN_TX), rates(spark, GOLDEN_RATES), mode)).collect()
    got = [
        (
            r.date_update.date().isoformat(),
            r.currency_from,
            str(r.amount_total),
            r.cnt_transactions,
            str(r.avg_transactions_per_account),
            r.cnt_accounts_make_transactions,
        )
        for r in out
    ]
    assert got == sorted(EXPECTED[mode], key=lambda r: (r[0], r[1]))


def test_ratio_rounds_half_away_from_zero(spark):
    # 201 made-up operations from 200 senders: the ratio is 1.005, reported 1.01.
    rows = [(f"op{i}", 1000 + (i % 200), 7, 430, "x", "done", "sbp_incoming", 1, "2022-10-05 10:00:00") for i in range(201)]
    out = global_metrics(transfers(spark, rows), rates(spark, GOLDEN_RATES)).collect()
    assert len(out) == 1
    assert out[0].avg_transactions_per_account == Decimal("1.01")
    assert out[0].cnt_transactions == 201 and out[0].cnt_accounts_make_transactions == 200


def test_exact_repeats_count_once_and_missing_rate_is_one(spark):
    row = ("r", 1, 2, 999, "x", "done", "sbp_incoming", 250, "2022-10-07 08:00:00")
    out = global_metrics(transfers(spark, [row, row]), rates(spark, GOLDEN_RATES)).collect()
    assert [(o.currency_from, str(o.amount_total), o.cnt_transactions) for o in out] == [(999, "250.00", 1)]


def test_dashboard_panels_against_pandas(spark):
    import os

    from fxmart.operators.reports import dashboard_panels, repair_mart_columns
    from fxmart.sources.parquet import read_table
    from tests.conftest import data_root

    mart = read_table(spark, os.path.join(data_root(), "sf0.001"), "mart_metrics")
    panels = dashboard_panels(mart).toPandas()
    fixed = repair_mart_columns(mart).toPandas()
    daily = panels[panels.grain == "day"]
    assert len(daily) == 5 * len(fixed)
    ops = daily[daily.panel == "operations"].set_index(["period", "currency_from"]).value.astype(float)
    fixed["period"] = fixed.date_update.dt.date
    want = fixed.set_index(["period", "currency_from"]).cnt_transactions.astype(float)
    assert ops.sort_index().tolist() == want.sort_index().tolist()
    shares = daily[daily.panel == "share_of_day"].groupby("period").value.apply(lambda v: float(sum(x for x in v if x is not None)))
    assert all(abs(s - 1.0) < 1e-4 for s in shares if s != 0)
    monthly = panels[(panels.grain == "month") & (panels.panel == "operations")].value.astype(float).sum()
    assert monthly == float(fixed.cnt_transactions.sum())
