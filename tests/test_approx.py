"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from fxmart.operators import approx
from fxmart.operators.metrics import eligible_rows, global_metrics
from fxmart.operators.rates import usd_rates, with_rate
from fxmart.sources.parquet import read_table
from tests.conftest import data_root


def _tables(spark):
    folder = os.path.join(data_root(), "sf0.01")
    return read_table(spark, folder, "transfers"), read_table(spark, folder, "currencies")


def test_daily_senders_within_five_percent(spark):
    tx, rates = _tables(spark)
    est = approx.approx_daily_senders(tx).toPandas()
    exact = global_metrics(tx, rates).select(
        F.to_date("date_update").alias("day"), F.col("currency_from").alias("currency_code"), "cnt_accounts_make_transactions"
    ).toPandas()
    both = est.merge(exact, on=["day", "currency_code"], how="outer")
    assert len(both) == len(est) == len(exact)
    err = (both.approx_senders - both.cnt_accounts_make_transactions).abs() / both.cnt_accounts_make_transactions
    assert err.max() <= 0.05


def test_quantiles_rank_within_bounds(spark):
    tx, rates = _tables(spark)
    got = approx.approx_amount_quantiles(tx, rates).toPandas()
    values = (
        with_rate(eligible_rows(tx), usd_rates(rates))
        .where(F.col("amount").isNotNull())
        .select(F.trunc("day", "month").alias("month"), "currency_code", (F.col("amount") * F.col("rate")).cast("double").alias("v"))
        .toPandas()
    )
    for _, row in got.iterrows():
        same_cur = values.currency_code.isna() if pd.isna(row.currency_code) else values.currency_code == row.currency_code
        group = values[(values.month == row.month) & same_cur].v.sort_values().to_numpy()
        n = len(group)
        assert n == row.n_values
        for q, reported in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = (group < reported).sum()
            hi = (group <= reported).sum()
            ok_rank = hi >= (q - 0.01) * n and lo <= (q + 0.01) * n
            exact = group[max(int(-(-q * n // 1)) - 1, 0)]
            assert ok_rank or abs(reported - exact) <= 0.05 * abs(exact)


def test_heavy_senders_exact_shares(spark):
    tx, _ = _tables(spark)
    rows = eligible_rows(tx).groupBy("account_number_from").count().toPandas()
    rows["share"] = rows["count"] / rows["count"].sum()
    want = set(rows[rows.share >= 0.01].account_number_from)
    got = {r.account_number_from: r.share for r in approx.heavy_senders(tx).collect()}
    assert set(got) == want
    for acct, share in got.items():
        assert abs(share - rows.set_index("account_number_from").share[acct]) <= 0.001


def test_daily_senders_sketch_at_every_size(spark):
    from fxmart.operators.approx import approx_daily_senders
    from tests.rows import transfers, tx_row

    base = transfers(spark, [tx_row("a")]).drop("account_number_from", "currency_code")
    sizes = spark.createDataFrame([(978, 1), (840, 50), (430, 5000)], "currency_code int, n int")
    rows = base.crossJoin(sizes).selectExpr("*", "explode(sequence(1L, n)) AS account_number_from")
    for r in approx_daily_senders(rows).join(sizes, "currency_code").collect():
        assert abs(r.approx_senders - r.n) <= 0.05 * r.n
