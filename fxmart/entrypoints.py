"""Named jobs over a folder of source tables.

Each function takes a session and the folder holding the source tables
(``transfers``, ``currencies``, ``landed_lines``, ``staged_transfers``,
``staged_rates``, ``mart_metrics``) and returns the job's result as a
DataFrame. Jobs with side effects write into a fresh warehouse under the
session's scratch folder and return the written table read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxmart.functions.timefn import as_date, day_range
from fxmart.operators import approx, metrics, operations, quality, reports
from fxmart.operators.rates import usd_rates as choose_usd_rates
from fxmart.plans import arrivals, chargebacks, compaction, daily, day_files, ingest, mart, monthly_reports, restate, setup
from fxmart.plans.runs import RunFolder
from fxmart.session import fresh_folder
from fxmart.sources import csv_files, landed
from fxmart.sources.parquet import read_table
from fxmart.sources.versions import Versions
from fxmart.sources.warehouse import MART_TABLE, STAGED_RATES, STAGED_TRANSFERS, Warehouse
from fxmart.specs import MART, MART_COLUMNS, RATES, TRANSFER_COLUMNS, TRANSFERS

LOAD_AUDIT_SCHEMA = T.StructType([T.StructField(f, T.LongType()) for f in ingest.COUNT_FIELDS])

# Default parameters of the named jobs: the days and ranges they run for unless told otherwise.
SINGLE_DAY = dt.date(2024, 1, 15)
EXTRACT_DAY = dt.date(2024, 2, 29)
INGEST_DAY = dt.date(2023, 7, 20)
RATES_DAY = dt.date(2023, 12, 20)
RUN_DATE = dt.date(2023, 7, 21)
EXPORT_DAY = dt.date(2024, 3, 15)
FILES_DAY = dt.date(2023, 7, 24)
ARRIVALS_FIRST, ARRIVALS_END = dt.date(2023, 7, 10), dt.date(2023, 7, 24)
EMPTY_DAY = dt.date(2022, 9, 30)
CLEAR_DAY = dt.date(2023, 5, 1)
TIER_AS_OF = dt.date(2024, 9, 30)
TIERS_BEFORE, TIERS_AFTER = dt.date(2023, 9, 30), dt.date(2024, 1, 31)
MONTH_FIRST, MONTH_LAST = dt.date(2023, 7, 1), dt.date(2023, 7, 31)
RATES_MONTH_FIRST, RATES_MONTH_LAST = dt.date(2023, 12, 1), dt.date(2023, 12, 31)
SPAN_FIRST, SPAN_LAST = dt.date(2022, 10, 1), dt.date(2024, 9, 30)


def _tx(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transfers")


def _rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "currencies")


# --- the mart ---------------------------------------------------------------


def global_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-currency mart over all history, chargebacks kept."""
    return metrics.global_metrics(_tx(spark, folder), _rates(spark, folder), "keep")


def global_metrics_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mart where an operation's amount counts once per chargeback row."""
    return metrics.global_metrics(_tx(spark, folder), _rates(spark, folder), "fanout")


def global_metrics_exclude(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mart with charged-back operations left out."""
    return metrics.global_metrics(_tx(spark, folder), _rates(spark, folder), "exclude")


def global_metrics_day(spark: SparkSession, folder: str, day: dt.date | str = SINGLE_DAY) -> DataFrame:
    """The mart rows of a single day, as the daily refresh computes them."""
    day = as_date(day)
    return metrics.global_metrics(_tx(spark, folder), _rates(spark, folder), "keep", day, day)


def global_metrics_from_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The mart computed over the staging tables instead of the source."""
    return metrics.global_metrics(
        read_table(spark, folder, "staged_transfers"), read_table(spark, folder, "staged_rates"), "keep"
    )


# --- the rows behind the mart ----------------------------------------------


def eligible_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transfers rows that count toward the mart, with their day."""
    return metrics.eligible_rows(_tx(spark, folder))


def chargeback_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Charged-back operations with their number of chargeback rows and when."""
    return metrics.chargeback_operations(_tx(spark, folder))


def usd_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rate into the reporting currency chosen per day and currency."""
    return choose_usd_rates(_rates(spark, folder)).select("day", "currency_code", "rate", "n_quotes")


def fx_convert(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct eligible row converted with its day's rate."""
    return metrics.fx_convert(_tx(spark, folder), _rates(spark, folder))


def rows_of_day(spark: SparkSession, folder: str, day: dt.date | str = EXTRACT_DAY) -> DataFrame:
    """All transfers rows of one calendar day, repeats kept."""
    return _tx(spark, folder).where(day_range("transaction_dt", day)).select(*TRANSFER_COLUMNS)


# --- conforming and checks --------------------------------------------------

def conform_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Source transfers typed as in staging, times rounded to whole seconds."""
    return quality.conform_transfers(_tx(spark, folder))


def conform_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Source rates typed as in staging, times rounded to whole seconds."""
    return quality.conform_rates(_rates(spark, folder))


def key_violations_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key values of the source transfers that staging would refuse."""
    return quality.key_violations_transfers(_tx(spark, folder))


def key_violations_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rate keys with nulls or repeats, and pair-days quoted with several rates."""
    return quality.key_violations_rates(_rates(spark, folder))


def constraint_violations_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Source transfer rows breaking a staging column constraint, with reasons."""
    return quality.constraint_violations_transfers(_tx(spark, folder))


def constraint_violations_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Source rate rows breaking a staging constraint, with reasons."""
    return quality.constraint_violations_rates(_rates(spark, folder))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source transfers delivered more than once with identical content."""
    return quality.exact_duplicate_rows(_tx(spark, folder))


def round_to_second(spark: SparkSession, folder: str) -> DataFrame:
    """How each distinct source time rounds to whole seconds."""
    return quality.rounding_report(_tx(spark, folder))


def merge_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows that share the account-based merge key after rounding."""
    return quality.merge_key_collisions(_tx(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct rows of every source and staging table."""
    names = ["transfers", "currencies", "landed_lines", "staged_transfers", "staged_rates", "mart_metrics"]
    return quality.table_row_counts({n: read_table(spark, folder, n) for n in names})


def storage_tier(spark: SparkSession, folder: str, as_of: dt.date | str = TIER_AS_OF) -> DataFrame:
    """Each stored staging day with its age tier and grain."""
    return reports.tier_report(read_table(spark, folder, "staged_transfers"), as_of)


# --- reports ----------------------------------------------------------------


def missing_rate_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible volume per day and currency that fell back to rate 1."""
    return reports.missing_rate_usage(_tx(spark, folder), _rates(spark, folder))


def rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Currency-days without a usable rate into the reporting currency."""
    return reports.rate_gaps(_rates(spark, folder))


def chargeback_restatement_days(spark: SparkSession, folder: str) -> DataFrame:
    """Which earlier mart days each day's chargebacks restate."""
    return reports.chargeback_restatement_days(_tx(spark, folder))


def monthly_currency_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rollup of the mart per currency."""
    return reports.monthly_currency_totals(_tx(spark, folder), _rates(spark, folder))


def currency_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each currency's share of the day's converted total."""
    return reports.currency_share_by_day(_tx(spark, folder), _rates(spark, folder))


def rolling_7day_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day totals per currency."""
    return reports.rolling_7day_metrics(_tx(spark, folder), _rates(spark, folder))


def top_senders_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Ten largest senders by converted volume per month and currency."""
    return reports.top_senders_monthly(_tx(spark, folder), _rates(spark, folder))


def daily_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Operations started per day and the statuses they reached."""
    return reports.daily_status_funnel(_tx(spark, folder))


def chargeback_rate_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Share of completed operations charged back, per month and type."""
    return reports.chargeback_rate_by_type(_tx(spark, folder))


def latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest status step of every operation."""
    return reports.latest_status(_tx(spark, folder))


def processing_time_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Queue-to-done times per day and currency."""
    return reports.processing_time_by_day(_tx(spark, folder))


def blocked_operations_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Blocked operations per day and type."""
    return reports.blocked_operations_daily(_tx(spark, folder))


def account_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last activity and volume of every sending account."""
    return reports.account_activity_span(_tx(spark, folder))


def account_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Operations and amounts between account pairs per currency."""
    return reports.account_pair_flows(_tx(spark, folder))


def daily_type_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Completed volume per day, type and currency."""
    return reports.daily_type_volume(_tx(spark, folder), _rates(spark, folder))


def sender_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the senders who started in a month came back in each later one."""
    return reports.sender_retention_monthly(_tx(spark, folder))


def country_volume_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly converted volume, operations and senders per country of origin."""
    return reports.country_volume_monthly(_tx(spark, folder), _rates(spark, folder))


def late_arrivals_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that reached the source too late for their day's extract, per transaction day."""
    return reports.late_arrivals_daily(read_table(spark, folder, "transfer_arrivals"))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many source rows each daily load quarantines, per reason."""
    return reports.quarantine_report(_tx(spark, folder), _rates(spark, folder))


def build_operations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per operation: latest details, time of every status, number of chargebacks."""
    return operations.build_operations(_tx(spark, folder))


def mart_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Stored mart rows that differ from the mart recomputed from staging."""
    return reports.mart_reconcile(read_table(spark, folder, "mart_metrics"), global_metrics_from_staging(spark, folder))


def staging_source_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how staging differs from the rounded and resolved source."""
    return reports.staging_source_reconcile(_tx(spark, folder), read_table(spark, folder, "staged_transfers"))


# --- jobs that write -------------------------------------------------------

def new_warehouse(spark: SparkSession, folder: str, *start: str) -> Warehouse:
    """A fresh warehouse under the scratch folder, starting from the named existing tables.

    ``start`` names ``staged_transfers``, ``staged_rates`` and ``mart_metrics``
    of ``folder`` as the starting staging tables and mart. They stay where they are; only days that a job changes are written.
    """
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"), f"fxmart_{uuid.uuid4().hex[:12]}")
    wh.init_tables()
    targets = {"staged_transfers": STAGED_TRANSFERS, "staged_rates": STAGED_RATES, "mart_metrics": MART_TABLE}
    for name in start:
        wh.start_from(targets[name], read_table(spark, folder, name))
    return wh


def _staging(wh: Warehouse) -> DataFrame:
    return wh.read(STAGED_TRANSFERS).select(*TRANSFERS.columns)


def _staging_rates(wh: Warehouse) -> DataFrame:
    return wh.read(STAGED_RATES).select(*RATES.columns)


def _mart(wh: Warehouse) -> DataFrame:
    return wh.read(MART_TABLE).select(*MART_COLUMNS)


def ingest_transfers_day(spark: SparkSession, folder: str, day: dt.date | str = INGEST_DAY) -> DataFrame:
    """Staging after loading one day of source transfers."""
    wh = new_warehouse(spark, folder, "staged_transfers")
    ingest.ingest_transfers_day(wh, _tx(spark, folder), day)
    return _staging(wh)


def ingest_rates_day(spark: SparkSession, folder: str, day: dt.date | str = RATES_DAY) -> DataFrame:
    """Staging rates after loading one day of source rates."""
    wh = new_warehouse(spark, folder, "staged_rates")
    ingest.ingest_rates_day(wh, _rates(spark, folder), day)
    return _staging_rates(wh)


def empty_day_guard(spark: SparkSession, folder: str, day: dt.date | str = EMPTY_DAY) -> DataFrame:
    """Staging after loading a day without source rows: unchanged."""
    wh = new_warehouse(spark, folder, "staged_transfers")
    ingest.ingest_transfers_day(wh, _tx(spark, folder), day)
    return _staging(wh)


def load_audit(spark: SparkSession, folder: str, day: dt.date | str = INGEST_DAY) -> DataFrame:
    """Row counts of one daily transfers load."""
    wh = new_warehouse(spark, folder, "staged_transfers")
    counts = ingest.ingest_transfers_day(wh, _tx(spark, folder), day)
    return spark.createDataFrame([counts], LOAD_AUDIT_SCHEMA)


def append_transfers(spark: SparkSession, folder: str, day: dt.date | str = EXPORT_DAY) -> DataFrame:
    """Staging after appending one day's prepared transfers, refusing stored keys."""
    wh = new_warehouse(spark, folder, "staged_transfers")
    day = as_date(day)
    rows = ingest.extract_day(_tx(spark, folder), "transaction_dt", day)
    ingest.append_batch(wh, ingest.TRANSFER_LOAD, rows, f"append-transfers-{day}")
    return _staging(wh)


def stage_batch(spark: SparkSession, folder: str, day: dt.date | str = EXPORT_DAY) -> DataFrame:
    """Size of one day's materialised merge batch and its generated load ids."""
    day = as_date(day)
    rows = ingest.extract_day(_tx(spark, folder), "transaction_dt", day)
    run = RunFolder(spark, "stage_batch", uuid.uuid4().hex)
    batch = run.write("batch", ingest.prepare_batch(ingest.TRANSFER_LOAD, rows))
    kept = batch.where(F.col("outcome") == "kept")
    stats = kept.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("load_id").alias("n_load_ids"),
        F.sum(F.col("load_id").isNull().cast("long")).alias("null_load_ids"),
    ).first()
    run.release()
    return spark.createDataFrame(
        [(stats["n_rows"], stats["n_load_ids"], stats["null_load_ids"] or 0)],
        "n_rows bigint, n_load_ids bigint, null_load_ids bigint",
    )


def partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Staged transfers written day-partitioned and clustered, read back with day."""
    wh = new_warehouse(spark, folder)
    wh.adopt(STAGED_TRANSFERS, read_table(spark, folder, "staged_transfers"))
    return wh.read(STAGED_TRANSFERS).select(*TRANSFERS.columns, "day")


def upsert_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after merging July 2023's prepared transfers on the primary key."""
    wh = new_warehouse(spark, folder, "staged_transfers")
    rows = ingest.extract_day(_tx(spark, folder), "transaction_dt", MONTH_FIRST, MONTH_LAST)
    ingest.load_batch(wh, ingest.TRANSFER_LOAD, rows, f"transfers-{MONTH_FIRST}-{MONTH_LAST}")
    return _staging(wh)


def upsert_transfers_by_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after merging July 2023's prepared transfers on operation, accounts and time."""
    wh = new_warehouse(spark, folder, "staged_transfers")
    rows = ingest.extract_day(_tx(spark, folder), "transaction_dt", MONTH_FIRST, MONTH_LAST)
    ingest.load_by_accounts(wh, rows, f"transfers-{MONTH_FIRST}-{MONTH_LAST}")
    return _staging(wh)


def upsert_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rates after merging December 2023's prepared rates."""
    wh = new_warehouse(spark, folder, "staged_rates")
    rows = ingest.extract_day(_rates(spark, folder), "date_update", RATES_MONTH_FIRST, RATES_MONTH_LAST)
    ingest.load_batch(wh, ingest.RATE_LOAD, rows, f"rates-{RATES_MONTH_FIRST}-{RATES_MONTH_LAST}")
    return _staging_rates(wh)


def clear_mart_day(spark: SparkSession, folder: str, day: dt.date | str = CLEAR_DAY) -> DataFrame:
    """The mart after deleting one day's rows."""
    wh = new_warehouse(spark, folder, "mart_metrics")
    mart.clear_day(wh, day)
    return _mart(wh)


def repair_mart_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The mart after putting right the swapped sender and ratio columns of its old days."""
    wh = new_warehouse(spark, folder, "mart_metrics")
    restate.repair_stored_mart(wh)
    return _mart(wh)


def mart_versions(wh: Warehouse) -> Versions:
    """The published versions of a warehouse's mart."""
    return Versions(wh.spark, wh.path("mart_versions"), MART)


def restate_chargebacks(
    spark: SparkSession, folder: str, first: dt.date | str = MONTH_FIRST, last: dt.date | str = MONTH_LAST
) -> DataFrame:
    """The published mart after loading a period and taking out every operation its chargebacks concern."""
    wh = new_warehouse(spark, folder, "staged_transfers", "staged_rates")
    versions = mart_versions(wh)
    versions.publish(reports.repair_mart_columns(read_table(spark, folder, "mart_metrics")))
    chargebacks.restate_chargebacks(wh, versions, _tx(spark, folder), _rates(spark, folder), first, last)
    return versions.read()


def publish_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart before and after every staged day was rebuilt and published in one step."""
    wh = new_warehouse(spark, folder, "staged_transfers", "staged_rates")
    stored, versions = read_table(spark, folder, "mart_metrics"), mart_versions(wh)
    versions.publish(stored)
    days = ingest.batch_days(wh.read(STAGED_TRANSFERS))
    mart.publish_days(wh, versions, days, "publish-mart", others=reports.repair_mart_columns(stored))
    return versions.both()


def init_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The mart of a new warehouse that was loaded with the history of both sources."""
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"), f"fxmart_{uuid.uuid4().hex[:12]}")
    setup.init_warehouse(wh, _tx(spark, folder), _rates(spark, folder))
    return _mart(wh)


def restate_rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The repaired mart after replacing rate 1 by the last known rate where a day's rate was missing."""
    wh = new_warehouse(spark, folder, "staged_transfers", "staged_rates", "mart_metrics")
    restate.repair_stored_mart(wh)
    restate.restate_rate_gaps(wh)
    return _mart(wh)


def deliver_mart_report(spark: SparkSession, folder: str) -> DataFrame:
    """The repaired mart delivered as one ordered CSV file per month, read back."""
    target = fresh_folder(spark, "mart-reports")
    monthly_reports.write_monthly_reports(reports.repair_mart_columns(read_table(spark, folder, "mart_metrics")), target)
    return monthly_reports.read_monthly_reports(spark, target)


def ingest_arrivals(
    spark: SparkSession, folder: str, first: dt.date | str = ARRIVALS_FIRST, end: dt.date | str = ARRIVALS_END
) -> DataFrame:
    """The mart after loading everything that arrived in a period, however old its date."""
    wh = new_warehouse(spark, folder, "staged_transfers", "staged_rates", "mart_metrics")
    arrivals.ingest_arrivals(wh, read_table(spark, folder, "transfer_arrivals"), first, end)
    return _mart(wh)


def load_csv_day(spark: SparkSession, folder: str, day: dt.date | str = FILES_DAY) -> DataFrame:
    """Staging after landing one day of both sources as CSV folders and loading those."""
    wh = new_warehouse(spark, folder, "staged_transfers", "staged_rates")
    day_files.load_csv_day(wh, _tx(spark, folder), _rates(spark, folder), day)
    return _staging(wh)


def refresh_mart_day(spark: SparkSession, folder: str, logical_date: dt.date | str = RUN_DATE) -> DataFrame:
    """The mart after rebuilding the day before ``logical_date`` from staging."""
    wh = new_warehouse(spark, folder, "staged_transfers", "staged_rates", "mart_metrics")
    mart.refresh_mart_day(wh, logical_date)
    return _mart(wh)


def daily_run(spark: SparkSession, folder: str, logical_date: dt.date | str = RUN_DATE) -> DataFrame:
    """The mart after the daily run: ingest the day, refresh the day before."""
    wh = new_warehouse(spark, folder, "staged_transfers", "staged_rates", "mart_metrics")
    daily.daily_run(wh, _tx(spark, folder), _rates(spark, folder), logical_date)
    return _mart(wh)


def backfill_range(
    spark: SparkSession, folder: str, first: dt.date | str = MONTH_FIRST, last: dt.date | str = MONTH_LAST
) -> DataFrame:
    """The mart after ingesting and rebuilding a range of days."""
    wh = new_warehouse(spark, folder, "staged_transfers", "staged_rates", "mart_metrics")
    daily.backfill(wh, _tx(spark, folder), _rates(spark, folder), first, last)
    return _mart(wh)


def replay_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The mart after replaying the daily schedule over the whole span."""
    wh = new_warehouse(spark, folder, "staged_transfers", "staged_rates", "mart_metrics")
    daily.replay(wh, _tx(spark, folder), _rates(spark, folder), SPAN_FIRST, SPAN_LAST)
    return _mart(wh)


def compact_tiers(spark: SparkSession, folder: str, as_of: dt.date | str = TIER_AS_OF) -> DataFrame:
    """Tier summary of a tier-partitioned copy of staged transfers."""
    copy = compaction.compact(read_table(spark, folder, "staged_transfers"), fresh_folder(spark, "compacted"), as_of)
    return compaction.tier_summary(copy)


def advance_tiers(
    spark: SparkSession, folder: str, as_of: dt.date | str = TIERS_BEFORE, later: dt.date | str = TIERS_AFTER
) -> DataFrame:
    """Which tiers of a tiered copy of staged transfers change when it moves on to a later date."""
    copy = compaction.TieredCopy(spark, fresh_folder(spark, "tiers"))
    copy.start(read_table(spark, folder, "staged_transfers"), as_of)
    return copy.advance(later)


def restart_after_stop(spark: SparkSession, folder: str, day: dt.date | str = INGEST_DAY) -> DataFrame:
    """The mart after a daily ingest and refresh that stopped midway was started again.

    The first attempt loads the day's rates, then stops while publishing the
    day's transfers: only the first of the touched staging days has been
    replaced. The second attempt starts from the beginning with the same run
    ids and completes; its result equals one uninterrupted run.
    """
    day = as_date(day)
    wh = new_warehouse(spark, folder, "staged_transfers", "staged_rates", "mart_metrics")
    tx, rates = _tx(spark, folder), _rates(spark, folder)
    run_id = f"restart-{day}"

    def attempt() -> None:
        ingest.ingest_rates_day(wh, rates, day, run_id=f"{run_id}-rates")
        ingest.ingest_transfers_day(wh, tx, day, run_id=f"{run_id}-transfers")
        mart.refresh_mart_day(wh, day + dt.timedelta(days=1), run_id=f"{run_id}-mart")

    ingest.ingest_rates_day(wh, rates, day, run_id=f"{run_id}-rates")
    staged = ingest.stage_load(
        wh, ingest.TRANSFER_LOAD, ingest.extract_day(tx, "transaction_dt", day), f"transfers-{day}", run_id=f"{run_id}-transfers"
    )
    if staged is not None:
        merged = staged.load("merged")
        first_day = merged.agg(F.min("day")).first()[0]
        wh.overwrite_days(STAGED_TRANSFERS, merged.where(F.col("day") == F.lit(first_day)))
    attempt()
    return _mart(wh)


# --- landed files and CSV hand-off ------------------------------------------


def parse_landed_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Good lines of the landed transaction files, typed, with file and line number."""
    return landed.good_rows(read_table(spark, folder, "landed_lines"), landed.TRANSFER_FILES)


def parse_landed_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Good lines of the landed rate files, typed, with file and line number."""
    return landed.good_rows(read_table(spark, folder, "landed_lines"), landed.RATE_FILES)


def landed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed data lines of all landed files with their first failing reason."""
    return landed.rejects(read_table(spark, folder, "landed_lines"))


def load_landed_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after loading the landed transaction files."""
    wh = new_warehouse(spark, folder, "staged_transfers")
    ingest.load_landed(wh, read_table(spark, folder, "landed_lines"), ingest.TRANSFER_LOAD, "landed-transactions")
    return _staging(wh)


def load_landed_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rates after loading the landed rate files."""
    wh = new_warehouse(spark, folder, "staged_rates")
    ingest.load_landed(wh, read_table(spark, folder, "landed_lines"), ingest.RATE_LOAD, "landed-currencies")
    return _staging_rates(wh)


def export_day_csv(spark: SparkSession, folder: str, day: dt.date | str = EXPORT_DAY) -> DataFrame:
    """One day of source transfers landed as CSV files, read back."""
    root = fresh_folder(spark, "landing")
    out = csv_files.write_day_csv(rows_of_day(spark, folder, day), root, "transactions", day)
    return csv_files.read_day_csv(spark, out, TRANSFERS.schema)


def export_rates_csv_day(spark: SparkSession, folder: str, day: dt.date | str = EXPORT_DAY) -> DataFrame:
    """One day of source rates landed as CSV files, read back."""
    root = fresh_folder(spark, "landing")
    rows = _rates(spark, folder).where(day_range("date_update", day)).select(*RATES.columns)
    out = csv_files.write_day_csv(rows, root, "currencies", day)
    return csv_files.read_day_csv(spark, out, RATES.schema)


# --- approximate reports ----------------------------------------------------


def approx_daily_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct senders per day and currency."""
    return approx.approx_daily_senders(_tx(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate converted-amount quantiles per month and currency."""
    return approx.approx_amount_quantiles(_tx(spark, folder), _rates(spark, folder))


def approx_heavy_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Senders with at least one percent of all eligible rows."""
    return approx.heavy_senders(_tx(spark, folder))


def dashboard_panels(spark: SparkSession, folder: str) -> DataFrame:
    """The series the mart dashboard charts, by panel, period and currency."""
    return reports.dashboard_panels(read_table(spark, folder, "mart_metrics"))


def rate_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day moves of each currency's rate into the reporting currency."""
    return reports.rate_moves(_rates(spark, folder))


def sender_concentration_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's converted volume held by its largest sender, per currency."""
    return reports.sender_concentration_daily(_tx(spark, folder), _rates(spark, folder))
