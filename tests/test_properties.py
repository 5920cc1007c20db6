"""Properties that hold for any input: rounding bounds, CSV field round trips, merge idempotence."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fxmart.functions.timefn import round_to_second
from fxmart.operators.merge import upsert
from fxmart.sources import landed
from fxmart.specs import LANDED_LINES_SCHEMA, TRANSFER_COLUMNS
from tests.rows import transfers

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

times = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31))


@SETTINGS
@given(st.lists(times, min_size=1, max_size=40))
def test_rounding_lands_on_a_whole_second_within_half_a_second(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    for row in df.select("t", round_to_second("t").alias("r")).collect():
        assert row.r.microsecond == 0
        delta = row.r - row.t
        assert dt.timedelta(seconds=-0.5) < delta <= dt.timedelta(seconds=0.5)


# Made-up free text: commas, quotes, spaces and non-ASCII letters, never a line break.
texts = st.text(alphabet=st.sampled_from(list('ab ,"xÆøő-1')), min_size=1, max_size=12).map(str.strip).filter(bool)


def _quote(value: str) -> str:
    return '"' + value.replace('"', '""') + '"' if any(c in value for c in ',"') else value


@SETTINGS
@given(st.lists(st.tuples(texts, texts, st.integers(-10**12, 10**12)), min_size=1, max_size=20))
def test_quoted_fields_parse_back(spark, rows):
    header = ",".join(TRANSFER_COLUMNS)
    name = "transactions/2022-10-01/shard-0000.csv"
    lines = [(name, 1, header)]
    for i, (op, country, amount) in enumerate(rows):
        fields = [_quote(op), "1", "2", "430", _quote(country), "done", "sbp_incoming", str(amount), "2022-10-01 10:00:00"]
        lines.append((name, i + 2, ",".join(fields)))
    parsed = landed.good_rows(spark.createDataFrame(lines, LANDED_LINES_SCHEMA), landed.TRANSFER_FILES)
    got = sorted((r.line_no, r.operation_id, r.country, r.amount) for r in parsed.collect())
    assert got == [(i + 2, op, country, amount) for i, (op, country, amount) in enumerate(rows)]


keys = st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(["queued", "done"]), st.integers(0, 3))


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 99)), max_size=8), st.lists(st.tuples(keys, st.integers(0, 99)), max_size=8))
def test_upsert_is_idempotent_and_grows_by_new_keys(spark, target_rows, batch_rows):
    def build(rows):
        unique = {k: v for k, v in rows}
        return transfers(
            spark,
            [(op, 1, 2, 430, "x", status, "sbp_incoming", amount, f"2022-10-01 10:00:0{sec}") for (op, status, sec), amount in unique.items()],
        )

    target, batch = build(target_rows), build(batch_rows)
    key = ["operation_id", "transaction_dt", "status"]
    once = upsert(target, batch, key)
    twice = upsert(once, batch, key)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    new_keys = batch.select(*key).subtract(target.select(*key)).count()
    assert once.count() == target.count() + new_keys
