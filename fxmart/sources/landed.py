"""Parsing landed CSV export files stored line by line.

The landed table holds one row per line of each exported file: ``file_name``,
``line_no`` (from 1) and ``line``. Line 1 of a file is its header, naming the
columns; blank lines are skipped. Fields split on commas outside double
quotes, a doubled quote inside quotes is one quote, values are trimmed of
spaces and an empty value is null. Every step is a built-in column
expression, so parsing runs inside Spark's generated code.

A data line is good when it has the table's number of fields, its numbers and
timestamp parse, and its required values are present; otherwise it is a
reject with the first failing reason, in this order: ``field_count``,
``bad_number``, ``bad_timestamp``, ``null_value``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.operators.joins import join_dimension
from fxmart.specs import RATE_COLUMNS, TRANSFER_COLUMNS

# A field up to its comma; commas inside quotes belong to it. Possessive, so that a line of any length takes one pass and no deep recursion.
FIELD = r'([^,"]*+(?:"[^"]*+"[^,"]*+)*+),'
INTEGER = r"^-?[0-9]+$"
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# Times have a space between date and time; exported transfers may have a T there.
RATE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9](\.[0-9]{3})?)$"
TRANSFER_TIME = RATE_TIME.replace(" ", "[ T]")


@dataclass(frozen=True)
class LandedLayout:
    """How the lines of one exported table are laid out and checked."""

    prefix: str
    columns: tuple[str, ...]
    integers: dict[str, str]
    decimals: dict[str, str]
    time_col: str
    time_pattern: str
    required: tuple[str, ...]


TRANSFER_FILES = LandedLayout(
    prefix="transactions/",
    columns=TRANSFER_COLUMNS,
    integers={"account_number_from": "bigint", "account_number_to": "bigint", "currency_code": "int", "amount": "bigint"},
    decimals={},
    time_col="transaction_dt",
    time_pattern=TRANSFER_TIME,
    required=("operation_id", "status", "transaction_dt"),
)

RATE_FILES = LandedLayout(
    prefix="currencies/",
    columns=RATE_COLUMNS,
    integers={"currency_code": "int", "currency_code_with": "int"},
    decimals={"currency_code_div": "decimal(5,3)"},
    time_col="date_update",
    time_pattern=RATE_TIME,
    required=RATE_COLUMNS,
)


def clean_line() -> Column:
    """The stored line without a trailing carriage return."""
    return F.regexp_replace(F.col("line"), "\r$", "")


def _unquote(v: Column) -> Column:
    """Strip one pair of surrounding quotes and undouble inner quotes."""
    quoted = v.startswith('"') & v.endswith('"') & (F.length(v) >= 2)
    inner = F.regexp_extract(v, r'(?s)^"(.*)"$', 1)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(v)


def split_fields(line: Column) -> Column:
    """Field values of a CSV line: split outside quotes, trimmed, unquoted, empty as null."""
    # A quote that is never closed reaches to the end of the line.
    closed = F.when(F.regexp_count(line, F.lit('"')) % 2 == 1, F.concat(line, F.lit('"'))).otherwise(line)
    raw = F.regexp_extract_all(F.concat(closed, F.lit(",")), F.lit(FIELD), 1)

    def value(x: Column) -> Column:
        v = F.trim(_unquote(F.trim(x)))
        return F.when(v != "", v)

    return F.transform(raw, value)


def _timestamp(text: Column, pattern: str) -> Column:
    """Zone-free timestamp from text that matches ``pattern`` and names a real time."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    return F.when(
        text.rlike(pattern),
        F.try_make_timestamp_ntz(
            part(1).cast("int"),
            part(2).cast("int"),
            part(3).cast("int"),
            part(4).cast("int"),
            part(5).cast("int"),
            part(6).cast("decimal(9,6)"),
        ),
    )


def _decimal(text: Column, type_name: str) -> Column:
    """``text`` as ``type_name`` when it is a plain decimal that fits exactly, else null."""
    exact = text.try_cast("decimal(38,10)")
    fitted = text.try_cast(type_name)
    return F.when(text.rlike(DECIMAL) & (fitted == exact), fitted)


def spread(lines: DataFrame) -> DataFrame:
    """Spread lines over all task slots when the input arrives in fewer splits.

    Parsing costs far more than moving a raw line, and a few large landed
    files can come as a handful of splits; input already split finer than the
    session's parallelism is left as it is.
    """
    slots = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < slots:
        return lines.repartition(slots)
    return lines


def parse_lines(lines: DataFrame, layout: LandedLayout) -> DataFrame:
    """Every data line of the layout's files, typed, with ``reason`` null for good lines.

    Output: the layout's columns, ``file_name``, ``line_no``, ``line`` (as
    stored) and ``reason``. Fields are taken by the positions the file's own
    header gives them; the headers are one row per file.
    """
    files = spread(lines.where(F.col("file_name").startswith(layout.prefix)))
    cleaned = files.withColumn("_clean", clean_line())
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(F.col("_clean")), lambda x: F.lower(x)).alias("_header")
    )
    data = cleaned.where((F.col("line_no") > 1) & (F.trim(F.col("_clean")) != ""))
    data = join_dimension(data, headers, ["file_name"], "left").withColumn("_f", split_fields(F.col("_clean")))

    def field(name: str) -> Column:
        pos = F.array_position(F.col("_header"), name)
        return F.when(pos > 0, F.try_element_at(F.col("_f"), pos.cast("int")))

    # Texts, values and reason are computed one after the other: each once per line, in code small enough for the JVM to compile.
    place = ["file_name", "line_no", "line"]
    texts = {c: F.col(f"_text_{c}") for c in layout.columns}
    fields = data.select(*place, F.size("_f").alias("_n"), *[field(c).alias(f"_text_{c}") for c in layout.columns])
    typed: dict[str, Column] = {}
    for c in layout.columns:
        t = texts[c]
        if c in layout.integers:
            typed[c] = F.when(t.rlike(INTEGER), t.try_cast(layout.integers[c]))
        elif c in layout.decimals:
            typed[c] = _decimal(t, layout.decimals[c])
        elif c == layout.time_col:
            typed[c] = _timestamp(t, layout.time_pattern)
        else:
            typed[c] = t
    values = fields.select("*", *[v.alias(c) for c, v in typed.items()])

    def unreadable(c: str) -> Column:
        return texts[c].isNotNull() & F.col(c).isNull()

    bad_number = reduce(or_, [unreadable(c) for c in (*layout.integers, *layout.decimals)])
    reason = (
        F.when(F.col("_n") != len(layout.columns), F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
        .when(unreadable(layout.time_col), F.lit("bad_timestamp"))
        .when(reduce(or_, [texts[c].isNull() for c in layout.required]), F.lit("null_value"))
    )
    # Behind inline, a filter on the result can't be pushed below the parse, which would split each line once per use.
    row = F.struct(*layout.columns, *place, reason.alias("reason"))
    return values.select(F.inline(F.array(row)))


def good_rows(lines: DataFrame, layout: LandedLayout) -> DataFrame:
    """Typed good lines, repeats kept, with ``file_name`` and ``line_no``."""
    parsed = parse_lines(lines, layout)
    return parsed.where(F.col("reason").isNull()).select(*layout.columns, "file_name", "line_no")


def rejects(lines: DataFrame) -> DataFrame:
    """Malformed data lines of both layouts with the first reason they fail."""
    out = None
    for layout in (TRANSFER_FILES, RATE_FILES):
        part = parse_lines(lines, layout).where(F.col("reason").isNotNull())
        part = part.select("file_name", "line_no", "line", "reason")
        out = part if out is None else out.unionByName(part)
    return out
