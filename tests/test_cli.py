"""The command line runs a named report and the daily job."""

from __future__ import annotations

import json
import os

from fxmart.__main__ import main
from fxmart.session import fresh_folder
from tests.conftest import data_root


def test_report_and_daily_run(spark, capsys):
    source = os.path.join(data_root(), "sf0.001")
    out = fresh_folder(spark, "cli-report")
    main(["report", "global_metrics", "--source", source, "--out", out])
    assert spark.read.parquet(out).count() > 0

    warehouse = fresh_folder(spark, "cli-warehouse")
    main(["daily", "--source", source, "--warehouse", warehouse, "--namespace", "cli_daily", "--date", "2023-07-21"])
    result = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(result) == {"rates", "transfers", "mart"}
    assert result["transfers"]["rows_after"] >= result["transfers"]["rows_before"]
