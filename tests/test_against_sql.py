"""Every job that has a plain SQL statement of its result returns exactly that result.

Runs on the smallest tables and on the small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from fxmart import entrypoints as ep
from fxmart import sql as statements
from tests.compare import assert_same, duck
from tests.conftest import data_root

# Jobs whose statement is checked here; streaming jobs need files arriving and are checked elsewhere.
NAMES = [n for n in statements.names() if hasattr(ep, n)]
SLOW = {"replay_daily_refresh"}


def _folders() -> list[str]:
    folders = [os.path.join(data_root(), "sf0.001")]
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    for candidate in (os.path.join(data_root(), "odd"), odd):
        if os.path.isdir(candidate):
            folders.append(candidate)
            break
    return folders


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, folder):
    if name in SLOW and not folder.endswith("sf0.001"):
        pytest.skip("the full replay runs once, on the smallest tables")
    assert_same(getattr(ep, name)(spark, folder), duck(folder), statements.load(name))
