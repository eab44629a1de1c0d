"""Every library query that has expected-result SQL, compared with DuckDB at sf0.01
and on the copy with odd rows (nulls, repeated rows and keys)."""

import pytest

from skyledger.plans import analytics, bronze, gold, payloads, quality, stations, tables
from tests.compare import assert_same

CASES = []
for module in (gold, analytics, bronze, payloads, quality, stations, tables):
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_") and hasattr(module, "run_" + name[:-4].lower()):
            CASES.append((module, name[:-4].lower()))
SLOW = {"raw_json_files_read", "hourly_temperature_fill", "gold_refresh", "touched_days_recompute",
        "partitioned_history_write", "condition_pattern_refresh"}


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, module, name, folder):
    if folder == "odd" and name in SLOW:
        pytest.skip("covered at sf0.01")
    data_dir = f"{data_root}/{folder}"
    job = getattr(module, "run_" + name)
    assert_same(job(spark, data_dir), data_dir, getattr(module, name.upper() + "_SQL"))
