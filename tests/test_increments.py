"""Silver tables that grow by deliveries. The exports are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from deliveries import SMALL
from test_archives import make_zip

from claimslake import jobs
from claimslake.plans.increments import SilverLoads
from claimslake.sources.catalog import TableStore
from claimslake.sources.tables import BATCH_TABLES

HEADER = "Claim_Number,Policy_Number,Provider_ID,Claim_Date,Treatment,Amount_Claimed\n"
ARCHIVES = {
    # C1 twice; C2 comes again in the second archive, which is named first.
    "z.zip": {"Claims.csv": HEADER + "C1,P,R,2020-01-02,,1\nC1,P,R,2020-01-02,,1.00\nC2,P,R,,,2\n",
              "Payment.csv": "Payment_ID,Paid_Amount\nY1,?\n"},
    "a.zip": {"export/claims.csv": HEADER + "C2,P,R,,,2\nC3,P,R,,,3\n", "Payment.csv": "Payment_ID,Paid_Amount\nY1,?\nY1,?\n",
              "Plans.csv": "Plan_ID\n"},
    "broken.zip": None,
    "c.zip": {"Claims.csv": HEADER + "C1,P,R,2020-01-02,,1\n"},
}
EXPECTED = {("z.zip", "claims_clean", 3, 2), ("z.zip", "payments_clean", 1, 1), ("a.zip", "claims_clean", 2, 1),
            ("a.zip", "payments_clean", 2, 2), ("a.zip", "plans_clean", 0, 0), ("c.zip", "claims_clean", 1, 0)}


def listed(spark, names):
    rows = []
    for place, (name, files) in enumerate(ARCHIVES.items()):
        content = make_zip({file: text.encode() for file, text in files.items()}) if files else b"PK cut short"
        if name in names:
            rows.append((name, dt.datetime(2024, 1, 1 + place), len(content), content))
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")


def files_under(folder):
    return {os.path.join(place, name): os.stat(os.path.join(place, name)).st_mtime_ns
            for place, _, names in os.walk(folder) for name in names}


def rows(table):
    return Counter(map(tuple, table.collect()))


def test_deliveries_add_only_what_is_new(spark, tmp_path):
    loads = SilverLoads(TableStore(spark, "growing", str(tmp_path / "growing")))
    loads.take_in(listed(spark, ["z.zip", "broken.zip"]))
    before = files_under(tmp_path / "growing" / "silver_loads")
    # A load that was stopped before its report is not seen, and is done again.
    stopped = tmp_path / "growing" / "silver_loads" / "stopped" / "claims"
    loads.table("claims").write.parquet(str(stopped))
    report = loads.take_in(listed(spark, list(ARCHIVES)))
    assert set(map(tuple, report.collect())) == EXPECTED and report.count() == len(EXPECTED)
    after = files_under(tmp_path / "growing" / "silver_loads")
    assert before.items() <= after.items()
    assert [row.path for row in loads.unreadable().collect()] == ["broken.zip"]
    loads.take_in(listed(spark, list(ARCHIVES)))
    assert files_under(tmp_path / "growing" / "silver_loads") == after

    at_once = SilverLoads(TableStore(spark, "at_once", str(tmp_path / "at_once")))
    assert set(map(tuple, at_once.take_in(listed(spark, list(ARCHIVES))).collect())) == EXPECTED
    for table in BATCH_TABLES:
        assert rows(loads.table(table)) == rows(at_once.table(table))
    assert sorted(row.claim_number for row in loads.silver().claims.collect()) == ["C1", "C2", "C3"]
    assert [row.paid_amount for row in loads.silver().payments.collect()] == [None] * 3


def test_loads_equal_a_full_refresh(spark):
    jobs.archive_refresh(spark, SMALL, "loads_full")
    report = jobs.incremental_silver_load(spark, SMALL, "loads_added").collect()
    full, loads = jobs.store_for(spark, SMALL, "loads_full"), SilverLoads(jobs.store_for(spark, SMALL, "loads_added"))
    for table in BATCH_TABLES:
        expected = full.table(f"{table}_clean")
        assert rows(loads.table(table).select(expected.columns)) == rows(expected)
        assert sum(row.rows_added for row in report if row.table_name == f"{table}_clean") == expected.count()
