"""Streams against the batch jobs: several micro-batches, late replays and a restart."""

import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from stallwise.sources.tables import TABLE_SCHEMAS
from stallwise.streaming import plans_stream, registrations_stream


def _split(src_dir, name, dest, order_col, parts, replay_share=0.0):
    """Write a table as ``parts`` files in ``order_col`` order, plus a late file of repeated rows."""
    t = pq.read_table(f"{src_dir}/{name}.parquet").sort_by(order_col)
    n = t.num_rows
    bounds = [round(n * k / parts) for k in range(parts + 1)]
    # The file source takes new files in modification-time order: give each part its own second.
    base = 1_700_000_000
    for k in range(parts):
        path = f"{dest}/{name}_{k:02d}.parquet"
        pq.write_table(t.slice(bounds[k], bounds[k + 1] - bounds[k]), path)
        os.utime(path, (base + k, base + k))
    if replay_share:
        step = max(1, int(1 / replay_share))
        path = f"{dest}/{name}_{parts:02d}.parquet"
        pq.write_table(t.take(list(range(0, n, step))), path)
        os.utime(path, (base + parts, base + parts))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


DAY = [datetime(2026, 3, day, 9) for day in range(1, 5)]
BODY = '{"budget": %d, "items": [{"name": "Soap", "unitPrice": 5, "quantity": 2}]}'
# A small campus made up for these tests.
CAMPUS = {
    "demand_catalog": [(1, "soap", 8.3, 83.0, 150, None, [])],
    "store_profiles": [("mixed", ["soap"], [], [], "x", 2, 0.16, 1, 2)],
    "supply_categories": [], "stocking_guides": [],
    "vendor_accounts": [(7, "Ada", "ada@example.org", "Ada's", "mixed", ["Soap", "Pens"], "", "", DAY[0])],
    "plan_requests": [(1, 7, DAY[0], BODY % 9), (2, 7, DAY[1], BODY % 30), (3, 8, DAY[2], BODY % 30)],
    "registrations": [(seq, DAY[seq], "Ben", email, 8, "Ben's", "mixed", ["Pens"], "", "")
                      for seq, email in ((1, "ben@example.org"), (2, "Ben@example.org"), (3, "ada@example.org"))],
    "stock_counts": [(7, "Soap", 90, DAY[0], DAY[3], "app"), (7, "soap ", 1, DAY[2], DAY[2], "app"),
                     (7, "Soap", -5, DAY[3], DAY[3], "app")],
}


@pytest.fixture(scope="module")
def campus(spark, tmp_path_factory):
    """A data folder in which every table is a folder of several files."""
    data_dir = str(tmp_path_factory.mktemp("campus"))
    for name, rows in CAMPUS.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).repartition(3).write.parquet(f"{data_dir}/{name}.parquet")
    return data_dir


def test_plan_stream_reads_a_table_of_several_files(spark, campus):
    got = plans_stream.plan_requests_stream(spark, campus)
    assert _rows(got, ["plan_id", "spent", "items_bought"]) == [(1, Decimal("5.00"), 0), (2, Decimal("10.00"), 1)]


def test_registration_stream_reads_a_table_of_several_files(spark, campus):
    got = registrations_stream.registrations_stream(spark, campus)
    assert _rows(got, ["seq", "outcome"]) == [(1, "accepted"), (2, "email_taken"), (3, "email_taken")]
