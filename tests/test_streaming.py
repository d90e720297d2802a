"""The contact stream against the batch curve, including late corrections and a restart."""

import datetime as dt
import os
import tempfile

from callwise.operators import curve as C
from callwise.sources.contacts import CONTACT_LOG_SCHEMA, latest_versions
from callwise.functions.columns import label_from
from callwise.streaming.contacts import contact_changes, contact_versions, latest_snapshot, run_until_idle, start_contact_tables


def contact_rows(n=300):
    """Made-up contact records: versions, exact repeats and late corrections."""
    base = dt.datetime(2020, 1, 6, 9, 0, 0)
    rows = []
    for i in range(n):
        ts = base + dt.timedelta(hours=i)
        rec = [i, i % 17, 100 + i % 3, ts, ts + dt.timedelta(minutes=5), 30 + i % 40, "admin.", "single", "basic.4y", "no",
               "no", "no", "cellular", "jan", "mon", 100, 1 + i % 5, 999, 0, "nonexistent", 1.1, 93.0, -40.0, 4.8, 5191.0,
               "yes" if i % 6 == 0 else "no", None]
        rows.append(tuple(rec))
        if i % 10 == 0:
            rows.append(tuple(rec))
        if i % 7 == 0:
            fix = list(rec)
            fix[4] = ts + dt.timedelta(days=30)
            fix[25] = "yes"
            fix[16] = 2
            rows.append(tuple(fix))
    return rows


def test_stream_equals_batch_curve_across_restart(spark):
    rows = contact_rows()
    df = spark.createDataFrame(rows, CONTACT_LOG_SCHEMA)
    folder = tempfile.mkdtemp(prefix="contact-stream-")
    landing, out, ckpt = (os.path.join(folder, x) for x in ("landing", "out", "ckpt"))
    ordered = sorted(rows, key=lambda r: r[4])
    chunks = [ordered[j * 120:(j + 1) * 120] for j in range(4)]
    for j, chunk in enumerate(chunks[:2]):
        spark.createDataFrame(chunk, CONTACT_LOG_SCHEMA).coalesce(1).write.parquet(f"{landing}/s{j}")
    run_until_idle(start_contact_tables(spark, f"{landing}/s*/*.parquet", out, ckpt))
    for j, chunk in enumerate(chunks[2:], start=2):
        spark.createDataFrame(chunk, CONTACT_LOG_SCHEMA).coalesce(1).write.parquet(f"{landing}/s{j}")
    run_until_idle(start_contact_tables(spark, f"{landing}/s*/*.parquet", out, ckpt))
    got = latest_snapshot(spark, f"{out}/response_curve").toPandas().sort_values("calls").reset_index(drop=True)
    curated = latest_versions(df).withColumn("label", label_from("y"))
    expect = C.response_curve(curated).toPandas().sort_values("calls").reset_index(drop=True)
    assert got[["calls", "total", "yes_count"]].values.tolist() == expect[["calls", "total", "yes_count"]].values.tolist()


def test_contact_changes_run_without_python_workers(spark):
    records = spark.readStream.schema(CONTACT_LOG_SCHEMA).parquet(tempfile.mkdtemp(prefix="contact-landing-"))
    plan = contact_versions(records)._jdf.queryExecution().analyzed().toString()
    assert "Pandas" not in plan and "Python" not in plan


def test_a_correction_retracts_the_version_before_it(spark):
    version = "named_struct('loaded_at', {0}, 'campaign_id', 7L, 'contact_month', date'2020-01-01', 'calls', {1}, 'yes', {2}L)"
    first, fix = (version.format(*v) for v in ((1, 1, 0), (2, 3, 1)))
    row = "array(named_struct('arrived', {0}, 'version', {1}), named_struct('arrived', {2}, 'version', {3}))"
    rows = spark.sql(f"SELECT 1L AS contact_id, {row.format(1, first, 2, fix)} AS versions UNION ALL SELECT 2L, {row.format(1, fix, 2, first)}")
    changes = contact_changes(rows).select("contact_id", "calls", "d_rows", "d_yes").collect()
    assert sorted(map(tuple, changes)) == [(1, 1, -1, 0), (1, 3, 1, 1)]
