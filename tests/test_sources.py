"""Sources and sinks: declared-schema reads, CSV round trips, flag parsing, views."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from laptrace.sources import stored
from laptrace.sources.captures import import_captures
from laptrace.sources.samples import KEY, SAMPLE_COLUMNS, parse_flags, read_samples, samples_path
from laptrace.sources.stored import clean_samples
from laptrace.sources.tables import read_csv, register_views, write_csv


#: Captures made up for the test: other orders, unknown columns, unreadable values, quotes and line breaks.
CAPTURES = {
    "session_id=7/a.csv": """index,lap_number,current_lap_time,speed,gear,note
0,1,0.1,10.5,2,"a, ""b""
c"
1,1,0.2,fast,3.7,
1,1,0.2,fast,3.7,
x9,1,0.3,NaN,,
""",
    "session_id=7/b.csv": """\ufeff"",speed,"current_lap_time",ts,lap_number,wheel_on_rumble_strip_rear_left
2,30.25,0.4,2026-03-01 10:00:00.123456,2,True,spare
""",
    "other/c.csv": "i,current_lap_time,lap_number\r\n5,1e-3, 4 \r\n",
    "other/empty.csv": "",
}


def test_captures_keep_what_they_cannot_read(spark):
    root = tempfile.mkdtemp(prefix="laptrace-test-csv-")
    for name, text in CAPTURES.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    table = import_captures(spark, root)
    assert table.columns == [*SAMPLE_COLUMNS, "rescued"]
    rows = {(r.session_id, r.sample_idx): r for r in table.collect()}
    assert len(rows) == 5 and table.count() == 5
    assert (rows[7, 0].speed, rows[7, 0].gear, rows[7, 0].rescued) == (10.5, 2, 'note=a, "b"\nc')
    assert (rows[7, 1].speed, rows[7, 1].gear, rows[7, 1].rescued) == (None, None, "gear=3.7;speed=fast")
    assert (rows[7, None].speed, rows[7, None].current_lap_time, rows[7, None].rescued) == (None, 0.3, "sample_idx=x9")
    assert (rows[7, 2].speed, rows[7, 2].lap_number, rows[7, 2].ts.microsecond) == (30.25, 2, 123456)
    assert rows[7, 2].wheel_on_rumble_strip_rear_left is True and rows[7, 2].rescued == "column_7=spare"
    (other,) = (r for r in rows.values() if r.session_id != 7)
    assert (other.sample_idx, other.current_lap_time, other.lap_number, other.rescued) == (5, 1e-3, 4, None)


def test_summary_csv_round_trip(spark):
    df = spark.createDataFrame([(1, 2, 1.5), (1, 3, None)], "session_id long, lap int, v double")
    out = os.path.join(tempfile.mkdtemp(prefix="laptrace-test-sum-"), "laps")
    write_csv(df, out)
    back = read_csv(spark, out, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_parse_flags_accepts_only_exact_text(spark):
    df = spark.createDataFrame([("True",), ("False",), ("TRUE",), ("",), ("nan",), (None,)], "wheel_on_rumble_strip_x string")
    got = [r[0] for r in parse_flags(df).collect()]
    assert got == [True, False, None, None, None, None]


def test_register_views(spark):
    register_views(spark, {"made_up_laps": spark.createDataFrame([(1,)], "lap int")})
    assert spark.sql("SELECT count(*) AS n FROM made_up_laps").first().n == 1


def test_stored_samples_follow_their_source(spark, small_dir):
    """Another file makes another copy; a later session finds the stored one; lap blocks need no exchange."""
    source = tempfile.mkdtemp(prefix="laptrace-test-clean-")
    raw = read_samples(spark, samples_path(small_dir))
    raw.where("session_id % 2 = 0").write.parquet(samples_path(source))
    first = clean_samples(spark, source)
    assert first.count() == raw.where("session_id % 2 = 0").select(*KEY).distinct().count()
    blocks = first.groupBy("session_id", "lap_number", "index_block").count()
    assert "Exchange" not in blocks._jdf.queryExecution().executedPlan().toString()
    raw.where("session_id % 2 <> 0").write.mode("append").parquet(samples_path(source))
    second = clean_samples(spark, source)
    assert second.count() == raw.select(*KEY).distinct().count()
    name = next(t.name for t in spark.catalog.listTables() if t.name.startswith("laptrace_samples_") and spark.table(t.name).count() == second.count())
    before = sorted(map(str, second.collect()))
    spark.sql(f"DROP TABLE {name}")  # what a new session sees: the files without the table
    assert sorted(map(str, clean_samples(spark, source).collect())) == before


def test_cleaned_rows_lie_as_the_stored_buckets_do(spark, small_dir):
    raw = read_samples(spark, samples_path(small_dir))
    bucket = F.pmod(F.hash(*stored.BUCKET_KEYS), F.lit(5))
    rows = stored.cleaned(raw, 5).select(F.spark_partition_id().alias("task"), bucket.alias("bucket")).distinct().collect()
    assert len(rows) > 1 and all(r.task == r.bucket for r in rows)
