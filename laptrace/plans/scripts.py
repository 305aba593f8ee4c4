"""Running a user's own SQL over the telemetry tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from laptrace.plans.tables import analysis_tables_save
from laptrace.session import shared_dir, source_tag
from laptrace.sources.scripts import run_script
from laptrace.sources.tables import read_table

SOURCE_TABLES = ["samples", "sessions", "cars", "tracks", "drivers", "track_corners"]
ANALYSIS_TABLES = ["telemetry", "corners", "lap_summary"]
LAPS_BY_CLASS = """
CREATE OR REPLACE TEMP VIEW driven AS SELECT DISTINCT session_id, lap_number FROM telemetry; -- laps; by class
SELECT car_class, ';' AS mark, count(*) AS n FROM driven JOIN sessions USING (session_id) JOIN cars USING (car_id) GROUP BY car_class;
SELECT * FROM no_such_table;
SELECT * FROM corners;
"""


def sql_script_run(spark: SparkSession, data_dir: str, script: str = LAPS_BY_CLASS) -> DataFrame:
    """Run a SQL script over the source tables and the stored analysis tables; report what ran.

    The results lie under ``scripts`` in the shared folder, one table for each
    query.  The script used by default counts laps by car class and shows how a
    failing statement is reported.
    """
    analysis_tables_save(spark, data_dir)
    tables = {name: partial(read_table, data_dir=data_dir, name=name) for name in SOURCE_TABLES}
    tables |= {name: partial(_stored, name=name) for name in ANALYSIS_TABLES}
    folder = shared_dir(spark, f"scripts/{source_tag(data_dir)}")
    return run_script(spark, script, tables, folder).select("statement_no", "ok", "rows")


def _stored(session: SparkSession, name: str) -> DataFrame:
    return session.table(f"laptrace.{name}")
