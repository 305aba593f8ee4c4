"""SQL scripts: where statements end, what is stored and what is reported."""

from __future__ import annotations

from laptrace.plans import scripts
from laptrace.session import shared_dir, source_tag
from laptrace.sources.scripts import run_script, statements
from tests.conftest import run_sql


def test_semicolons_in_quotes_and_comments_end_nothing():
    script = r"""
    -- first; comment
    SELECT ';' AS a, "x;y", 'it\'s;' -- trailing; comment
    ;; /* only; a /* nested; */ comment; */ ;
    SELECT `odd;name` FROM t WHERE b = 'two''s;' /* ; */;
    SELECT r'\'; SELECT 4 / 2 - -1
    """
    found = statements(script)
    assert [s.splitlines()[-1].strip()[:14] for s in found] == ["SELECT ';' AS ", "SELECT `odd;na", r"SELECT r'\'", "SELECT 4 / 2 -"]
    assert statements("") == statements(" ; -- nothing\n ; ") == []


def test_long_scripts_split_in_one_pass():
    assert len(statements("/* " + "* / " * 50_000 + "*/ SELECT 1;" * 2)) == 1 + 1


def test_statements_see_earlier_views_and_survive_failures(spark, tmp_path):
    spark.range(3).createOrReplaceTempView("numbers")  # the caller's own view of that name stays
    script = """
        CREATE TEMP VIEW twice AS SELECT id * 2 AS id FROM numbers;
        SELECT a.id, b.id, NULL AS nothing FROM twice a JOIN twice b USING (id);
        SELECT id FROM twice WHERE id > 100;
        SELECT raise_error('stop') FROM numbers;
        SELEC 1;
        SELECT count(*) FROM twice
    """
    tables = {"numbers": lambda session: session.range(5)}
    for _ in range(2):
        report = run_script(spark, script, tables, str(tmp_path)).orderBy("statement_no").collect()
        assert [(r.ok, r.rows) for r in report] == [(True, None), (True, 5), (True, 0), (False, None), (False, None), (True, 1)]
        assert "stop" in report[3].message
    stored = spark.read.parquet(report[1].path)
    assert stored.columns == ["id", "id_2", "nothing"] and stored.count() == 5
    assert spark.table("numbers").count() == 3 and not spark.catalog.tableExists("twice")


def test_default_script_counts_laps_by_class(spark, data_dir):
    report = {r.statement_no: (r.ok, r.rows) for r in scripts.sql_script_run(spark, data_dir).collect()}
    laps = run_sql(data_dir, """
        SELECT car_class, count(*) AS n FROM (SELECT DISTINCT session_id, lap_number FROM samples WHERE lap_number >= 1)
        JOIN sessions USING (session_id) JOIN cars USING (car_id) GROUP BY 1""")
    assert report == {1: (True, None), 2: (True, len(laps)), 3: (False, None), 4: (True, spark.table("laptrace.corners").count())}
    stored = spark.read.parquet(shared_dir(spark, f"scripts/{source_tag(data_dir)}/statement_2")).collect()
    assert {r.car_class: r.n for r in stored} == dict(zip(laps.car_class, laps.n))
