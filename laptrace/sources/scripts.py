"""Runs SQL scripts of one's own over named tables and stores what their queries return."""

from __future__ import annotations

import logging
from collections.abc import Callable

import regex
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# What a semicolon may stand in without ending a statement: comments (bracketed ones nest) and quoted text.
_COMMENT = r"(?P<comment>--[^\r\n]*|(?P<block>/\*(?:(?&block)|(?!\*/).)*+\*/))"
_QUOTED = r"""(?<!\w)[rR](?:'[^']*'|"[^"]*")|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_PART = regex.compile(rf"{_COMMENT}|(?P<end>;)|(?P<text>{_QUOTED}|.)", regex.DOTALL)


def statements(script: str) -> list[str]:
    """The statements of ``script`` in order; parts that hold only comments and white space are none."""
    found, start, has_text = [], 0, False
    for part in _PART.finditer(script):
        if part["end"]:
            if has_text:
                found.append(script[start : part.start()].strip())
            start, has_text = part.end(), False
        elif part["text"] and not part["text"].isspace():
            has_text = True
    return [*found, script[start:].strip()] if has_text else found


def own_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings and catalog, but views of its own."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _storable(df: DataFrame) -> DataFrame:
    """``df`` with column names made distinct and untyped nulls as text, as files need them."""
    names, taken = [], set()
    for name in df.columns:
        n, unique = 1, name
        while unique.lower() in taken:
            n += 1
            unique = f"{name}_{n}"
        taken.add(unique.lower())
        names.append(unique)
    return df.toDF(*names).to(
        T.StructType([T.StructField(n, T.StringType() if f.dataType == T.NullType() else f.dataType) for n, f in zip(names, df.schema)])
    )


def run_script(
    spark: SparkSession, script: str, tables: dict[str, Callable[[SparkSession], DataFrame]], folder: str
) -> DataFrame:
    """Run ``script`` over ``tables`` (name: how a session reads it); one row per statement.

    Each query's result is stored as Parquet in ``folder/statement_<number>``
    and replaces that of an earlier run.  Views that the script makes last
    until its end and hide none of the caller's.  A statement that fails is
    reported, with its message, and the next one runs.
    """
    session = own_session(spark)
    for name, read in tables.items():
        read(session).createOrReplaceTempView(name)
    report = []
    for number, statement in enumerate(statements(script), 1):
        rows, path, message = None, None, None
        try:
            result = session.sql(statement)
            if result.columns:
                target = f"{folder}/statement_{number}"
                _storable(result).write.mode("overwrite").parquet(target)
                rows, path = session.read.parquet(target).count(), target
        except PySparkException as error:
            message = str(error)
            log.warning("statement %d failed: %s", number, message)
        report.append((number, message is None, rows, path, message))
    return spark.createDataFrame(report, "statement_no int, ok boolean, rows long, path string, message string")
