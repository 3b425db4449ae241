"""Run a job and its reference SQL on the same folder and compare results."""

from __future__ import annotations

from tests.compare import assert_same_rows
from tests.conftest import duck_for


def check_against_sql(spark, job, sql: str, base_dir: str, context: str) -> None:
    result = job(spark, base_dir)
    actual = [tuple(r) for r in result.collect()]
    con = duck_for(base_dir)
    try:
        rel = con.sql(sql)
        expected = rel.fetchall()
        expected_cols = [c.lower() for c in rel.columns]
    finally:
        con.close()
    assert [c.lower() for c in result.columns] == expected_cols, (
        f"{context}: columns {result.columns} vs {expected_cols}"
    )
    assert_same_rows(actual, expected, context)
