"""Faults of the raw tables: missing values, ids that lead nowhere, repeated rows.

Scale notes.  A table whose repeats are faults is grouped by all its columns, so
one shuffle of collapsed rows gives both its repeats and its missing values; any
other table needs no shuffle for those.  Ids are counted before they are looked
up, so an id that a third of all rows share is one row of the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.text import is_missing
from shopfloor.sources import RAW_SCHEMAS, load_typed

#: Tables in which equal rows are separate purchases, not copies.
REPEATABLE = ("restaurant_sales", "customer_orders")

#: The table that an id refers to, by its own table and column.
REFERENCES = {
    ("restaurant_sales", "product_id"): "menu",
    ("pizza_prices", "pizza_id"): "pizza_recipes",
    ("customer_orders", "pizza_id"): "pizza_recipes",
    ("subscriptions", "plan_id"): "plans",
    ("runner_rates", "runner_id"): "runners",
    ("runner_orders", "runner_id"): "runners",
    ("runner_orders", "order_id"): "customer_orders",
    ("delivery_ratings", "order_id"): "runner_orders",
}


def _report(found: DataFrame, table: str) -> DataFrame:
    columns = [F.lit(table).alias("table_name"), "column_name", "problem", "row_count"]
    return found.where("row_count > 0").select(*columns)


def missing_and_repeated(rows: DataFrame, table: str, repeats_are_faults: bool = True) -> DataFrame:
    """Rows of ``table`` without a value, by column, and rows that repeat another.

    Text counts as missing if it is blank or spells null. Repeats have a NULL
    ``column_name``. Faults that no row has are left out.
    """
    copies = "_copies"
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias(copies)) if repeats_are_faults else rows.withColumn(copies, F.lit(1))
    faults = []
    for field in rows.schema.fields:
        missing = is_missing(field.name) if field.dataType == T.StringType() else F.col(field.name).isNull()
        faults.append((field.name, "missing", F.sum(F.when(missing, F.col(copies)))))
    faults.append((None, "repeated", F.sum(F.col(copies) - 1)))
    totals = counted.agg(*(total.alias(f"fault{n}") for n, (_, _, total) in enumerate(faults)))
    listed = F.array(
        *(
            F.struct(
                F.lit(column).cast("string").alias("column_name"),
                F.lit(problem).alias("problem"),
                F.col(f"fault{n}").alias("row_count"),
            )
            for n, (column, problem, _) in enumerate(faults)
        )
    )
    return _report(totals.select(F.inline(listed)), table)


def unknown_ids(rows: DataFrame, table: str, column: str, known: DataFrame) -> DataFrame:
    """Rows of ``table`` whose id in ``column`` isn't in the same column of ``known``."""
    ids = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    lost = ids.join(known.select(column).distinct(), column, "left_anti").agg(F.sum("n").alias("row_count"))
    return _report(lost.select(F.lit(column).alias("column_name"), F.lit("unknown").alias("problem"), "row_count"), table)


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every fault of the given raw tables: table_name, column_name, problem, row_count."""
    parts = [missing_and_repeated(rows, name, name not in REPEATABLE) for name, rows in tables.items()]
    parts += [
        unknown_ids(tables[name], name, column, tables[target])
        for (name, column), target in REFERENCES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _missing_sql(field: T.StructField) -> str:
    missing = f"{field.name} IS NULL"
    return missing + f" OR lower(trim({field.name})) IN ('', 'null')" if field.dataType == T.StringType() else missing


DATA_QUALITY_REPORT_SQL = "SELECT * FROM ({}) WHERE row_count > 0".format(
    "\nUNION ALL\n".join(
        [
            f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, 'missing' AS problem, "
            f"COUNT(*) AS row_count FROM {table} WHERE {_missing_sql(field)}"
            for table, schema in RAW_SCHEMAS.items()
            for field in schema.fields
        ]
        + [
            f"SELECT '{table}', '{column}', 'unknown', COUNT(*) FROM {table} t WHERE {column} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {target} k WHERE k.{column} = t.{column})"
            for (table, column), target in REFERENCES.items()
        ]
        + [
            f"SELECT '{table}', NULL, 'repeated', COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) FROM {table}"
            for table in RAW_SCHEMAS
            if table not in REPEATABLE
        ]
    )
)


def data_quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, unknown and repeated values of every raw table."""
    return data_quality_report({name: load_typed(spark, base_dir, name) for name in RAW_SCHEMAS})
