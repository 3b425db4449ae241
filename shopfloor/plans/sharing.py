"""Samples of the restaurant's sales that can be given away.

Customers are named by an alias made with a secret (HMAC-SHA256), so trying out
every possible id leads nowhere without it.  The aliases are made in Python
tasks, once for each customer: as part of a Spark expression, the secret would
stand in query plans and event logs.

Scale notes.  An exact share of the customers is drawn without sorting them
all: their draws fall into a fixed number of buckets, and only the place within
a bucket is found by sorting.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.sources import dataset_namespace, load_typed, publish_table

SHARE = "0.1"
#: Session setting that holds the secret; Spark blacks out settings of such names in its logs.
SECRET_SETTING = "spark.shopfloor.sharing.secret"
#: Leading hexadecimal digits of a draw that name its bucket.
BUCKET_DIGITS = 4


def _with_aliases(customers: DataFrame, secret: str) -> DataFrame:
    """Each customer with an alias and a draw that tells nothing about the alias."""
    key = secret.encode()

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [customer.encode() for customer in batch["customer_id"].to_pylist()]
            made = [
                pa.array([hmac.digest(key, use + customer, hashlib.sha256).hex() for customer in ids], pa.string())
                for use in (b"alias:", b"draw:")
            ]
            yield pa.RecordBatch.from_arrays([batch["customer_id"], *made], ["customer_id", "customer_alias", "draw"])

    return customers.mapInArrow(name, "customer_id string, customer_alias string, draw string")


def shareable_sales_sample(sales: DataFrame, secret: str, share: str = SHARE) -> DataFrame:
    """All purchases of a random ``share`` of the customers, under aliases.

    The number of customers is rounded up. The same sales and secret give the
    same rows; another secret gives other aliases and another draw. Rows
    without a customer are left out. Rows come in order of their aliases, since
    any order that comes from the input would give hints at the ids.
    """
    if not secret:
        raise ValueError("the secret is empty")
    named = _with_aliases(sales.select("customer_id").where("customer_id is not null").distinct(), secret)
    named = named.withColumn("bucket", F.substring("draw", 1, BUCKET_DIGITS))
    sizes = named.groupBy("bucket").agg(F.count("*").alias("size"))
    everything = Window.partitionBy(F.lit(0))  # one row a bucket
    buckets = sizes.select(
        "bucket",
        (F.sum("size").over(everything.orderBy("bucket")) - F.col("size")).alias("before"),
        F.ceil(F.sum("size").over(everything) * F.lit(Decimal(share))).alias("quota"),
    )
    place = F.col("before") + F.row_number().over(Window.partitionBy("bucket").orderBy("draw"))
    drawn = named.join(buckets.where("before < quota"), "bucket").withColumn("place", place).where("place <= quota")
    columns = ["customer_alias", "order_date", "product_id"]
    rows = sales.join(drawn.select("customer_id", "customer_alias"), "customer_id").select(*columns)
    return rows.repartitionByRange(*columns).sortWithinPartitions(*columns)


def sharing_secret(spark: SparkSession) -> str:
    """The session's secret; where none is set, a new one that holds as long as the session."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        secret = secrets.token_hex(32)
        spark.conf.set(SECRET_SETTING, secret)
    return secret


def shareable_sales_sample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish a tenth of the customers' purchases, without their ids, as ``shareable_sales``."""
    sample = shareable_sales_sample(load_typed(spark, base_dir, "restaurant_sales"), sharing_secret(spark))
    return publish_table(sample, "shareable_sales", dataset_namespace(base_dir))
