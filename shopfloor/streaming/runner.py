"""Running a streaming aggregate into a keyed table.

A stream's updated rows are merged into a published table by key in each
micro-batch (``foreachBatch``) with :func:`shopfloor.sources.upsert_table`.
The merge writes only the updated rows and is idempotent, so a micro-batch
replayed after a failure leaves the same table, and the stream's checkpoint (offsets and aggregation state) lets a restarted job resume where
it stopped without losing or repeating input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from shopfloor.sources import RAW_SCHEMAS, keyed_table, upsert_table
from shopfloor.sources.publish import table_location
from shopfloor.sources.tables import check_schema


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read Parquet at ``path`` as a stream with ``table``'s declared schema.

    ``path`` is a folder that receives new files, or a single file, which is
    then read as its folder filtered to that file name.
    """
    schema = RAW_SCHEMAS[table]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    try:
        existing = spark.read.parquet(path)
    except AnalysisException as err:  # a folder with no files yet
        if "UNABLE_TO_INFER_SCHEMA" not in str(err) and "PATH_NOT_FOUND" not in str(err):
            raise
        return reader.parquet(path)
    check_schema(existing.schema, schema, table)
    files = existing.inputFiles()
    single = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(single.split("://")[-1]):
        folder, _, name = single.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def stream_checkpoint(spark: SparkSession, namespace: str, name: str) -> str:
    """Default checkpoint folder of the stream that maintains ``namespace.name``.

    It sits in the namespace's folder next to the table (shared storage on a
    cluster), so the stream's offsets and state live and die with the table
    they describe: a table dropped together with its namespace folder is
    rebuilt from the start of the input rather than resumed from offsets
    that refer to rows it no longer holds.
    """
    root = table_location(spark, namespace, name).rsplit("/", 1)[0]
    return f"{root}/_streams/{name}"


def run_batches(
    updates: DataFrame, merge: Callable[[DataFrame], None], checkpoint: str, mode: str = "update"
) -> None:
    """Process all available input of ``updates``, passing each micro-batch's rows to ``merge``.

    A batch that was cut short is passed again. Appended rows are kept while they
    are in use, so that they are worked out once, and batches without any are
    skipped. Spark can't keep every streaming aggregate, so updated totals are
    passed on without a look at whether there are any: that would read the
    shuffled rows and the state twice.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        if mode != "append":
            merge(batch)
            return
        batch.persist()
        try:
            if not batch.isEmpty():
                merge(batch)
        finally:
            batch.unpersist()

    query = (
        updates.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_into_table(
    updates: DataFrame,
    name: str,
    namespace: str,
    keys: list[str],
    schema: T.StructType,
    checkpoint: str | None = None,
    gone: Column | None = None,
    mode: str = "update",
) -> DataFrame:
    """Process all available input of ``updates`` and merge it into the table.

    Each micro-batch of ``updates`` holds the new rows of the keys it touched:
    totals of a streaming aggregate, or rows that a stateful operator appends. Keys where ``gone`` holds leave
    the table. Returns the table, with the columns of ``schema``.
    """
    spark, columns = updates.sparkSession, schema.fieldNames()

    def merge(batch: DataFrame) -> None:
        upsert_table(batch, name, namespace, keys, gone, columns)

    run_batches(updates, merge, checkpoint or stream_checkpoint(spark, namespace, name), mode)
    table = keyed_table(spark, name, namespace, keys, columns)
    if table is None:
        table = upsert_table(spark.createDataFrame([], schema), name, namespace, keys)
    return table
