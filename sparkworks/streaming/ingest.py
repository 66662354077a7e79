"""Continuous ingest of landed flight files, restartable from a checkpoint.

Landed files hold raw lines with ``line_id``, ``file``, ``line_no`` and
``line``.  Each micro-batch (whole files) goes through the same validation as
the batch ingest; valid rows and quarantined lines are written under the
micro-batch id, so a replayed batch overwrites its own output and a restart
continues from the last committed batch.

A header may show up again inside any file, also one that lands much later.  The
distinct headers seen so far are therefore saved beside the checkpoint; there are
few of them, however many files land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from sparkworks.sources.records import FLIGHT_FIELDS, header_text, validate_records
from sparkworks.streaming.feed import read_line_stream

LANDED_LINE_SCHEMA = "line_id bigint, file string, line_no int, line string"


def read_landed_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Landed line files as a stream, so many files per micro-batch; ``None`` takes all that have landed."""
    return read_line_stream(spark, path, schema=LANDED_LINE_SCHEMA, max_files_per_trigger=max_files_per_trigger)


def _headers_path(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}-headers"


def start_flight_ingest(
    lines: DataFrame, table: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Validate each micro-batch and append it to the flights table and the quarantine.

    Lines equal to a header of this or an earlier micro-batch are skipped.
    """
    headers = _headers_path(checkpoint)
    lines.sparkSession.createDataFrame([], "_header string").write.mode("ignore").parquet(f"{headers}/batch_id=-1")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Read the batch's files once for the header lookup and both outputs.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # A replayed batch sees what it saw the first time.
            known = batch.sparkSession.read.parquet(headers).where(F.col("batch_id") < batch_id).select("_header")
            own = batch.where("line_no = 0").select(header_text("line").alias("_header")).distinct()
            new = own.join(F.broadcast(known), "_header", "left_anti").persist()
            try:
                if not new.isEmpty():
                    new.write.mode("overwrite").parquet(f"{headers}/batch_id={batch_id}")
                valid, bad = validate_records(
                    batch, FLIGHT_FIELDS, "line", "line_no", ["line_id", "file", "line_no"], headers=known.unionByName(new)
                )
                valid.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
                bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
            finally:
                new.unpersist()
        finally:
            batch.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(handle).start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested flights table (without the batch folder column)."""
    return spark.read.parquet(table).drop("batch_id")


def read_quarantined(spark: SparkSession, quarantine: str, checkpoint: str) -> DataFrame:
    """The quarantined lines, without those that a later file has shown to be headers."""
    headers = spark.read.parquet(_headers_path(checkpoint)).select("_header")
    bad = spark.read.parquet(quarantine).drop("batch_id").withColumn("_header", header_text("line"))
    return bad.join(headers, "_header", "left_anti").drop("_header")
