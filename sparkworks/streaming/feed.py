"""Word counts over a stream of text lines.

The feed carries ``line_id``, ``sent_at`` (when the line was written),
``arrived_at`` (when it reached the collector) and ``line``.  Redelivered
copies share a ``line_id`` and count once, however much later they come and
whether or not the stream was restarted: the ids of all counted lines stay in
the checkpointed state.  That state is keyed, so a micro-batch looks up its own
ids only, and lies in RocksDB on the executors' disks, so its size is not
bound by their memory.  A feed too long to remember can forget ids after a
delay; Spark then turns later lines away, and ``finish`` reports them instead of
letting the counts fall short unnoticed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkworks.functions.text import WHITESPACE_CLASS, split_text
from sparkworks.operators.ranking import top_k_per_group

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

FEED_SCHEMA = "line_id bigint, sent_at timestamp, arrived_at timestamp, line string"


def read_line_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: str = FEED_SCHEMA,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """A streaming frame over files landing in ``path`` (a folder or glob)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Unbounded text lines (column ``value``) from a TCP socket."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


class LateLinesError(RuntimeError):
    """A stream ended with fewer lines counted than it was given."""


def finish(query: StreamingQuery) -> None:
    """Wait until ``query`` ends; raise ``LateLinesError`` if lines came too late to be counted."""
    late: dict[int, int] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(1)
        for progress in query.recentProgress:
            dropped = sum(s.numRowsDroppedByWatermark for s in progress.stateOperators)
            late[progress.batchId] = max(dropped, late.get(progress.batchId, 0))
    if any(late.values()):
        raise LateLinesError(
            f"{sum(late.values())} rows were later than the stream's delay and are not in its result; "
            "run it again from a new checkpoint with a longer delay"
        )


def _start(stream: DataFrame, handler, checkpoint: str, output_mode: str, trigger: dict) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**trigger).foreachBatch(handler)
    # A query takes the session's settings as they are when it starts; a restarted one keeps its first store.
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)


def _batch_writer(sink: str):
    """A foreachBatch handler writing each batch to ``sink/batch_id=<id>``, replay-safe."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def _dedupe(lines: DataFrame, forget_after: str | None) -> DataFrame:
    """Each ``line_id`` once; ids are remembered for good or until ``forget_after`` of arrival time."""
    if forget_after is None:
        return lines.dropDuplicates(["line_id"])
    return lines.withWatermark("arrived_at", forget_after).dropDuplicatesWithinWatermark(["line_id"])


def start_batch_word_count(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    interval: str = "5 seconds",
    trigger: dict | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Count single-space words per arrival interval; counts restart every interval.

    Intervals are ``[t, t + interval)`` of ``arrived_at``, aligned to the
    epoch.  Tokens keep their case and punctuation; empty tokens are ignored.
    Each micro-batch writes its partial counts; ``read_batch_word_count``
    adds them up per interval.
    """
    unique = _dedupe(lines, forget_after)
    sink_writer = _batch_writer(sink)

    def handle(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(
            F.window("arrived_at", interval)["start"].alias("batch_start"),
            F.explode(split_text("line", " ")).alias("word"),
        ).filter(F.col("word") != "")
        sink_writer(words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n")), batch_id)

    return _start(unique, handle, checkpoint, "append", trigger or {"availableNow": True})


def read_batch_word_count(spark: SparkSession, sink: str) -> DataFrame:
    """``batch_start, word, n`` from the partial counts of every micro-batch."""
    return (
        spark.read.parquet(sink)
        .groupBy("batch_start", "word")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def batch_top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each interval (ties: word ascending)."""
    return top_k_per_group(
        counts, ["batch_start"], [F.col("n").desc(), F.col("word").asc()], k, "rank"
    ).select("batch_start", F.col("rank").cast("int"), "word", "n")


def window_top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each send-time window (ties: word ascending)."""
    return top_k_per_group(
        counts, ["window_start"], [F.col("n").desc(), F.col("word").asc()], k, "rank"
    ).select("window_start", F.col("rank").cast("int"), "word", "n")


def start_interval_word_count(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    interval: str = "5 seconds",
    line_col: str = "line",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Word counts of each micro-batch, fired every ``interval`` of processing time.

    Single-space tokens, case kept, empty tokens ignored; counts restart in
    every micro-batch and an empty batch writes nothing.  Works on any line
    stream, including a socket (``line_col="value"``).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(F.explode(split_text(line_col, " ")).alias("word")).filter(F.col("word") != "")
        counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return _start(lines, handle, checkpoint, "append", trigger or {"processingTime": interval})


def read_interval_word_count(spark: SparkSession, sink: str) -> DataFrame:
    """``batch_id, word, n`` for every micro-batch written so far."""
    return spark.read.parquet(sink).select("batch_id", "word", F.col("n").cast("long"))


def interval_preview(counts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` words of each micro-batch, most frequent first (ties: word)."""
    return top_k_per_group(counts, ["batch_id"], [F.col("n").desc(), F.col("word").asc()], n, "rank")


def _words(lines: DataFrame, *keep: str) -> DataFrame:
    """Lower-cased runs of non-white-space characters."""
    return lines.select(*keep, F.explode(F.split(F.lower("line"), f"{WHITESPACE_CLASS}+", -1)).alias("word")).filter(
        F.col("word") != ""
    )


def start_running_word_count(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Running case-insensitive totals per word, kept in checkpointed state.

    Each micro-batch writes the words whose totals changed;
    ``read_running_word_count`` keeps each word's latest total.
    """
    counts = _words(_dedupe(lines, forget_after)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, _batch_writer(sink), checkpoint, "update", trigger or {"availableNow": True})


def read_running_word_count(spark: SparkSession, sink: str) -> DataFrame:
    """Each word's latest running total from the per-batch updates."""
    return spark.read.parquet(sink).groupBy("word").agg(F.max_by("n", "batch_id").cast("long").alias("n"))


def start_windowed_word_count(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    window: str = "10 minutes",
    lateness: str = "2 hours",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Words per event-time window of ``sent_at``, accepting lines up to ``lateness`` late.

    The watermark on ``sent_at`` bounds the window state: a window is dropped once the
    watermark passes it.  Line ids are remembered for good, so a copy of a line from a
    dropped window is known as a copy and not reported as late.  Lines without ``sent_at``
    are left out.
    """
    timed = lines.filter(F.col("sent_at").isNotNull())
    # Copies are dropped before the watermark is set, which would take late ones for lost lines.
    unique = _dedupe(timed, None).withWatermark("sent_at", lateness)
    counts = (
        _words(unique, "sent_at")
        .groupBy(F.window("sent_at", window).alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "word", "n")
    )
    return _start(counts, _batch_writer(sink), checkpoint, "update", trigger or {"availableNow": True})


def read_windowed_word_count(spark: SparkSession, sink: str) -> DataFrame:
    """Each (window, word)'s latest count from the per-batch updates."""
    return (
        spark.read.parquet(sink)
        .groupBy("window_start", "word")
        .agg(F.max_by("n", "batch_id").cast("long").alias("n"))
    )
