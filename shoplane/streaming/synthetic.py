"""Synthetic event streams: the socket producer replaced by a paced, replayable stream.

``synthetic_event_stream`` reads ``shop_events`` as a stream and deals the
arriving ids into small files; a second stream takes one file per micro-batch
and generates its events.  Both remember what they have read in their
checkpoints, so a restart continues with the next id.

``synthetic_feed_roundtrip`` is the whole flow: events rendered as wire-line
text files, read back as a line stream, decoded and landed; each decoded line
finds its event id by its text.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.functions.wire import decode_lines
from shoplane.plans.synthetic import encode_events, write_lines
from shoplane.session import publish, use_utc, work_dir
from shoplane.sources.lines import line_stream
from shoplane.sources.synthetic import generate_events
from shoplane.sources.tables import SHOP_EVENTS, load_table, stream_folder, stream_table
from shoplane.streaming.sinks import land_stream, read_landed, run, to_folder


def synthetic_event_stream(
    spark: SparkSession,
    data_dir: str,
    rows_per_batch: int = 10,
    seed: int = 42,
    target: str | None = None,
    stop_when_done: bool = True,
) -> DataFrame:
    """Stream one synthetic event per event id of ``shop_events``, at most ``rows_per_batch`` ids per micro-batch.

    With ``stop_when_done`` the job ends once every id that has arrived is
    emitted, and a later call with the same ``target`` goes on with new ids;
    otherwise it runs until stopped.  Returns the landed events.
    """
    use_utc(spark)
    root = (target or work_dir(spark, "synthetic_event_stream")).rstrip("/")
    ids, out = f"{root}/ids", f"{root}/out"
    trigger = None if stop_when_done else {"processingTime": "1 second"}

    def deal(batch: DataFrame, batch_id: int) -> None:
        """Arriving ids in files small enough for one micro-batch each."""
        publish(batch, f"{ids}/arrival={batch_id}", maxRecordsPerFile=rows_per_batch)

    arriving = stream_table(spark, data_dir, "shop_events").select("event_id")
    arrivals = land_stream(arriving, f"{root}/arrivals", deal, "append", trigger)
    if stop_when_done:
        run(arrivals)
    paced = stream_folder(spark, f"{ids}/arrival=*", T.StructType([SHOP_EVENTS["event_id"]]), max_files_per_trigger=1)
    query = land_stream(generate_events(paced, seed=seed), f"{root}/checkpoint", to_folder(out), "append", trigger)
    try:
        # Either query may end the job: without new arrivals the other would wait for ever.
        while not query.awaitTermination(1) and (stop_when_done or arrivals.isActive):
            pass
    finally:
        arrivals.stop()
        query.stop()
    run(arrivals)
    run(query)
    return read_landed(spark, out, SHOP_EVENTS)


def synthetic_event_stream_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The synthetic event stream for whole tables: micro-batches of 100,000 ids."""
    return synthetic_event_stream(spark, data_dir, rows_per_batch=100_000)


def synthetic_feed_roundtrip(spark: SparkSession, data_dir: str, seed: int = 42, target: str | None = None) -> DataFrame:
    """Synthetic events written as wire lines, streamed back, decoded and landed."""
    use_utc(spark)
    root = (target or work_dir(spark, "synthetic_feed_roundtrip")).rstrip("/")
    lines_dir, index = f"{root}/lines", f"{root}/line_index"
    ids = load_table(spark, data_dir, "shop_events").select("event_id")
    encoded = encode_events(generate_events(ids, seed=seed))
    try:
        spark.read.parquet(index)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        # The index comes last: once it can be read, the lines are complete.
        write_lines(encoded, lines_dir)
        encoded.write.mode("overwrite").parquet(index)
    line_ids = spark.read.parquet(index)
    stream = decode_lines(line_stream(spark, lines_dir))
    events = stream.join(line_ids, stream["value"] == line_ids["line"]).select(
        "event_id", "ts", "customer_id", "event_type", "product_id", "price", "error"
    )
    run(land_stream(events, f"{root}/checkpoint", to_folder(f"{root}/out"), "append"))
    landed = read_landed(spark, f"{root}/out", T.StructType(SHOP_EVENTS.fields + [T.StructField("error", T.StringType())]))
    return landed.filter(F.col("error").isNull()).drop("error")
