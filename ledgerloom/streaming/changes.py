"""Change-capture and queue streams on Structured Streaming.

Landed topics are read as streams of files with the topic's columns
(topic, partition, offset, key, value). Each micro-batch is written with
``foreachBatch`` into a folder named after its batch id, overwriting it,
so a batch that is run again after a failure replaces its own output
instead of duplicating it; the checkpoint records which batches are done.

The current copy of a source table is log-structured: every batch appends
its per-key winners (greatest log sequence number) and readers resolve the
log with one more greatest-LSN aggregation. Replays carry the same LSN and
late events lose to newer ones, so the result does not depend on arrival
order, batching or restarts.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.store import is_file

# Row image fields carried by the change events of cards and expenses.
IMAGE_FIELDS = ("id", "company_id", "updated_at", "status", "amount", "currency")
# Operations that carry a new row image: insert, snapshot read, update.
IMAGE_OPS = ("c", "r", "u")

_IMAGE = T.StructType([T.StructField(f, T.StringType()) for f in IMAGE_FIELDS])
ENVELOPE = T.StructType([
    T.StructField("before", _IMAGE), T.StructField("after", _IMAGE),
    T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType()),
    T.StructField("source", T.StructType([
        T.StructField("db", T.StringType()), T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()), T.StructField("lsn", T.LongType())])),
])


def read_landed(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a landed topic folder (or file) from its earliest data."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # A single landed file: watch its folder for that file name.
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def decode(events: DataFrame) -> DataFrame:
    """Parse each message value once into the change envelope (NULL when not JSON)."""
    return events.withColumn("_env", F.from_json(F.col("value"), ENVELOPE))


def is_change_event() -> Column:
    """A value that parses as a change event: a JSON object with op and source.table."""
    return F.col("_env").isNotNull() & F.col("_env.op").isNotNull() & F.col("_env.source.table").isNotNull()


def parse_iso(c: Column) -> Column:
    """ISO text with optional fractional seconds to a zone-less timestamp; NULL if unparsable."""
    return F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]")).cast("timestamp_ntz")


def flatten_images(decoded: DataFrame) -> DataFrame:
    """Rows of the new image for inserts, reads and updates."""
    ok = decoded.where(F.col("value").isNotNull() & is_change_event()
                       & F.col("_env.op").isin(list(IMAGE_OPS)) & F.col("_env.after").isNotNull())
    return ok.select("topic", "kafka_partition", "kafka_offset",
                     F.col("_env.source.table").alias("table_name"), F.col("_env.op").alias("op"),
                     F.col("_env.source.lsn").alias("lsn"), F.col("_env.after.id").alias("id"),
                     F.col("_env.after.company_id").alias("company_id"),
                     parse_iso(F.col("_env.after.updated_at")).alias("updated_at"))


def rejects(decoded: DataFrame) -> DataFrame:
    """Non-null values that are not change events, with their position in the topic."""
    return decoded.where(F.col("value").isNotNull() & ~is_change_event()).select(
        "topic", "kafka_partition", "kafka_offset", "value")


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch_id}")


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(folder).drop("batch")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


_DECODED_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, table_name string, op string, "
                   "lsn bigint, id string, company_id string, updated_at timestamp_ntz")


def run_decode(spark: SparkSession, source: str, out: str, reject_out: str, checkpoint: str,
               files_per_batch: int | None = None) -> None:
    """Decode a landed change topic until caught up, with checkpointed progress."""
    def batch(df: DataFrame, batch_id: int) -> None:
        d = decode(df).persist()
        try:
            _write_batch(flatten_images(d), out, batch_id)
            _write_batch(rejects(d), reject_out, batch_id)
        finally:
            d.unpersist()

    q = (read_landed(spark, source, files_per_batch).writeStream.foreachBatch(batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def decode_change_events(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Decoded new-row images of the landed change topic; rejects go to their own folder."""
    from ledgerloom.session import shared_dir
    base = work or shared_dir(spark, "decode-changes")
    run_decode(spark, f"{root.rstrip('/')}/change_events.parquet", f"{base}/rows", f"{base}/rejects",
               f"{base}/_checkpoint")
    return _read_batches(spark, f"{base}/rows", _DECODED_SCHEMA)


# --------------------------------------------------------------------------
# Current copies of source tables
# --------------------------------------------------------------------------

_CURRENT = ("table_name string, id string, company_id string, status int, amount decimal(9,2), "
            "currency string, updated_at timestamp_ntz, lsn bigint, op string")


def change_rows(decoded: DataFrame, apply_deletes: bool) -> DataFrame:
    """Typed candidate rows keyed by (table, id); deletes kept only when applied."""
    env = F.col("_env")
    is_delete = env["op"] == "d"
    ops = list(IMAGE_OPS) + (["d"] if apply_deletes else [])
    image = F.when(is_delete, env["before"]).otherwise(env["after"])
    ok = decoded.where(F.col("value").isNotNull() & is_change_event() & env["op"].isin(ops)
                       & (is_delete | env["after"].isNotNull()))
    table = env["source"]["table"]
    return ok.select(
        table.alias("table_name"), image["id"].alias("id"),
        F.when(~is_delete, env["after"]["company_id"]).alias("company_id"),
        F.when(~is_delete & (table == "cards"), env["after"]["status"].try_cast("int")).alias("status"),
        F.when(~is_delete & (table == "expenses"), env["after"]["amount"].try_cast("decimal(9,2)")).alias("amount"),
        F.when(~is_delete, env["after"]["currency"]).alias("currency"),
        F.when(~is_delete, parse_iso(env["after"]["updated_at"])).alias("updated_at"),
        env["source"]["lsn"].alias("lsn"), env["op"].alias("op")).where(F.col("id").isNotNull())


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The event with the greatest LSN per (table, id); ties keep the later operation text."""
    cols = [c for c in rows.columns if c not in ("table_name", "id")]
    win = F.max_by(F.struct(*cols), F.struct("lsn", "op"))
    return rows.groupBy("table_name", "id").agg(win.alias("_w")).select("table_name", "id", "_w.*")


def run_apply(spark: SparkSession, source: str, log: str, reject_out: str, checkpoint: str,
              apply_deletes: bool = False, files_per_batch: int | None = None) -> None:
    """Append each batch's per-key winners to the change log, until caught up."""
    def batch(df: DataFrame, batch_id: int) -> None:
        d = decode(df).persist()
        try:
            _write_batch(latest_per_key(change_rows(d, apply_deletes)), log, batch_id)
            _write_batch(rejects(d), reject_out, batch_id)
        finally:
            d.unpersist()

    q = (read_landed(spark, source, files_per_batch).writeStream.foreachBatch(batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _latest_snapshot(spark: SparkSession, log: str) -> tuple[int, str] | None:
    from ledgerloom.sources.store import exists, list_dirs
    base = f"{log.rstrip('/')}_snapshots"
    done = [d for d in list_dirs(spark, base)
            if d.startswith("upto=") and exists(spark, f"{base}/{d}/_SUCCESS")]
    if not done:
        return None
    upto = max(int(d.split("=", 1)[1]) for d in done)
    return upto, f"{base}/upto={upto}"


def _resolved_rows(spark: SparkSession, log: str) -> DataFrame:
    """Snapshot rows plus log batches after it (partition pruning on the batch number)."""
    snap = _latest_snapshot(spark, log)
    try:
        rows = spark.read.parquet(log)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            rows = spark.createDataFrame([], _CURRENT + ", batch bigint")
        else:
            raise
    if snap is None:
        return rows.drop("batch")
    upto, path = snap
    newer = rows.where(F.col("batch") > upto).drop("batch")
    return spark.read.parquet(path).unionByName(newer)


def current_table(spark: SparkSession, log: str) -> DataFrame:
    """Resolve the change log to one row per key; keys whose winner is a delete are absent."""
    win = latest_per_key(_resolved_rows(spark, log))
    return win.where(F.col("op") != "d").drop("op").select(
        "table_name", "id", "company_id", "status", "amount", "currency", "updated_at", "lsn")


def compact_log(spark: SparkSession, log: str) -> str | None:
    """Write the resolved winners (deletes included) up to the newest batch as a snapshot.

    Nothing is removed: readers switch to the newest complete snapshot and
    read only the batches written after it.
    """
    try:
        logged = spark.read.parquet(log)
    except Exception:
        return None
    upto = logged.agg(F.max("batch")).first()[0]
    if upto is None:
        return None
    snap = _latest_snapshot(spark, log)
    if snap is not None and snap[0] >= upto:
        return snap[1]
    rows = logged.where(F.col("batch") <= upto)
    if snap is not None:
        rows = rows.where(F.col("batch") > snap[0]).drop("batch").unionByName(spark.read.parquet(snap[1]))
    else:
        rows = rows.drop("batch")
    path = f"{log.rstrip('/')}_snapshots/upto={upto}"
    latest_per_key(rows).write.mode("overwrite").parquet(path)
    return path


def apply_change_stream(spark: SparkSession, root: str, work: str | None = None,
                        apply_deletes: bool = False) -> DataFrame:
    """Current copies of cards and expenses kept from the change topic."""
    from ledgerloom.session import shared_dir
    base = work or shared_dir(spark, "apply-changes")
    run_apply(spark, f"{root.rstrip('/')}/change_events.parquet", f"{base}/log", f"{base}/rejects",
              f"{base}/_checkpoint", apply_deletes)
    return publish_current_tables(spark, f"{base}/log", f"{base}/tables", SOURCE_TABLES)


# Source tables kept current from the change topic.
SOURCE_TABLES = ("cards", "expenses")


def publish_current_tables(spark: SparkSession, log: str, target: str, tables=SOURCE_TABLES) -> DataFrame:
    """Write each source table's current copy as a new version in ``target``; return them read back."""
    from ledgerloom.sources.store import TableStore
    store = TableStore(spark, target)
    current = current_table(spark, log)
    out = None
    for name in tables:
        store.write(name, current.where(F.col("table_name") == name))
        part = store.read(name)
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------------------------------
# Relay, polling and publishing
# --------------------------------------------------------------------------

def to_topic_rows(events: DataFrame, topic: str) -> DataFrame:
    """Messages in a topic's column layout: target topic, text key, unchanged value bytes."""
    return events.select(F.lit(topic).alias("topic"), F.col("msg_key").cast("string").alias("key"),
                         F.encode(F.col("value"), "UTF-8").alias("value"))


def run_relay(spark: SparkSession, source: str, sink: str, checkpoint: str, topic: str,
              sink_format: str = "parquet", options: dict | None = None) -> None:
    """Forward every landed message to the target topic or folder, exactly once."""
    w = (to_topic_rows(read_landed(spark, source), topic).writeStream.format(sink_format)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if sink_format != "kafka":
        w = w.option("path", sink)
    w.start().awaitTermination()


def relay_change_topic(spark: SparkSession, root: str, topic: str = "relay.changes",
                       work: str | None = None) -> DataFrame:
    """Landed change messages forwarded unchanged with a text key."""
    from ledgerloom.session import shared_dir
    base = work or shared_dir(spark, "relay")
    run_relay(spark, f"{root.rstrip('/')}/change_events.parquet", f"{base}/out", f"{base}/_checkpoint", topic)
    return spark.read.parquet(f"{base}/out").select("topic", "key", "value")


def run_poll(spark: SparkSession, source: str, out: str, progress: str, checkpoint: str,
             key: str = "id", files_per_batch: int | None = None) -> None:
    """Emit rows whose id passes the largest id emitted before; inserts only.

    The largest emitted id is kept in a one-row-per-batch progress folder,
    so a restart continues after it and a re-run batch rewrites its own
    output rather than adding to it.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.dropDuplicates([key])
        emitted = _read_batches(spark, progress, f"max_id {df.schema[key].dataType.simpleString()}, batch_id int")
        last = emitted.where(F.col("batch_id") < batch_id).agg(F.max("max_id")).scalar()
        rows = rows.where(F.coalesce(F.col(key) > last, F.lit(True))).persist()
        try:
            _write_batch(rows, out, batch_id)
            _write_batch(rows.agg(F.max(key).alias("max_id")).withColumn("batch_id", F.lit(batch_id))
                         .where(F.col("max_id").isNotNull()), progress, batch_id)
        finally:
            rows.unpersist()

    q = (read_landed(spark, source, files_per_batch).writeStream.foreachBatch(batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def poll_new_payins(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """New pay-ins emitted downstream by polling for ids above the last one seen."""
    from ledgerloom.session import shared_dir
    base = work or shared_dir(spark, "poll-payins")
    run_poll(spark, f"{root.rstrip('/')}/payins.parquet", f"{base}/out", f"{base}/progress", f"{base}/_checkpoint")
    return _read_batches(spark, f"{base}/out", "id bigint").select(
        "id", "company_id", "provider_account_id", "payload", "created_at", "updated_at")


def expense_messages(expenses: DataFrame) -> DataFrame:
    """One JSON message per ledger row keyed by id; decimals as text, ISO timestamps."""
    fields = []
    for f in expenses.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType):
            c = c.cast("string")
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        fields.append(c.alias(f.name))
    return expenses.select(F.col("id").alias("key"), F.to_json(F.struct(*fields)).alias("value"))


def publish_expense_events(spark: SparkSession, root: str, work: str | None = None,
                           sink_format: str = "parquet", options: dict | None = None) -> DataFrame:
    """Ledger rows published as keyed JSON messages, read back from the sink."""
    from ledgerloom.session import shared_dir
    from ledgerloom.sources.tables import Tables
    base = work or shared_dir(spark, "publish-expenses")
    msgs = expense_messages(Tables(spark, root).expenses)
    w = msgs.write.format(sink_format).mode("overwrite")
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save(f"{base}/out")
    return spark.read.format(sink_format).load(f"{base}/out").select("key", "value")


def read_topic(spark: SparkSession, bootstrap: str, topic: str, starting: str = "earliest",
               options: dict | None = None) -> DataFrame:
    """Stream a live topic from its earliest offset, in the landed layout.

    Needs the Spark Kafka connector on the cluster; the columns match the
    landed files, so ``decode``, ``run_apply`` and the relay work unchanged.
    Progress lives in the checkpoint of the query that consumes it.
    """
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
         .option("subscribe", topic).option("startingOffsets", starting))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load().select("topic", F.col("partition").alias("kafka_partition"),
                           F.col("offset").alias("kafka_offset"), F.col("key").cast("string").alias("msg_key"),
                           F.col("value").cast("string").alias("value"),
                           F.col("timestamp").cast("timestamp_ntz").alias("broker_ts"))


def write_topic(stream: DataFrame, bootstrap: str, checkpoint: str, topic: str | None = None):
    """Publish a stream of (topic, key, value) rows to a live topic; returns the running query."""
    w = (stream.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
         .option("checkpointLocation", checkpoint))
    if topic:
        w = w.option("topic", topic)
    return w.start()
