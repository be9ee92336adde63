"""The history of source tables from their change topic: every version of a row and when it held.

Each batch of the stream appends its events to a log, in a folder named by the
batch, so that a batch run again replaces its own output. Readers drop replays
and put a row's events in the order of the source's log, so the history is the
same however the stream was cut, repeated or restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import shared_dir
from ledgerloom.streaming.changes import IMAGE_OPS, _read_batches, _write_batch, decode, is_change_event, read_landed, rejects

EVENTS = ("table_name string, id string, lsn bigint, op string, company_id string, status int, amount decimal(9,2), "
          "currency string, at timestamp_ntz")
# Landed files in a batch.
FILES_PER_BATCH = 64


def change_log_rows(decoded: DataFrame) -> DataFrame:
    """Typed events of inserts, reads, updates and deletes that name a row, one for each place in the source's log."""
    env = F.col("_env")
    deleted = env["op"] == "d"
    table, after = env["source"]["table"], env["after"]
    usable = decoded.where(F.col("value").isNotNull() & is_change_event() & env["op"].isin([*IMAGE_OPS, "d"]) & (deleted | after.isNotNull()))
    typed = usable.select(
        table.alias("table_name"), F.when(deleted, env["before"]["id"]).otherwise(after["id"]).alias("id"), env["source"]["lsn"].alias("lsn"), env["op"].alias("op"),
        after["company_id"].alias("company_id"), F.when(table == "cards", after["status"].try_cast("int")).alias("status"),
        F.when(table == "expenses", after["amount"].try_cast("decimal(9,2)")).alias("amount"), after["currency"].alias("currency"),
        (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=(env["ts_ms"].cast("decimal(18,0)") / 1000).cast("decimal(18,6)"))).alias("at"))
    return typed.where("id is not null").dropDuplicates(["table_name", "id", "lsn"])


def run_history(spark: SparkSession, source: str, log: str, reject_out: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Append the topic's new events to the log until caught up; the checkpoint keeps the progress."""
    def batch(df: DataFrame, batch_id: int) -> None:
        decoded = decode(df).persist()
        try:
            _write_batch(change_log_rows(decoded), log, batch_id)
            _write_batch(rejects(decoded), reject_out, batch_id)
        finally:
            decoded.unpersist()

    query = (read_landed(spark, source, files_per_batch).writeStream.foreachBatch(batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def versions(events: DataFrame) -> DataFrame:
    """Versions of every row with the span in which they held; a delete ends one and gives none itself."""
    events = events.dropDuplicates(["table_name", "id", "lsn"])
    until = F.lead("at").over(Window.partitionBy("table_name", "id").orderBy("lsn"))
    return events.withColumn("valid_to", until).where("op <> 'd'").select(
        "table_name", "id", "lsn", "op", "company_id", "status", "amount", "currency", F.col("at").alias("valid_from"), "valid_to")


def change_history(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every version of the source's cards and expenses; values that are no change events go to ``rejects``."""
    base = work or shared_dir(spark, "change-history")
    run_history(spark, f"{root.rstrip('/')}/change_events.parquet", f"{base}/log", f"{base}/rejects", f"{base}/_checkpoint")
    return versions(_read_batches(spark, f"{base}/log", EVENTS))


CHANGE_HISTORY_SQL = """
WITH j AS (SELECT CASE WHEN json_valid(value) THEN value END AS v FROM change_events),
e AS (
  SELECT DISTINCT json_extract_string(v, '$.source.table') AS table_name,
    coalesce(json_extract_string(v, '$.after.id'), json_extract_string(v, '$.before.id')) AS id, CAST(json_extract(v, '$.source.lsn') AS BIGINT) AS lsn,
    json_extract_string(v, '$.op') AS op, json_extract_string(v, '$.after.company_id') AS company_id, TRY_CAST(json_extract_string(v, '$.after.status') AS INTEGER) AS status,
    TRY_CAST(json_extract_string(v, '$.after.amount') AS DECIMAL(9,2)) AS amount, json_extract_string(v, '$.after.currency') AS currency,
    make_timestamp(CAST(json_extract(v, '$.ts_ms') AS BIGINT) * 1000) AS "at"
  FROM j WHERE json_extract_string(v, '$.op') IS NOT NULL AND json_extract_string(v, '$.source.table') IS NOT NULL
),
h AS (SELECT *, lead("at") OVER (PARTITION BY table_name, id ORDER BY lsn) AS valid_to FROM e WHERE id IS NOT NULL)
SELECT table_name, id, lsn, op, company_id, CASE WHEN table_name = 'cards' THEN status END AS status,
  CASE WHEN table_name = 'expenses' THEN amount END AS amount, currency, "at" AS valid_from, valid_to
FROM h WHERE op IN ('c', 'r', 'u')
"""
