import json

from pyspark.sql import functions as F

from ledgerloom.streaming import changes, history

SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, msg_key string, value string, broker_ts timestamp_ntz"


def _event(table, op, id_, lsn, status=None, amount=None):
    after = None if op == "d" else {"id": id_, "company_id": "c1", "updated_at": "2023-01-02T03:04:05.123456",
                                    "status": status, "amount": amount, "currency": "EUR"}
    before = {"id": id_} if op == "d" else None
    return json.dumps({"before": before, "after": after, "op": op, "ts_ms": 1,
                       "source": {"db": "db", "schema": "public", "table": table, "lsn": lsn}})


def _land(spark, folder, rows, name):
    """Append one landed file of messages to the topic folder."""
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _rows(events, start):
    out = []
    for i, v in enumerate(events):
        out.append(("coredb.public.x", 0, start + i, json.dumps({"id": "k"}), v, None))
    return out


def test_apply_changes_survives_replays_late_events_and_restarts(spark, workdir):
    # Made-up change events: replays, an out-of-order late update, a delete,
    # a tombstone and a value that is not JSON.
    landing = f"{workdir}/landing"
    batch1 = [_event("cards", "c", "a", 10, status="1"), _event("cards", "u", "a", 30, status="3"),
              _event("expenses", "c", "e1", 11, amount="-12.50"), "{not json", None]
    batch2 = [_event("cards", "u", "a", 20, status="2"), _event("cards", "u", "a", 30, status="3"),
              _event("expenses", "d", "e1", 40), _event("cards", "r", "b", 5, status="0")]
    _land(spark, landing, _rows(batch1, 0), "part1")
    base = f"{workdir}/apply"
    changes.run_apply(spark, landing, f"{base}/log", f"{base}/rej", f"{base}/ck")
    first = {(r.table_name, r.id): r for r in changes.current_table(spark, f"{base}/log").collect()}
    assert first[("cards", "a")].status == 3 and str(first[("expenses", "e1")].amount) == "-12.50"
    _land(spark, landing, _rows(batch2, 100), "part2")
    changes.run_apply(spark, landing, f"{base}/log", f"{base}/rej", f"{base}/ck")
    cur = {(r.table_name, r.id): r for r in changes.current_table(spark, f"{base}/log").collect()}
    assert cur[("cards", "a")].status == 3 and cur[("cards", "a")].lsn == 30
    assert ("expenses", "e1") in cur and cur[("cards", "b")].status == 0
    assert spark.read.parquet(f"{base}/rej").count() == 1
    changes.run_apply(spark, landing, f"{base}/log", f"{base}/rej", f"{base}/ck")
    again = {(r.table_name, r.id): tuple(r) for r in changes.current_table(spark, f"{base}/log").collect()}
    assert again == {k: tuple(v) for k, v in cur.items()}
    assert changes.compact_log(spark, f"{base}/log") is not None
    compacted = {(r.table_name, r.id): tuple(r) for r in changes.current_table(spark, f"{base}/log").collect()}
    assert compacted == again
    _land(spark, landing, _rows([_event("cards", "u", "b", 50, status="4")], 200), "part3")
    changes.run_apply(spark, landing, f"{base}/log", f"{base}/rej", f"{base}/ck")
    after = {(r.table_name, r.id): r for r in changes.current_table(spark, f"{base}/log").collect()}
    assert after[("cards", "b")].status == 4 and after[("cards", "a")].status == 3
    one_shot = f"{workdir}/apply_once"
    changes.run_apply(spark, landing, f"{one_shot}/log", f"{one_shot}/rej", f"{one_shot}/ck", apply_deletes=True)
    deleted = {(r.table_name, r.id) for r in changes.current_table(spark, f"{one_shot}/log").collect()}
    assert ("expenses", "e1") not in deleted and ("cards", "a") in deleted


def test_history_is_the_same_however_events_arrive(spark, workdir):
    # Made-up changes of one card, a late one among them, a replay, a delete and a value that is not JSON.
    def event(op, lsn, status=None):
        return _event("cards", op, "a", lsn, status).replace('"ts_ms": 1', f'"ts_ms": {lsn * 1000 + 5}')

    events = [event("c", 10, "1"), event("u", 30, "3"), event("d", 40), None, "oops", event("u", 20, "2"), event("u", 30, "3"), event("c", 50, "4")]
    expected = [(10, 1, "10.005", "20.005"), (20, 2, "20.005", "30.005"), (30, 3, "30.005", "40.005"), (50, 4, "50.005", None)]
    for cut in (0, 2, 6):
        base = f"{workdir}/{cut}"
        for start, part in ((0, events[:cut]), (cut, events[cut:])):
            _land(spark, f"{base}/landing", _rows(part, start), "p")
            history.run_history(spark, f"{base}/landing", f"{base}/log", f"{base}/rejects", f"{base}/checkpoint")
        found = history.versions(spark.read.parquet(f"{base}/log")).orderBy("lsn").collect()
        assert [(r.lsn, r.status, f"{r.valid_from:%S.%f}"[:6], r.valid_to and f"{r.valid_to:%S.%f}"[:6]) for r in found] == expected
        assert spark.read.parquet(f"{base}/rejects").count() == 1


def test_decode_separates_rejects(spark, workdir):
    landing = f"{workdir}/landing"
    events = [_event("cards", "c", "a", 1, status="1"), _event("cards", "d", "a", 2), "[1, 2]", "oops", None,
              json.dumps({"op": "u"})]
    _land(spark, landing, _rows(events, 0), "p")
    base = f"{workdir}/decode"
    changes.run_decode(spark, landing, f"{base}/rows", f"{base}/rej", f"{base}/ck")
    rows = spark.read.parquet(f"{base}/rows").collect()
    assert [(r.id, r.op, r.lsn) for r in rows] == [("a", "c", 1)]
    assert rows[0].updated_at is not None
    assert spark.read.parquet(f"{base}/rej").count() == 3


def test_poll_emits_each_id_once_and_resumes(spark, workdir):
    landing = f"{workdir}/payins"
    row = lambda i: (i, "c", 1, "{}", None, None)
    sch = "id long, company_id string, provider_account_id long, payload string, created_at timestamp_ntz, updated_at timestamp_ntz"
    spark.createDataFrame([row(3), row(1), row(3), row(2)], sch).coalesce(1).write.mode("append").parquet(landing)
    base = f"{workdir}/poll"
    changes.run_poll(spark, landing, f"{base}/out", f"{base}/prog", f"{base}/ck")
    spark.createDataFrame([row(2), row(5), row(4)], sch).coalesce(1).write.mode("append").parquet(landing)
    changes.run_poll(spark, landing, f"{base}/out", f"{base}/prog", f"{base}/ck")
    ids = sorted(r.id for r in spark.read.parquet(f"{base}/out").collect())
    assert ids == [1, 2, 3, 4, 5]


def test_relay_and_publish_round_trip(spark, small, workdir):
    out = changes.relay_change_topic(spark, small, work=f"{workdir}/relay")
    src = spark.read.parquet(f"{small}/change_events.parquet")
    assert out.count() == src.count()
    back = out.select(F.col("key"), F.decode("value", "UTF-8").alias("v"))
    assert back.exceptAll(src.select(F.col("msg_key").alias("key"), F.col("value").alias("v"))).count() == 0
    msgs = changes.publish_expense_events(spark, small, work=f"{workdir}/pub")
    e = spark.read.parquet(f"{small}/expenses.parquet")
    parsed = msgs.select(F.from_json("value", "id string, amount string, created_at string").alias("j"))
    assert parsed.count() == e.count()
    ids = parsed.select(F.col("j.id").alias("id"), F.col("j.amount").cast("decimal(9,2)").alias("amount"),
                        F.col("j.created_at").cast("timestamp_ntz").alias("created_at"))
    assert ids.exceptAll(e.select("id", "amount", "created_at")).count() == 0
