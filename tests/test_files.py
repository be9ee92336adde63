import datetime as dt
from decimal import Decimal

from ledgerloom.sources import files


def test_checked_lines_accept_and_quarantine(spark, workdir):
    # Made-up spend lines, some deliberately corrupted for the test.
    lines = ["user_profile_id;amount;expenses_date;subscription_at",
             "p1; -12.50 ;03/02/2022;01/01/2022",
             "p2;;;",
             "p3;12,50;03/02/2022;01/01/2022",
             "p4;1.00;31/02/2022;01/01/2022",
             "p5;1.00;03/02/2022",
             "p6;1.00;03/02/2022;01/01/2022;extra",
             "p7;12345678.00;03/02/2022;01/01/2022",
             "p8;99.999;03/02/2022;01/01/2022"]
    path = f"{workdir}/in.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    fields = [("user_profile_id", "string", None), ("amount", "decimal(9,2)", None),
              ("expenses_date", "date", "dd/MM/yyyy"), ("subscription_at", "date", "dd/MM/yyyy")]
    ok, bad = files.read_checked_lines(spark, path, fields)
    got = sorted((r.user_profile_id, str(r.amount), str(r.expenses_date)) for r in ok.collect())
    assert got == [("p1", "-12.50", "2022-02-03"), ("p2", "None", "None")]
    rejected = sorted(r.raw_line.split(";")[0] for r in bad.collect())
    assert rejected == ["p3", "p4", "p5", "p6", "p7", "p8"]
    assert all(r.file_name.endswith("in.csv") for r in bad.collect())


def test_crm_records_are_typed_from_metadata(spark):
    raw = spark.createDataFrame([('{"Id": "1", "N": "7", "D": "2023-05-06", "T": "2023-05-06T07:08:09.000+0000", "X": "a"}',),
                                 ('{"Id": "2"}',)], "record string")
    fields = [("Id", "string"), ("N", "int"), ("D", "date"), ("T", "datetime"), ("X", "picklist")]
    got = files.typed_records(raw, fields).orderBy("Id").collect()
    assert got[0].N == 7 and str(got[0].D) == "2023-05-06" and str(got[0].T) == "2023-05-06 07:08:09"
    assert got[0].X == "a" and got[1].N is None and got[1].T is None


def test_typed_records_keep_fractions_offsets_and_digits(spark):
    raw = spark.createDataFrame([('{"at": "2023-05-06T23:30:00.125-0130", "n": 9007199254740993, "m": 12345678901234567.89, "d": "2023-05-06"}',),
                                 ('{"at": "2023-05-06 07:08:09.5", "n": 1, "m": 2, "d": "soon"}',),
                                 ('{"at": "2023-05-06T07:08:09+02:00"}',), ('{"at": "later", "n": "x"}',)], "record string")
    fields = [("at", "datetime"), ("n", "long"), ("m", "decimal(20,2)"), ("d", "date")]
    assert [tuple(r) for r in files.typed_records(raw, fields).collect()] == [
        (dt.datetime(2023, 5, 7, 1, 0, 0, 125000), 9007199254740993, Decimal("12345678901234567.89"), dt.date(2023, 5, 6)),
        (dt.datetime(2023, 5, 6, 7, 8, 9, 500000), 1, Decimal("2.00"), None),
        (dt.datetime(2023, 5, 6, 5, 8, 9), None, None, None), (None, None, None, None)]


def test_export_writes_gzip_csv_with_header_and_empty_nulls(spark, workdir):
    import glob
    import gzip
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("a", None, " padded "), ("b", "x", "")], "k string, v string, w string")
    files.export_csv(df, f"{workdir}/out")
    parts = glob.glob(f"{workdir}/out/*.csv.gz")
    assert parts
    lines = [ln for p in parts for ln in gzip.open(p, "rt").read().splitlines()]
    assert lines.count("k,v,w") == len(parts)
    assert "a,, padded " in lines
    back = files.read_exported_csv(spark, f"{workdir}/out", df.schema)
    # Empty fields are read back as NULL, empty text included.
    assert sorted(tuple(r) for r in back.collect()) == [("a", None, " padded "), ("b", "x", None)]
    assert back.where(F.col("v").isNull()).count() == 1
