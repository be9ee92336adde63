"""Delimited files, generic table formats (including JDBC) and CRM exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Options that make a CSV unload round-trip exactly: blanks kept, microseconds kept.
CSV_EXACT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
             "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_csv(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Unload as gzip CSV parts with a header, NULL as an empty field, overwriting."""
    w = (df.write.mode("overwrite").option("header", True).option("compression", "gzip")
         .option("nullValue", "").options(**CSV_EXACT))
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read exported CSV parts back with the header and empty fields as NULL."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", "")
            .options(**CSV_EXACT).csv(path))


def read_checked_lines(spark: SparkSession, path: str, fields: list[tuple[str, str, str | None]],
                       sep: str = ";") -> tuple[DataFrame, DataFrame]:
    """Parse delimited text with validation; return (accepted rows, quarantined lines).

    ``fields`` lists (name, Spark type, optional date pattern). Files are read
    as lines with an explicit one-column schema; header lines (equal to the
    field names joined by ``sep``) are skipped. Fields are trimmed and an
    empty field is NULL. A line is rejected when its field count differs or
    when a non-empty field does not convert to its type; rejected lines keep
    their file name and raw text.
    """
    raw = (spark.read.schema("line string").text(path)
           .withColumn("file_name", F.input_file_name()))
    header = sep.join(f[0] for f in fields)
    raw = raw.where(F.col("line") != header)
    parts = F.split(F.col("line"), sep, -1)
    out = raw.withColumn("_parts", parts)
    checks = [F.size("_parts") == len(fields)]
    typed = []
    for i, (name, typ, pattern) in enumerate(fields):
        txt = F.trim(F.col("_parts")[i])
        txt = F.when(txt == "", F.lit(None)).otherwise(txt)
        if pattern:
            val = F.try_to_timestamp(txt, F.lit(pattern)).cast(typ)
        elif typ.startswith("decimal("):
            # Only text that fits the declared precision and scale exactly, no rounding.
            prec, scale = (int(x) for x in typ[8:-1].split(","))
            shape = rf"^[+-]?(\d{{1,{prec - scale}}}(\.\d{{0,{scale}}})?|\.\d{{1,{scale}}})$"
            val = F.when(txt.rlike(shape), txt.try_cast(typ))
        else:
            val = txt.try_cast(typ)
        checks.append(txt.isNull() | val.isNotNull())
        typed.append(val.alias(name))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    out = out.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    accepted = out.where("_ok").select(*typed)
    rejected = out.where(~F.col("_ok")).select("file_name", F.col("line").alias("raw_line"))
    return accepted, rejected


def write_table(df: DataFrame, fmt: str, target: str, mode: str = "overwrite",
                options: dict | None = None) -> None:
    """Write to a file format, a catalog table or a JDBC table (``fmt='jdbc'``)."""
    w = df.write.format(fmt).mode(mode)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if fmt == "jdbc":
        w.option("dbtable", target).save()
    else:
        w.save(target)


def read_table(spark: SparkSession, fmt: str, target: str, options: dict | None = None) -> DataFrame:
    """Read a file-format table or a JDBC table or query (``fmt='jdbc'``)."""
    r = spark.read.format(fmt)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    if fmt == "jdbc":
        return r.option("dbtable", target).load()
    return r.load(target)


# CRM field types and the Spark types they become; decimal(p,s) is kept and other types stay text.
CRM_TYPES = {"string": "string", "int": "int", "long": "bigint", "double": "double", "date": "date",
             "datetime": "timestamp_ntz"}


def typed_records(raw: DataFrame, fields: list[tuple[str, str]], column: str = "record") -> DataFrame:
    """Type exported CRM records (JSON text) from field metadata.

    All fields are nullable; a missing or unreadable field is NULL. Date-times
    keep their fractions, and those with an offset are turned into UTC.
    """
    schema = T.StructType()
    for name, kind in fields:  # numbers read as text pass through double, so decimals are read as such
        schema.add(name, kind if kind.startswith("decimal(") else "string")
    r = raw.select(F.from_json(F.col(column), schema).alias("_r"))
    cols = []
    for name, kind in fields:
        v = F.col(f"_r.{name}")
        target = kind if kind.startswith("decimal(") else CRM_TYPES.get(kind, "string")
        if target == "timestamp_ntz":
            # The cast reads the local time and passes over the offset.
            hours, minutes = (F.regexp_extract(v, r":\d\d(?:\.\d+)?([+-]\d\d):?(\d\d)$", i) for i in (1, 2))
            east = F.concat(F.substring(hours, 1, 1), minutes).try_cast("int") + 60 * hours.try_cast("int")
            v = v.try_cast(target) - F.make_interval(mins=F.coalesce(east, F.lit(0)))
        elif target != "string":
            v = v.try_cast(target)
        cols.append(v.alias(name))
    return r.select(*cols)


def crm_field_metadata(schema: T.StructType) -> list[tuple[str, str]]:
    """Field metadata (name, CRM type) describing a table's columns."""
    out = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, (T.IntegerType, T.ShortType, T.ByteType)):
            kind = "int"
        elif isinstance(t, T.LongType):
            kind = "long"
        elif isinstance(t, T.DecimalType):
            kind = t.simpleString()
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            kind = "double"
        elif isinstance(t, T.DateType):
            kind = "date"
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            kind = "datetime"
        else:
            kind = "string"
        out.append((f.name, kind))
    return out


def string_records(raw: DataFrame, fields: list[str], column: str = "record") -> DataFrame:
    """The same CRM ingest with every field a nullable string."""
    return typed_records(raw, [(f, "string") for f in fields], column)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
             columns: list[str] | None = None) -> DataFrame:
    """Comma or semicolon files with a header, read with an explicit schema."""
    df = spark.read.schema(schema).option("header", True).option("sep", sep).csv(path)
    return df.select(*columns) if columns else df


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 100_000) -> DataFrame:
    """Read a database table or an aliased subquery, split over a numeric column.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel; filters on the result are pushed into them.
    """
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query) \
        .option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
             .option("upperBound", upper).option("numPartitions", num_partitions or 8))
    return r.load()
