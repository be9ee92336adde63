"""Readers and writers: Parquet tables, delimited files, JDBC, CRM exports."""
