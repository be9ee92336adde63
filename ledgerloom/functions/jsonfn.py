"""JSON columns held as text: parse once, read typed fields, test booleans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(c: Column | str) -> Column:
    """Variant of a JSON text, NULL when the text is NULL or not JSON."""
    return F.try_parse_json(_c(c))


def text_field(v: Column, path: str) -> Column:
    """Field of a parsed variant as text; objects and arrays come back as JSON."""
    return F.try_variant_get(v, path, "string")


def is_json_true(v: Column, path: str) -> Column:
    """True only for the JSON boolean true at ``path``; text 'true' is not."""
    item = F.try_variant_get(v, path, "variant")
    return F.coalesce(F.schema_of_variant(item) == F.lit("BOOLEAN"), F.lit(False)) & \
        F.coalesce(F.try_variant_get(v, path, "boolean"), F.lit(False))


def date_field(v: Column, path: str) -> Column:
    """A 'yyyy-MM-dd' text field as a date, NULL when missing or malformed."""
    return F.try_to_timestamp(text_field(v, path), F.lit("yyyy-MM-dd")).cast("date")


def shred(c: Column | str, fields: list[str]) -> Column:
    """Parse a JSON object once into a struct of text fields.

    Text that is not a JSON object yields a struct of NULLs, so truncated
    payloads never leak the fields read before the break.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return F.from_json(_c(c), schema, {"mode": "PERMISSIVE"})


def stage_digit(flags: Column | str) -> Column:
    """Lifecycle stage: first character of flags.stage, as text."""
    return F.substring(text_field(parse(flags), "$.stage"), 1, 1)
