"""Masking of personal data, as policy data applied in one projection.

All masks are native column expressions (SHA-256, regular expressions,
literals), so masking stays inside whole-stage code generation and never
calls Python per row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.hashing import keyed_hash

# Session setting that carries the masking secret.
SECRET_CONF = "spark.ledgerloom.maskSecret"
# Key used only when the session names none, for development runs.
DEVELOPMENT_SECRET = "test-key"

# Constant written over every birthdate.
MASKED_BIRTHDATE = "1660-01-01"
# Constant written over every phone number.
MASKED_PHONE = "+000000000000"
# Owner types whose postal addresses are private.
PRIVATE_ADDRESS_TYPES = ("User", "BeneficialOwner", "CardShipping")


def session_secret(spark: SparkSession, secret: str | None = None) -> str:
    """The masking secret: the argument, else the session setting.

    The secret is added to ``spark.sql.redaction.string.regex`` so that plan
    text (explain output, event logs) shows a placeholder instead of it.
    """
    key = secret if secret is not None else spark.conf.get(SECRET_CONF, DEVELOPMENT_SECRET)
    redact(spark, key)
    return key


def redact(spark: SparkSession, text: str) -> None:
    """Make Spark replace ``text`` wherever it prints plans."""
    current = spark.conf.get("spark.sql.redaction.string.regex", None)
    pattern = re.escape(text)
    if not current:
        spark.conf.set("spark.sql.redaction.string.regex", pattern)
    elif pattern not in current.split("|"):
        spark.conf.set("spark.sql.redaction.string.regex", f"{current}|{pattern}")


def pseudonymize(df: DataFrame, columns, secret: str) -> DataFrame:
    """Replace each listed column with its keyed hash."""
    return df.withColumns({c: keyed_hash(c, secret) for c in columns if c in df.columns})


def mask_constant(df: DataFrame, replacements: dict[str, object]) -> DataFrame:
    """Overwrite columns with a constant on every row, NULLs included."""
    out = {}
    for c, v in replacements.items():
        if c in df.columns:
            out[c] = F.lit(v).cast(df.schema[c].dataType)
    return df.withColumns(out)


def mask_when(df: DataFrame, cond: Column, columns, secret: str) -> DataFrame:
    """Hash the listed columns only on rows where ``cond`` is true."""
    return df.withColumns({
        c: F.when(F.coalesce(cond, F.lit(False)), keyed_hash(c, secret)).otherwise(F.col(c))
        for c in columns if c in df.columns})


@dataclass(frozen=True)
class TableMask:
    """What to mask in one table: hashed columns, constants, conditional hashes."""

    hashed: tuple[str, ...] = ()
    constants: dict[str, object] = field(default_factory=dict)
    when_column: str | None = None
    when_values: tuple[str, ...] = ()
    when_hashed: tuple[str, ...] = ()


# Default policy: which personal columns each source table carries.
DEFAULT_POLICY: dict[str, TableMask] = {
    "users": TableMask(hashed=("email", "firstname", "lastname", "last_sign_in_ip"),
                       constants={"birthdate": MASKED_BIRTHDATE}),
    "addresses": TableMask(constants={"phone": MASKED_PHONE}, when_column="addressable_type",
                           when_values=PRIVATE_ADDRESS_TYPES,
                           when_hashed=("street", "city", "postcode")),
}


def apply_mask_policy(df: DataFrame, table: str, secret: str,
                      policy: dict[str, TableMask] | None = None) -> DataFrame:
    """Mask a table by its policy entry; tables without one pass through."""
    rule = (policy or DEFAULT_POLICY).get(table)
    if rule is None:
        return df
    out = pseudonymize(df, rule.hashed, secret)
    if rule.when_column and rule.when_column in df.columns:
        cond = F.col(rule.when_column).isin(list(rule.when_values))
        out = mask_when(out, cond, rule.when_hashed, secret)
    return mask_constant(out, rule.constants)
