"""Account master and money transfers: readers, resolution and validation.

The account file can hold an id more than once (re-registrations); every
job resolves it to one attribute row per id with ``resolve_accounts``.  The
transfer file is the edge list of the transfer graph; value dates come as
``YYYY-MM-DD``, sometimes ``YYYY/MM/DD`` or empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.graph import conflicting_ids, resolve_vertices

#: Account attributes in the order used to pick one row per id.
ACCOUNT_ATTRS = ["bank_code", "branch_no", "cif_no", "name"]

ACCOUNT_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())] + [T.StructField(c, T.StringType()) for c in ACCOUNT_ATTRS]
)

TRANSFER_SCHEMA = T.StructType([
    T.StructField("transfer_date", T.StringType()),
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("amount", T.LongType()),
    T.StructField("memo", T.StringType()),
])

TRANSFER_COLUMNS = ["transfer_date", "src", "dst", "amount", "memo", "booked_at"]


def _read_csv(spark: SparkSession, path, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("emptyValue", "")
        .option("nullValue", "\u0000null")
        .csv(path)
        .fillna("")
    )


def read_accounts(spark: SparkSession, path) -> DataFrame:
    """Account master text file(s): ``id,bank_code,branch_no,cif_no,name``, no header."""
    return _read_csv(spark, path, ACCOUNT_SCHEMA)


def read_transfers(spark: SparkSession, path) -> DataFrame:
    """Transfer text file(s): ``transfer_date,src,dst,amount,memo``, no header."""
    return _read_csv(spark, path, TRANSFER_SCHEMA)


def resolve_accounts(accounts: DataFrame) -> DataFrame:
    """One row per account id: the smallest (bank_code, branch_no, cif_no, name)."""
    return resolve_vertices(accounts.select("id", *ACCOUNT_ATTRS), "id", ACCOUNT_ATTRS)


def conflicting_accounts(accounts: DataFrame) -> DataFrame:
    """Account ids registered with more than one distinct attribute row."""
    return conflicting_ids(accounts.select("id", *ACCOUNT_ATTRS), "id", ACCOUNT_ATTRS)


def bank_of(accounts: DataFrame, role: str) -> DataFrame:
    """``(<role>, <role>_bank_code)``: each resolved account's bank, keyed for a join."""
    resolved = resolve_accounts(accounts)
    return resolved.select(F.col("id").alias(role), F.col("bank_code").alias(f"{role}_bank_code"))


def value_date(col: str | Column = "transfer_date") -> Column:
    """The value date as a DATE: ``YYYY-MM-DD`` or ``YYYY/MM/DD`` with a real
    calendar date, else null."""
    c = F.col(col) if isinstance(col, str) else col
    dashed = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))
    slashed = F.when(c.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"), F.try_to_date(c, "yyyy/MM/dd"))
    return F.coalesce(dashed, slashed)


def is_valid_transfer() -> Column:
    """Usable transfer: both endpoints, an amount and a real value date."""
    return F.coalesce(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("amount").isNotNull()
        & value_date().isNotNull(),
        F.lit(False),
    )


def valid_transfers(transfers: DataFrame) -> DataFrame:
    """Valid rows with the typed ``value_date`` in place of the text date."""
    return transfers.filter(is_valid_transfer()).select(
        value_date().alias("value_date"), "src", "dst", "amount", "memo", "booked_at"
    )


def rejected_transfers(transfers: DataFrame) -> DataFrame:
    """The quarantine: rows that fail ``is_valid_transfer``, unchanged."""
    return transfers.filter(~is_valid_transfer())


@dataclass(frozen=True)
class TransferReport:
    rows_read: int
    rows_kept: int
    rows_rejected: int


def transfer_report(transfers: DataFrame) -> TransferReport:
    """Counts of rows read, kept and quarantined, in one pass."""
    row = transfers.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_valid_transfer()).alias("k")).first()
    return TransferReport(row["n"], row["k"], row["n"] - row["k"])
