"""Reports on what accounts do over time, from the ``transfers`` and ``accounts`` tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.circulation import circulation_groups
from kestrel.operators.ordering import PART, PLACE, in_order
from kestrel.sources.ledger import ACCOUNT_ATTRS, conflicting_accounts
from kestrel.sources.scratch import Scratch
from kestrel.sources.tables import read_table

#: Microseconds in a second: waits are summed as whole numbers, so their order does not matter.
MICROS = 1_000_000


def transfer_circulation_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts among which money can circulate, each with its group's smallest id and size."""
    return circulation_groups(read_table(spark, folder, "transfers"))


def holding_times(transfers: DataFrame) -> DataFrame:
    """Per receiving account how long incoming money rests until the account next sends money on.

    Each incoming transfer waits for the account's first strictly later outgoing one.  All
    events are sorted together by account, latest first, with outgoing ones after incoming
    ones of the same moment; the last outgoing event seen is then the one to wait for.  A
    busy account covers several sorted parts: each starts with what the parts before it saw.
    """
    rows = transfers.where("src != dst")
    sent = rows.select(F.col("src").alias("id"), "booked_at", F.lit(True).alias("sent")).distinct()
    got = rows.select(F.col("dst").alias("id"), "booked_at", F.lit(False).alias("sent"))
    events = in_order(sent.union(got), Scratch(transfers.sparkSession, "holding"), "events", "id", F.desc("booked_at"), "sent")
    at = F.when(F.col("sent"), F.col("booked_at"))
    here = Window.partitionBy("id", PART).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("id").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    ends = events.groupBy("id", PART).agg(F.min(at).alias("earliest")).select("id", PART, F.min("earliest").over(before).alias("carried"))
    later = events.withColumn("later", F.last(at, ignorenulls=True).over(here)).where("not sent").join(ends, ["id", PART])
    seconds = (F.coalesce("later", "carried") - F.col("booked_at")).cast("interval second").cast("decimal(18,6)")
    return later.select("id", (seconds * MICROS).cast("long").alias("wait")).groupBy("id").agg(
        F.count("*").alias("received_count"), F.count("wait").alias("passed_on_count"),
        (F.min("wait") / MICROS).alias("shortest_wait"), (F.try_divide(F.sum("wait"), F.count("wait")) / MICROS).alias("mean_wait"))


def account_holding_times(spark: SparkSession, folder: str) -> DataFrame:
    """How fast accounts pass on what they receive: pass-through accounts have short waits."""
    return holding_times(read_table(spark, folder, "transfers"))


def account_daily_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and booking day: received, sent, and the balance since the first transfer.

    Transfers are summed by day before anything is ordered, so the running sum of even the
    busiest account sees one row for each of its days.
    """
    transfers = read_table(spark, folder, "transfers")
    sides = F.array(
        F.struct(F.col("dst").alias("id"), F.col("amount").alias("received"), F.lit(None).cast("long").alias("sent")),
        F.struct(F.col("src").alias("id"), F.lit(None).cast("long").alias("received"), F.col("amount").alias("sent")),
    )
    days = transfers.select(F.to_date("booked_at").alias("booked_day"), F.inline(sides)).groupBy("id", "booked_day").agg(
        F.coalesce(F.sum("received"), F.lit(0)).alias("received_amount"), F.coalesce(F.sum("sent"), F.lit(0)).alias("sent_amount"))
    so_far = Window.partitionBy("id").orderBy("booked_day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("balance", F.sum(F.col("received_amount") - F.col("sent_amount")).over(so_far))


def account_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Account ids registered with different attributes, how many versions there are, and which attributes differ."""
    accounts = read_table(spark, folder, "accounts")
    ids = conflicting_accounts(accounts).select("id")

    def differs(name: str):
        known = F.count(name)
        return (F.min(name) != F.max(name)) | ((known > 0) & (known < F.count("*")))

    differing = F.array_compact(F.array(*(F.when(differs(c), F.lit(c)) for c in ACCOUNT_ATTRS)))
    return accounts.join(ids, "id", "left_semi").groupBy("id").agg(
        F.count_distinct(F.struct(*ACCOUNT_ATTRS)).alias("version_count"), differing.alias("differing"))


def transfers_above_history(transfers: DataFrame, times: int = 10, days: int = 90) -> DataFrame:
    """Transfers of more than ``times`` the mean amount that their sender sent in the ``days`` before.

    Only amounts above 0 count, and transfers of the same moment are not in each other's
    history.  Each moment of a sender adds its amounts to a running sum and takes them out
    again ``days`` later, so a history costs two rows, however long it is.  A busy sender
    covers several sorted parts, each starting with the sums of those before it.
    """
    rows = transfers.where("amount > 0 and src is not null and booked_at is not null").select("src", "dst", "amount", "booked_at")
    moments = rows.groupBy("src", "booked_at").agg(F.count("*").alias("n"), F.sum("amount").alias("total"), F.max("amount").alias("top"))
    leaves_at = F.col("booked_at") + F.make_dt_interval(F.lit(days))
    steps = F.array(
        F.struct(F.col("booked_at").alias("at"), F.lit(False).alias("leaves"), F.col("n").alias("n"), F.col("total").alias("total")),
        F.struct(leaves_at.alias("at"), F.lit(True).alias("leaves"), (-F.col("n")).alias("n"), (-F.col("total")).alias("total")))
    # At equal times a moment comes first: what is exactly ``days`` old still counts.
    scratch = Scratch(transfers.sparkSession, "histories")
    events = in_order(moments.select("src", "top", F.inline(steps)), scratch, "events", "src", "at", "leaves")
    here = Window.partitionBy("src", PART).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("src").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = events.groupBy("src", PART).agg(F.sum("n").alias("n"), F.sum("total").alias("total")).select(
        "src", PART, *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "total")))
    sums = events.select("src", PART, "at", "leaves", "top", *(F.coalesce(F.sum(c).over(here), F.lit(0)).alias(f"{c}_here") for c in ("n", "total")))
    history = sums.where("not leaves").join(parts, ["src", PART]).select(
        "src", F.col("at").alias("booked_at"), "top", (F.col("n_here") + F.col("n_before")).alias("history_count"),
        (F.col("total_here") + F.col("total_before")).alias("history"))

    def is_above(amount: str) -> Column:
        return F.col(amount).cast("decimal(19,0)") * F.col("history_count") > F.col("history").cast("decimal(19,0)") * times

    unusual = history.where((F.col("history_count") > 0) & is_above("top")).drop("top")
    return rows.join(unusual, ["src", "booked_at"]).where(is_above("amount")).select(
        "src", "dst", "amount", "booked_at", "history_count", (F.col("history") / F.col("history_count")).alias("usual_amount"))


def unusual_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """For fraud review: transfers of more than ten times what the sender usually sent in the 90 days before."""
    return transfers_above_history(read_table(spark, folder, "transfers"))
