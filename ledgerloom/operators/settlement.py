"""Invoices against payments: statements of account and cash application."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import utc_date
from ledgerloom.operators.running import running
from ledgerloom.session import checkpoint_root

RECEIVABLE = "ARAP"
MONEY = "decimal(38,2)"
# More than any counterparty can owe or pay.
BOTTOMLESS = "1" + "0" * 30


def receivables(invoices: DataFrame) -> DataFrame:
    """``(invoice_id, counter_party, issued_at, value)`` of the invoices a counterparty has to pay.

    Each invoice is read from its row loaded last; among rows loaded at the same
    moment the first by counterparty, issue time, status and value decides,
    nulls last. Rows of other statuses, or without counterparty or value, are left out.
    """
    columns = ("counter_party", "issued_at", "status", "value")
    ranked = [part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    newest = F.min(F.struct((-F.unix_micros("received_at")).alias("age"), *ranked)).alias("_row")
    current = invoices.groupBy("invoice_id").agg(newest).select("invoice_id", *[f"_row.{c}" for c in columns])
    owed = (F.col("status") == RECEIVABLE) & F.col("counter_party").isNotNull() & F.col("value").isNotNull()
    return current.where(owed).drop("status")


def statement(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Each counterparty's invoices and payments in date order with the running balance.

    Invoices add to the balance and payments reduce it. Entries without a date
    come first; on one day invoices come before payments.
    """
    billed = receivables(invoices).select(
        "counter_party", utc_date("issued_at").alias("entry_date"), F.lit("invoice").alias("kind"),
        F.col("invoice_id").alias("entry_id"), F.col("value").alias("amount"),
    )
    paid = payments.select(
        "counter_party", F.col("paid_on").alias("entry_date"), F.lit("payment").alias("kind"),
        F.col("payment_id").alias("entry_id"), (-F.col("amount")).alias("amount"),
    )
    entries = billed.unionByName(paid).select(
        "counter_party", F.lit(1).cast("bigint").alias("entry_no"), "entry_date", "kind", "entry_id", "amount",
        F.col("amount").cast(MONEY).alias("balance"),
    )
    order = [F.col("entry_date").asc_nulls_first(), F.col("kind"), F.col("entry_id")]
    return running(entries, "counter_party", order, sums=["entry_no", "balance"])


def _less(rows: DataFrame, key: str, amount: str, moved: DataFrame) -> DataFrame:
    """``rows`` with what ``moved`` took off their ``amount``, without those that have nothing left."""
    taken = moved.groupBy(key).agg(F.sum("amount").alias("_taken"))
    left = (F.col(amount) - F.coalesce("_taken", F.lit(0))).cast(MONEY)
    return rows.join(taken, key, "left").withColumn(amount, left).where(F.col(amount) > 0).drop("_taken")


def allocate_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """``(payment_id, invoice_id, amount)``: which payment settles how much of which invoice.

    Payments go in order of day and number. First each pays the invoice it
    names, if its own counterparty owes that one. What is left then pays the
    counterparty's oldest open invoices. Money that finds no invoice has a row
    with a null ``invoice_id``. Credit notes and refunds take no part.

    Laid end to end, a counterparty's open invoices and its remaining payments
    are two rulers over the same line, and each stretch between two marks
    belongs to one payment and one invoice. One sort of the marks finds them
    all, so no invoice is paired with payments that do not reach it.
    """
    checkpoint_root(invoices.sparkSession)
    due = receivables(invoices).where("value > 0")
    paid = payments.where("amount > 0").select("payment_id", "counter_party", "invoice_id", "paid_on", "amount")
    matched = paid.join(due, ["invoice_id", "counter_party"]).withColumn("before", F.col("amount").cast(MONEY))
    unpaid = F.col("value") - F.coalesce("before", F.lit(0))
    named = (
        running(matched, "invoice_id", [F.col("paid_on"), F.col("payment_id")], sums=["before"], before=True)
        .select("payment_id", "invoice_id", F.least("amount", unpaid).cast(MONEY).alias("amount"))
        .where("amount > 0")
        .checkpoint(eager=True)
    )
    money = _less(paid, "payment_id", "amount", named).select(
        "counter_party", F.lit(2).alias("ruler"), F.unix_date("paid_on").cast("bigint").alias("day"),
        F.col("payment_id").alias("id"), F.col("amount").alias("length"),
    )
    open_invoices = _less(due, "invoice_id", "value", named).select(
        "counter_party", F.lit(0).alias("ruler"), F.unix_micros("issued_at").alias("day"),
        F.col("invoice_id").alias("id"), F.col("value").alias("length"),
    )
    # A last invoice without number or end takes the money that is left.
    surplus = money.select("counter_party").distinct().select(
        "counter_party", F.lit(1).alias("ruler"), F.lit(None).cast("bigint").alias("day"),
        F.lit(None).cast("bigint").alias("id"), F.lit(BOTTOMLESS).cast(MONEY).alias("length"),
    )
    pieces = open_invoices.unionByName(surplus).unionByName(money)
    is_money, nothing = F.col("ruler") == 2, F.lit(0).cast(MONEY)
    laid = running(
        pieces.withColumns({
            "owed_to": F.when(is_money, nothing).otherwise(F.col("length")),
            "paid_to": F.when(is_money, F.col("length")).otherwise(nothing),
        }),
        "counter_party", [F.col("ruler"), F.col("day").asc_nulls_last(), F.col("id")], sums=["owed_to", "paid_to"],
    )
    end = F.when(is_money, F.col("paid_to")).otherwise(F.col("owed_to"))
    piece = F.struct("id", end.alias("end"))
    marks = laid.select(
        "counter_party", "ruler", (end - F.col("length")).cast(MONEY).alias("start"),
        F.when(is_money, piece).alias("payment"), F.when(~is_money, piece).alias("invoice"),
    )
    met = running(marks, "counter_party", [F.col("start"), F.col("ruler")], lasts=["payment", "invoice"])
    rest = met.select(
        F.col("payment.id").alias("payment_id"), F.col("invoice.id").alias("invoice_id"),
        (F.least("payment.end", "invoice.end") - F.col("start")).cast(MONEY).alias("amount"),
        (F.col("payment").isNotNull() & F.col("invoice").isNotNull()).alias("both"),
    )
    return named.unionByName(rest.where("both and amount > 0").drop("both"))


def repeated_payments(payments: DataFrame, days: int = 14) -> DataFrame:
    """Payments that repeat an earlier one, each with the last payment it repeats.

    A repeat has the counterparty and amount of a payment at most ``days`` days
    earlier, and does not name another invoice than that one. Refunds take no part.
    """
    entry = F.struct("paid_on", "payment_id")
    order = [F.col("paid_on"), F.col("payment_id")]
    paid = payments.where("amount > 0").select(
        "payment_id", "invoice_id", "counter_party", "amount", "paid_on", F.struct("counter_party", "amount").alias("alike"),
        entry.alias("latest"), F.when(F.col("invoice_id").isNull(), entry).alias("unnamed"), entry.alias("same_invoice"),
    )
    paid = running(paid, "alike", order, lasts=["latest", "unnamed"], before=True)
    paid = paid.withColumn("alike", F.struct("counter_party", "amount", F.coalesce("invoice_id", F.lit(-1)).alias("invoice_id")))
    paid = running(paid, "alike", order, lasts=["same_invoice"], before=True)
    earlier = F.when(F.col("invoice_id").isNull(), F.col("latest")).otherwise(F.greatest("unnamed", "same_invoice"))
    return paid.withColumn("earlier", earlier).where(F.date_diff("paid_on", "earlier.paid_on") <= days).select(
        "payment_id", F.col("earlier.payment_id").alias("earlier_payment_id"), "counter_party", "amount", "paid_on"
    )
