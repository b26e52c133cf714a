"""Claims that were submitted before, and debtors whose claims jump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faktura.functions.parsing import clean_text, parse_amount, parse_date
from faktura.operators.columns import with_digest
from faktura.operators.ordered import ensure_checkpoint_dir
from faktura.plans.triage import load_invoice_sheets

USUAL_MONTHS = 12


def claim_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """History and batch lines with what identifies a claim: cleaned debtor, letters and
    digits of the invoice number, amount, month of issue, and a digest of all raw columns."""
    number = F.regexp_replace(clean_text("rechnungsnummer"), "[^a-z0-9]", "")
    return with_digest(load_invoice_sheets(spark, base_dir), "digest").select(
        "row_id", (F.col("source_file") == "invoice_batch").alias("is_new"), "digest", clean_text("debitor").alias("debitor"),
        F.when(number != "", number).alias("number"), parse_amount(clean_text("betrag")).alias("amount"),
        F.trunc(parse_date(clean_text("belegdatum")), "month").alias("month"))


def _sizes(lines: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Size of each group of two or more lines with equal ``keys``, and its smallest id of a history line."""
    return lines.dropna(subset=keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"{name}_n"), F.min(F.when(~F.col("is_new"), F.col("row_id"))).alias(f"{name}_old")).where(F.col(f"{name}_n") > 1)


def _repeated(lines: DataFrame, new: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The groups of ``_sizes`` with the two smallest ids of their new lines.

    Two ids are enough to name another line than the new one at hand; of history lines
    one is enough. Spark cuts each group to two lines before the shuffle, so large
    groups stay cheap.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("row_id"))
    first = new.dropna(subset=keys).select(*keys, "row_id", place.alias("_place")).where("_place <= 2").groupBy(*keys).agg(
        F.min("row_id").alias(f"{name}_first"), F.max(F.when(F.col("_place") == 2, F.col("row_id"))).alias(f"{name}_second"))
    return _sizes(lines, keys, name).join(first, keys)


def resubmitted_claims(lines: DataFrame) -> DataFrame:
    """New lines whose claim occurs on other lines, as exact copies, under the same
    invoice number or with the same amount; each other line counts once, in this order.

    No pairs are formed: the counts follow from the sizes of the groups, since all
    copies of a line are in each of its groups.
    """
    new = lines.where("is_new")
    found = new.join(_repeated(new, new, ["digest"], "copy"), ["digest"], "left")
    for name, keys in {"number": ["debitor", "number"], "amount": ["debitor", "amount"]}.items():
        found = found.join(_repeated(lines, new, keys, name), keys, "left")
    both = ["debitor", "number", "amount"]
    found = found.join(_sizes(lines, both, "both"), both, "left")
    alike = F.coalesce("copy_n", F.lit(1))  # the line and its copies
    other = [x for name in ("copy", "number", "amount") for x in (
        F.col(f"{name}_old"), F.when(F.col(f"{name}_first") != F.col("row_id"), F.col(f"{name}_first")).otherwise(F.col(f"{name}_second")))]
    return found.select(
        "row_id", (alike - 1).alias("copies"),
        F.coalesce(F.col("number_n") - alike, F.lit(0)).alias("same_number"),
        F.coalesce(F.col("amount_n") - F.coalesce("both_n", alike), F.lit(0)).alias("same_amount"),
        F.least(*other).alias("first_row_id"),
    ).where("copies + same_number + same_amount > 0")


def find_resubmitted_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """New invoice lines whose claim was already submitted, to stop a second purchase."""
    ensure_checkpoint_dir(spark)
    # each kind of group reads the lines again, so they are parsed and digested once
    return resubmitted_claims(claim_lines(spark, base_dir).drop("month").checkpoint(eager=True))


def volume_jumps(lines: DataFrame) -> DataFrame:
    """Lines and amount per debtor and month, against the debtor's monthly mean of the
    twelve months before. Repeated exports of a line count once."""
    lines = lines.dropna(subset=["debitor", "month"]).withColumn("month_no", F.year("month") * 12 + F.month("month"))
    monthly = lines.select("is_new", "digest", "debitor", "month", "month_no", "amount").distinct() \
        .groupBy("debitor", "month", "month_no").agg(F.count(F.lit(1)).alias("lines"), F.round(F.sum("amount"), 2).alias("amount"))
    before = Window.partitionBy("debitor").orderBy("month_no").rangeBetween(-USUAL_MONTHS, -1)
    covered = F.col("month_no") - lines.agg(F.min("month_no")).scalar() >= USUAL_MONTHS
    usual = F.when(covered, F.coalesce(F.sum("lines").over(before), F.lit(0)) / USUAL_MONTHS)
    return monthly.withColumn("usual_lines", usual) \
        .select("debitor", "month", "lines", "amount", "usual_lines", F.try_divide("lines", "usual_lines").alias("jump"))


def debtor_volume_jumps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Early warning: how each debtor's month compares with the debtor's usual month."""
    return volume_jumps(claim_lines(spark, base_dir))
