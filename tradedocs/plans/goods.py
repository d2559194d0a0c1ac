"""Reports over the goods that credits order: what was overpaid, and what is due where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradedocs.functions.dates import parse_date
from tradedocs.functions.text import rx
from tradedocs.operators.dedupe import first_per_key
from tradedocs.operators.goods import cheaper_rivals, goods_lines, read_goods, supplier_key
from tradedocs.plans import inputs
from tradedocs.plans.jobs import drop_folder_listing, extract_logistics_files
from tradedocs.session import stash

# Days for which a quoted rate is still on offer.
OFFER_DAYS = 90


def missed_deals(spark: SparkSession, sf_dir: str, days: int = OFFER_DAYS) -> DataFrame:
    """Goods bought above a rate that another supplier had quoted in the ``days`` before, with the money overspent.

    Lines of credits without a readable issue date are left out; the overspend is NULL
    where the credit states no quantity.
    """
    accepted = inputs.extraction(spark, sf_dir, ["HSBC"], carry=("text",)).where(F.size("errors") == 0)
    credits = accepted.select(
        "pdf_name",
        supplier_key(F.col("text")).alias("supplier"),
        parse_date(F.col("issue_date"), "yyMMdd").alias("issue_on"),
        goods_lines(F.col("text")).alias("goods"),
    )
    quotes = read_goods(credits.where(F.col("issue_on").isNotNull()), ["pdf_name", "supplier", "issue_on"])
    quotes = stash(spark, quotes, "dated_quotes")  # read as offers and as purchases
    best = F.col("rival.rate")
    return cheaper_rivals(quotes, days).select(
        "pdf_name", "line_no", "supplier", "material", "currency", "unit", "issue_on", "rate", "quantity",
        best.alias("best_rate"),
        F.col("rival.supplier").alias("best_supplier"),
        ((F.col("rate") - best) * F.col("quantity")).cast("decimal(38,2)").alias("overspend"),
    )


def inbound_goods_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Goods quantities due per discharge port and week of latest shipment, from the logistics credits.

    Of files with the same credit number only the newest counts.  Weeks start on Monday;
    a missing or impossible shipment date gives NULL.
    """
    files = extract_logistics_files(drop_folder_listing(spark, sf_dir), carry=("modification_time", "text"))
    shipped = rx(F.col("text"), r"LATEST DATE OF SHIPMENT:\s*(\S+)", 1)
    # the goods are read next to the scan, so no text is shuffled
    credits = files.where(F.size("errors") == 0).select(
        "dc_no", "modification_time", "path", "port_discharge",
        F.trunc(parse_date(shipped, "yyMMdd"), "week").alias("ship_week"),
        goods_lines(F.col("text")).alias("goods"),
    )
    newest = first_per_key(credits, ["dc_no"], [F.desc("modification_time"), F.desc("path")])
    due = read_goods(newest, ["dc_no", "port_discharge", "ship_week"])
    return due.groupBy("port_discharge", "ship_week", "material", "unit").agg(
        F.count_distinct("dc_no").alias("n_credits"), F.sum("quantity").alias("total_quantity")
    )
