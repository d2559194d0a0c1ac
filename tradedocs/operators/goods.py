"""Priced goods lines of label-layout credits, with the quantities that belong to them."""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradedocs.functions.text import FLAGS, lines, strip, text_between, unpage, upto

# A priced goods line: "+ MATERIAL AT THE RATE CCC N,NN PER UNIT".
PRICED_LINE = FLAGS + r"^\+\s*(.+?)\s+AT THE RATE\s+([A-Z]{3})\s+([0-9][0-9.,]*)\s+PER\s+(\S+)"

QUANTITY_LINE = "^QUANTITY"

# What makes two quotes comparable.
GOODS = ("material", "currency", "unit")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), 0)


def goods_lines(text: Column) -> Column:
    """Array of ``line, after``: each priced line, and the quantity line that follows it or NULL.

    Lines come from the ``GOODS:`` ... ``DOCUMENTS REQUIRED:`` span with page markers
    removed.  Only priced and quantity lines count, so a priced line's quantity is the
    very next one of them, if that is a quantity line.
    """
    span = lines(unpage(text_between(text, "GOODS:", "DOCUMENTS REQUIRED:")))
    told = F.filter(span, lambda x: x.rlike(PRICED_LINE) | x.rlike(QUANTITY_LINE))

    def paired(all_: Column) -> Column:
        after = lambda i: F.get(all_, i + 1)
        return F.transform(
            all_, lambda x, i: F.struct(x.alias("line"), F.when(after(i).rlike(QUANTITY_LINE), after(i)).alias("after"))
        )

    return F.filter(_once(told, paired), lambda p: p.line.rlike(PRICED_LINE))


def read_goods(docs: DataFrame, keep: Sequence[str], goods: str = "goods") -> DataFrame:
    """One row per element of ``goods`` (see ``goods_lines``): ``keep``, line_no, material, currency, rate, unit, quantity.

    Lines are numbered from 1 in document order.  The rate's comma is the decimal mark
    and dots group thousands; the quantity is the first whole number of its line.
    """
    rows = docs.select(*keep, F.posexplode(goods).alias("_i", "_g"))
    line = F.col("_g.line")
    rate = F.regexp_replace(F.regexp_replace(F.regexp_extract(line, PRICED_LINE, 3), r"\.", ""), ",", ".")
    return rows.select(
        *keep,
        (F.col("_i") + 1).cast("int").alias("line_no"),
        strip(F.regexp_extract(line, PRICED_LINE, 1)).alias("material"),
        F.regexp_extract(line, PRICED_LINE, 2).alias("currency"),
        rate.try_cast("decimal(20,2)").alias("rate"),
        F.regexp_extract(line, PRICED_LINE, 4).alias("unit"),
        F.regexp_extract(F.col("_g.after"), "[0-9]+", 0).try_cast("bigint").alias("quantity"),
    )


def supplier_key(text: Column) -> Column:
    """The seller named by a label-layout credit, upper-cased and with single spaces."""
    name = upto(text_between(unpage(text), "BENEFICIARY: ", "DC AMT:"), "\n")
    return F.upper(strip(F.regexp_replace(name, r"(?U)\s+", " ")))


def recent_offers(quotes: DataFrame, days: int) -> DataFrame:
    """Per goods and day with a quote, the two cheapest suppliers of that day and the ``days`` before.

    ``quotes`` has the GOODS columns, issue_on, supplier and rate.  Each day is first cut
    down to its own two cheapest suppliers, so the sliding window holds a row per day,
    however many quotes the goods have.  Of equal rates the smaller name is first.

    Columns: GOODS, issue_on, best, second (structs of rate and supplier; second may be NULL).
    """
    known = quotes.where(F.col("rate").isNotNull() & F.col("supplier").isNotNull())
    lowest = known.groupBy(*GOODS, "issue_on", "supplier").agg(F.min("rate").alias("rate"))
    of_day = Window.partitionBy(*GOODS, "issue_on").orderBy("rate", "supplier")
    two = lowest.withColumn("_place", F.row_number().over(of_day)).where("_place <= 2")
    daily = two.groupBy(*GOODS, "issue_on").agg(F.collect_list(F.struct("rate", "supplier")).alias("_offers"))
    recent = Window.partitionBy(*GOODS).orderBy(F.unix_date("issue_on")).rangeBetween(-days, 0)
    offers = daily.select(*GOODS, "issue_on", F.flatten(F.collect_list("_offers").over(recent)).alias("_offers"))
    offers = offers.withColumn("best", F.array_min("_offers"))
    other = _once(F.col("best.supplier"), lambda s: F.array_min(F.filter("_offers", lambda o: o.supplier != s)))
    return offers.select(*GOODS, "issue_on", "best", other.alias("second"))


def cheaper_rivals(quotes: DataFrame, days: int) -> DataFrame:
    """``quotes`` above a rate that another supplier had quoted for the same goods in the last ``days``.

    A quote without a rate or supplier is neither compared nor a rival.  Adds ``rival``,
    the cheapest one's rate and supplier.
    """
    offers = recent_offers(quotes, days)
    rival = F.when(F.col("best.supplier") != F.col("supplier"), F.col("best")).otherwise(F.col("second"))
    met = quotes.where(F.col("supplier").isNotNull()).join(offers, [*GOODS, "issue_on"])
    return met.withColumn("rival", rival).drop("best", "second").where(F.col("rival.rate") < F.col("rate"))
