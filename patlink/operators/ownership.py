"""Who owns a patent after all deals, and what a company had built up by the time it was bought.

Companies are clean name keys here.  Deals are few beside patents, so what needs an order over time is worked out
between deals, and patents only look up where their owner's way begins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patlink.functions.names import clean_name
from patlink.operators.panel import usable_in_period
from patlink.session import materialize

HEAVY = 100_000  # rows of one name that one task may hold


def keyed_by_name(df: DataFrame, columns: dict[str, str], forms: Iterable[str], about: DataFrame | None = None) -> DataFrame:
    """``df`` with the clean key of each name column (``columns``: name column to key column).

    Distinct names are cleaned, not rows.  ``about`` has further columns for keys, under the same column name.  A name with
    more than HEAVY rows has them dealt over several tasks by the first column that isn't a name, and is repeated in each.
    """
    first = next(F.col(f"`{c}`") for c in df.columns if c not in columns)
    for name, key in columns.items():
        keys = materialize(df.groupBy(name).agg(F.ceil(F.count("*") / HEAVY).alias("cells of name"))
                           .withColumn(key, clean_name(F.col(name), forms))).where(F.col(key).isNotNull())
        # At most one name for every HEAVY rows, so this goes to every task.
        heavy = F.broadcast(keys.where("`cells of name` > 1").select(name, "cells of name"))
        known = keys if about is None else keys.join(about, key, "left")
        known = known.withColumn("cell of name", F.explode(F.expr("sequence(0L, `cells of name` - 1)"))).drop("cells of name")
        dealt = F.pmod(F.xxhash64(first), F.coalesce("cells of name", F.lit(1)))
        df = (df.join(heavy, name, "left").withColumn("cell of name", dealt).drop("cells of name")
              .join(known, [name, "cell of name"], "left").drop("cell of name"))
    return df


def entered_once(deals: DataFrame) -> DataFrame:
    """Of deal rows that share a deal_id, the one with the lowest row_id; a row without a deal_id is a deal of its own."""
    alone = F.when(F.col("deal_id").isNull(), F.col("row_id"))
    return (deals.groupBy("deal_id", alone.alias("alone")).agg(F.min_by(F.struct(*deals.columns), F.col("row_id")).alias("d"))
            .select("d.*"))


def effective_deals(acquirors: DataFrame, forms: Iterable[str]) -> DataFrame:
    """(row_id, at, year, buyer, target): deals between two different known companies, each entered once.

    Of rows that share a deal_id the one with the lowest row_id counts; deals without a date can't be placed in time
    and are left out.  ``at`` orders deals.
    """
    once = entered_once(acquirors.select("row_id", "deal_id", "announce_date", "acquiror_name", "target_name"))
    return (keyed_by_name(once, {"acquiror_name": "buyer", "target_name": "target"}, forms)
            .where("buyer != target AND announce_date IS NOT NULL")
            .select("row_id", F.struct("announce_date", "row_id").alias("at"), F.year("announce_date").alias("year"), "buyer", "target"))


def last_deals(deals: DataFrame) -> DataFrame:
    """(row_id, last_row_id, n_deals, owner): where what a deal passes on ends up, and after how many deals.

    Each deal points to the next one in which its buyer is bought.  Pointers are doubled until all have arrived, so
    a chain of a thousand deals takes ten rounds.
    """
    roles = F.array(F.struct(F.col("target").alias("company"), F.lit(True).alias("bought")),
                    F.struct(F.col("buyer").alias("company"), F.lit(False).alias("bought")))
    later = Window.partitionBy("company").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.last(F.when(F.col("bought"), F.col("row_id")), ignorenulls=True).over(later)
    steps = materialize(deals.select("row_id", "at", F.inline(roles)).withColumn("next", ahead).where("NOT bought")
                        .select("row_id", "next", F.col("row_id").alias("last"), F.lit(1).cast("long").alias("n")))
    while steps.where("next IS NOT NULL").limit(1).count():
        # ``last`` is the deal reached so far, ``next`` the one after it, ``n`` the deals up to ``last``.
        further = steps.select(F.col("row_id").alias("next"), F.col("next").alias("then"), F.col("last").alias("reached"),
                               F.col("n").alias("more"))
        steps = materialize(steps.join(further, "next", "left")
                            .select("row_id", F.col("then").alias("next"), F.coalesce("reached", "last").alias("last"),
                                    (F.col("n") + F.coalesce("more", F.lit(0))).alias("n")))
    return (steps.join(deals.select(F.col("row_id").alias("last"), F.col("buyer").alias("owner")), "last")
            .select("row_id", F.col("last").alias("last_row_id"), F.col("n").alias("n_deals"), "owner"))


def current_owners(patents: DataFrame, acquirors: DataFrame, forms: Iterable[str]) -> DataFrame:
    """Each patent and assignee with the company that holds the patent after all deals.

    A deal passes to its buyer what its target holds then, but not patents of a later year than the deal's.
    """
    held = (keyed_by_name(usable_in_period(patents, None, None), {"assignee_name": "assignee_key"}, forms)
            .where("assignee_key IS NOT NULL")
            .groupBy("patent_id", "assignee_key").agg(F.min("patent_year").alias("patent_year")))
    deals = materialize(effective_deals(acquirors, forms))
    # The first deal that a patent passes in depends on its owner and year alone.
    sold = held.join(deals.select(F.col("target").alias("assignee_key")).distinct(), "assignee_key", "left_semi")
    starts = sold.select("assignee_key", "patent_year").distinct().join(deals.withColumnRenamed("target", "assignee_key"), "assignee_key")
    first = (starts.where("year >= patent_year").groupBy("assignee_key", "patent_year")
             .agg(F.min_by("row_id", "at").alias("row_id")).join(last_deals(deals), "row_id").drop("row_id"))
    return (held.join(first, ["assignee_key", "patent_year"], "left")
            .select("patent_id", "assignee_key", "patent_year", F.coalesce("owner", "assignee_key").alias("owner_key"),
                    F.coalesce("n_deals", F.lit(0)).cast("long").alias("n_transfers"), "last_row_id"))


def first_seen(rows: DataFrame, item: Column) -> DataFrame:
    """(key, year, n): patents or people of each company by the year in which they first appear."""
    return (rows.select("key", "year", item.alias("item"))
            .where("item IS NOT NULL").groupBy("key", "item").agg(F.min("year").alias("year"))
            .groupBy("key", "year").agg(F.count("*").alias("n")))


def built_up(patents: DataFrame, acquirors: DataFrame, forms: Iterable[str]) -> DataFrame:
    """Each deal row with the patents and inventors its target had by the year of the deal.

    Everyone is counted in the first year they appear; running sums over a company's few years then hold the counts up
    to any date, and a deal takes those of the latest year before it.
    """
    rows = (keyed_by_name(usable_in_period(patents, None, None), {"assignee_name": "key"}, forms)
            .where("key IS NOT NULL").select("key", F.col("patent_year").alias("year"), "patent_id", "inventor_ids"))
    deals = keyed_by_name(acquirors.select("row_id", "deal_id", "target_name", F.year("announce_date").alias("deal_year")),
                          {"target_name": "key"}, forms)
    rows = rows.join(deals.select("key").distinct(), "key", "left_semi")
    upto = Window.partitionBy("key").orderBy("year")
    years = (rows.select("key", "year").distinct()
             .join(first_seen(rows, F.col("patent_id")).withColumnRenamed("n", "patents"), ["key", "year"], "left")
             .join(first_seen(rows, F.explode("inventor_ids")).withColumnRenamed("n", "people"), ["key", "year"], "left")
             .select("key", "year", F.coalesce(F.sum("patents").over(upto), F.lit(0)).alias("n_patents"),
                     F.coalesce(F.sum("people").over(upto), F.lit(0)).alias("n_inventors"), F.min("year").over(upto).alias("first_year")))
    latest = (deals.select("key", "deal_year").distinct().join(years, "key").where("year <= deal_year")
              .groupBy("key", "deal_year").agg(F.max(F.struct("year", "n_patents", "n_inventors", "first_year")).alias("found")))
    return (deals.join(latest, ["key", "deal_year"], "left")
            .select("row_id", "deal_id", "target_name", *[F.coalesce(f"found.{c}", F.lit(0)).cast("long").alias(c) for c in ("n_patents", "n_inventors")],
                    "found.first_year", F.col("found.year").alias("last_year")))


def around_deals(resolved: DataFrame, acquirors: DataFrame, known_years: DataFrame, before: int, after: int) -> DataFrame:
    """Each deal row with its acquiror's patents and inventors in the years around it.

    ``resolved``: usable patent rows with acquiror_name; ``known_years``: one row with the ``first`` and ``last`` year
    of all usable rows.  Counts are 0 where there is nothing, and null in years outside these, where nothing is known.
    """
    deals = (acquirors.select("row_id", "acquiror_name", F.explode(F.sequence(F.lit(-before), F.lit(after))).alias("year_offset"),
                              F.year("announce_date").alias("deal_year"))
             .select("row_id", "year_offset", "acquiror_name", (F.col("deal_year") + F.col("year_offset")).alias("patent_year")))
    by = ["acquiror_name", "patent_year"]
    patents = resolved.select(*by, "patent_id").distinct().groupBy(*by).agg(F.count("*").alias("n_patents"))
    people = (resolved.select(*by, F.explode("inventor_ids").alias("person")).where("person IS NOT NULL").distinct()
              .groupBy(*by).agg(F.count("*").alias("n_inventors")))
    known = F.col("patent_year").between(F.col("first"), F.col("last"))
    return (deals.join(patents, by, "left").join(people, by, "left").crossJoin(F.broadcast(known_years))
            .select("row_id", "year_offset", "acquiror_name", "patent_year",
                    *[F.when(known, F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("n_patents", "n_inventors")]))


def company_years(registry: DataFrame, companies: DataFrame, resolved: DataFrame, acquirors: DataFrame,
                  known_years: DataFrame) -> DataFrame:
    """Patents, inventors and deals of each company (gvkey) in each year that the registry lists it.

    ``companies``: acquiror_name and its gvkey; ``resolved``: usable patent rows with acquiror_name; ``known_years``: one
    row with the ``first`` and ``last`` year of all usable rows.  Counts are 0 where there is nothing, and null in years
    outside those of all patents (for deals: of all deals), where nothing is known.
    """
    listed = (registry.select(F.trim("gvkey").alias("key"), F.col("record_year").alias("year")).distinct()
              .join(companies.select(F.col("gvkey").alias("key")).distinct(), "key", "left_semi"))
    names = companies.withColumnRenamed("gvkey", "key")
    rows = resolved.join(names, "acquiror_name").select("key", F.col("patent_year").alias("year"), "patent_id", "inventor_ids")
    by = ["key", "year"]
    patents = rows.select(*by, "patent_id").distinct().groupBy(*by).agg(F.count("*").alias("n_patents"))
    people = (rows.select(*by, F.explode("inventor_ids").alias("person")).where("person IS NOT NULL").distinct()
              .groupBy(*by).agg(F.count("*").alias("n_inventors")))
    # New patents of years that the registry doesn't list still count in the sums of later years.
    new = first_seen(rows, F.col("patent_id"))
    upto = Window.partitionBy("key").orderBy("year")  # over a company's few years
    sums = (new.withColumn("listed", F.lit(False)).unionByName(listed.withColumn("n", F.lit(0)).withColumn("listed", F.lit(True)))
            .select(*by, "listed", F.sum("n").over(upto).alias("patents_to_date")).where("listed"))
    deals = (entered_once(acquirors.select("row_id", "deal_id", "acquiror_name", "announce_date", "deal_value_musd"))
             .join(names, "acquiror_name").groupBy("key", F.year("announce_date").alias("year"))
             .agg(F.count("*").alias("n_deals"), F.sum("deal_value_musd").alias("deal_value_musd")))
    deal_years = acquirors.agg(F.year(F.min("announce_date")).alias("first_deal"), F.year(F.max("announce_date")).alias("last_deal"))
    count = lambda c, first, last: F.when(F.col("year").between(F.col(first), F.col(last)), F.coalesce(c, F.lit(0))).cast("long").alias(c)
    return (sums.join(patents, by, "left").join(people, by, "left").join(deals, by, "left")
            .crossJoin(F.broadcast(known_years)).crossJoin(F.broadcast(deal_years))
            .select(F.col("key").alias("gvkey"), F.col("year").alias("record_year"),
                    *[count(c, "first", "last") for c in ("n_patents", "patents_to_date", "n_inventors")],
                    count("n_deals", "first_deal", "last_deal"), "deal_value_musd"))
