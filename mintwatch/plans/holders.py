"""Holder balances of the tracked token.

Every tracked transfer credits its recipient and debits its sender. Each row
becomes two legs (``inline`` of a two-element array, no join), the zero
address is dropped, and one grouping sums the legs per address; map-side
partial aggregation folds a busy address's rows before the shuffle, so an
address holding a large share of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.functions.ratios import share_pct
from mintwatch.functions.time import utc_week
from mintwatch.operators import flows, series
from mintwatch.operators.clusters import components
from mintwatch.plans.publish import materialize
from mintwatch.sources.ledger import Ledger
from mintwatch.sources.schemas import AMOUNT

TOP_HOLDERS = 20


def holder_legs(ledger: Ledger) -> DataFrame:
    """One row per address side of each tracked transfer: ``label, address, week, delta``."""
    rows = flows.tracked_transfers(ledger).withColumn("week", utc_week("block_timestamp"))
    legs = rows.select(
        "label",
        "week",
        "zero_address",
        F.inline(
            F.array(
                F.struct(F.col("to_address").alias("address"), F.col("amount").alias("delta")),
                F.struct(F.col("from_address").alias("address"), (-F.col("amount")).cast(AMOUNT).alias("delta")),
            )
        ),
    )
    return legs.where(F.col("address") != F.col("zero_address")).drop("zero_address")


def holder_balances(ledger: Ledger) -> DataFrame:
    """``label, address, balance``: received minus sent over non-null amounts."""
    return holder_legs(ledger).groupBy("label", "address").agg(
        F.coalesce(F.sum("delta"), F.lit(0)).cast(AMOUNT).alias("balance")
    )


def top_holders(balances: DataFrame, k: int = TOP_HOLDERS) -> DataFrame:
    """The ``k`` largest balances per label, ties broken by address.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so only ``k`` rows per label and partition move.
    """
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.col("balance").desc(), F.col("address")))
    top = balances.withColumn("rank", rank).where(F.col("rank") <= k)
    positive = balances.groupBy("label").agg(F.sum(F.when(F.col("balance") > 0, F.col("balance"))).alias("positive"))
    return top.join(positive, "label").select(
        "label",
        F.col("rank").cast("int").alias("rank"),
        "address",
        "balance",
        share_pct(F.col("balance"), F.col("positive")).alias("share_pct"),
    )


def holder_balance_history(ledger: Ledger) -> DataFrame:
    """``label, address, week, net, balance`` for every week an address moved tokens.

    The running balance is a window per address over its weekly rows, so a
    window partition holds at most one row per week of history.
    """
    weekly = holder_legs(ledger).groupBy("label", "address", "week").agg(
        F.coalesce(F.sum("delta"), F.lit(0)).cast(AMOUNT).alias("net")
    )
    return weekly.withColumn("balance", series.running_sum("net", ["label", "address"], "week").cast(AMOUNT))


def holder_concentration(balances: DataFrame, small: int = 10, large: int = 100) -> DataFrame:
    """``label, holders, held, top10_share_pct, top100_share_pct`` over positive balances.

    ``holders`` counts addresses with a positive balance and ``held`` sums
    those balances; the shares are the percentage of ``held`` owned by the
    ``small`` and ``large`` largest of them (ties do not change a top-k sum).
    The ranking keeps at most ``large`` rows per label and task before its
    shuffle, so a chain with many holders never sorts them all in one task.
    """
    positive = balances.where(F.col("balance") > 0)
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.col("balance").desc(), F.col("address")))
    top = positive.withColumn("rank", rank).where(F.col("rank") <= large)
    top_sums = top.groupBy("label").agg(
        F.sum(F.when(F.col("rank") <= small, F.col("balance"))).alias("top_small"),
        F.sum("balance").alias("top_large"),
    )
    totals = positive.groupBy("label").agg(
        F.count(F.lit(1)).alias("holders"), F.sum("balance").cast(AMOUNT).alias("held")
    )
    return totals.join(top_sums, "label").select(
        "label",
        "holders",
        "held",
        share_pct(F.col("top_small"), F.col("held")).alias(f"top{small}_share_pct"),
        share_pct(F.col("top_large"), F.col("held")).alias(f"top{large}_share_pct"),
    )


def holder_concentration_history(ledger: Ledger, small: int = 10, large: int = 100) -> DataFrame:
    """``label, week, holders, held, top10_share_pct, top100_share_pct, gini`` at the end of every week.

    Balances carry through weeks in which an address moved nothing. Addresses
    with the same balance over the same weeks are counted once. The Gini coefficient
    needs each balance's place in the order of all of them: balances are dealt by
    their number of digits and first three digits, counted inside such a bucket, and
    the buckets above are added, so no task sorts a whole week. For the shares only
    the buckets that the ``large`` largest balances reach into are ranked.
    """
    following = F.lead("week").over(Window.partitionBy("label", "address").orderBy("week"))
    history = holder_balance_history(ledger).withColumn("following", following)
    (spans,) = materialize(history.groupBy("label", "week", "following", "balance").agg(F.count("*").alias("n")))
    last = spans.agg(F.max("week")).scalar()
    digits = (F.col("balance") * 1_000_000).cast("decimal(38,0)").cast("string")
    bucket = F.length(digits) * 1000 + F.left(digits, F.lit(3)).cast("int")
    until = F.coalesce(F.date_sub("following", 7), last)
    held_in = spans.where("balance > 0").withColumn("bucket", bucket).select(
        "label", F.explode(F.sequence("week", until, F.expr("INTERVAL 7 DAYS"))).alias("week"), "bucket", "balance", "n"
    )

    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = held_in.withColumn("before", before(Window.partitionBy("label", "week", "bucket").orderBy(F.desc("balance"))))
    value, places = F.col("balance").cast("double"), F.col("n") * F.col("before") + F.col("n") * (F.col("n") + 1) / 2
    buckets = placed.groupBy("label", "week", "bucket").agg(
        F.sum("n").alias("n"), F.sum(F.col("balance") * F.col("n")).cast(AMOUNT).alias("held"), F.sum(value * places).alias("placed")
    )
    above = buckets.withColumn("above", before(Window.partitionBy("label", "week").orderBy(F.desc("bucket"))))
    (weekly,) = materialize(
        above.groupBy("label", "week").agg(
            F.sum("n").alias("holders"),
            F.sum("held").cast(AMOUNT).alias("held"),
            F.sum(F.col("placed") + F.col("above") * F.col("held").cast("double")).alias("placed"),
            F.min(F.when(F.col("above") < large, F.col("bucket"))).alias("lowest"),
        )
    )

    largest = Window.partitionBy("label", "week").orderBy(F.desc("balance"))
    # One row for each label and week, however many holders there are.
    reached = held_in.join(F.broadcast(weekly.select("label", "week", "lowest")), ["label", "week"]).where("bucket >= lowest")
    top = reached.withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= large).withColumn("before", before(largest))
    share = lambda k: F.sum(F.col("balance") * F.greatest(F.least(F.col("n"), k - F.col("before")), F.lit(0)))
    tops = top.groupBy("label", "week").agg(share(small).alias("small"), share(large).alias("large"))

    weeks = spans.groupBy("label").agg(F.min("week").alias("first")).select("label", F.explode(F.sequence("first", last, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    n, held = F.col("holders"), F.col("held").cast("double")
    return weeks.join(weekly, ["label", "week"], "left").join(tops, ["label", "week"], "left").select(
        "label",
        "week",
        F.coalesce(n, F.lit(0)).alias("holders"),
        F.coalesce("held", F.lit(0)).cast(AMOUNT).alias("held"),
        share_pct(F.col("small"), F.col("held")).alias(f"top{small}_share_pct"),
        share_pct(F.col("large"), F.col("held")).alias(f"top{large}_share_pct"),
        F.round((n + 1) / n - 2 * F.col("placed") / (n * held), 6).alias("gini"),
    )


def funding_clusters(ledger: Ledger) -> DataFrame:
    """``label, address, cluster, addresses``: addresses linked by who first sent them tokens, in any number of steps.

    Most addresses never fund another one. They take the cluster of their
    funder at the end, so only funders take part in the search for components.
    """
    rows = flows.tracked_transfers(ledger).where("amount > 0 and to_address != zero_address and from_address != to_address")
    exits = ledger.vaults.frame(ledger.spark).select("chain", F.col("exit_address").alias("from_address")).distinct().withColumn("is_exit", F.lit(True))
    rows = rows.join(F.broadcast(exits), ["chain", "from_address"], "left")
    funder = F.when((F.col("from_address") != F.col("zero_address")) & F.col("is_exit").isNull(), F.col("from_address"))
    order = F.struct("block_timestamp", "block_number", "event_index", "tx_hash", "inserted_timestamp")
    none = F.lit(None)
    sides = F.array(
        F.struct(F.col("to_address").alias("address"), order.alias("order"), funder.alias("funder")),
        F.struct(F.col("from_address").alias("address"), F.when(none.cast("boolean"), order).alias("order"), none.cast("string").alias("funder")),
    )
    legs = rows.select("label", "zero_address", F.inline(sides)).where("address != zero_address")
    # A struct keeps a null funder of the first row from being skipped.
    first = F.min_by(F.struct("funder"), "order")["funder"]
    (addresses,) = materialize(legs.groupBy("label", "address").agg(first.alias("funder")))

    node = lambda c: F.struct("label", F.col(c).alias("address"))
    links = addresses.where("funder is not null").select(node("address").alias("a"), node("funder").alias("b"))
    funders = links.select(F.col("b").alias("a")).distinct()
    roots = components(links.join(funders, "a", "left_semi")).select(F.col("node").alias("hub"), "root")
    hub = F.when(F.col("is_funder") | F.col("funder").isNull(), node("address")).otherwise(node("funder"))
    marked = addresses.join(funders.select("a.label", F.col("a.address").alias("address"), F.lit(True).alias("is_funder")), ["label", "address"], "left")
    (members,) = materialize(marked.withColumn("hub", hub).join(roots, "hub", "left").select("label", "address", F.coalesce("root", "hub").alias("root")))
    clusters = members.groupBy("root").agg(F.min("address").alias("cluster"), F.count("*").alias("addresses"))
    return members.join(clusters, "root").select("label", "address", "cluster", "addresses")
