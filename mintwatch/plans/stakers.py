"""What single stakers do: their deposits, payouts, earnings and stays, and how long exits wait.

A deposit goes to the vault from anyone but its reward address and belongs to
its sender; a payout leaves the exit address and belongs to its recipient.
Each address's rows are summed by week first, so a busy address has no more
rows than there are weeks. Addresses compare as stored and repeated rows count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.functions.time import epoch_day
from mintwatch.operators import flows, series
from mintwatch.operators.ranges import in_ranges
from mintwatch.plans.publish import materialize
from mintwatch.sources.ledger import Ledger
from mintwatch.sources.schemas import AMOUNT

STAKER = ["vault_id", "address"]
RETENTION_WEEKS = (4, 8, 12)


def _zero() -> Column:
    return F.lit(0).cast(AMOUNT)


def weekly_stake_changes(ledger: Ledger) -> DataFrame:
    """``vault_id, address, week, deposited, withdrawn, rewards, deposits``; rewards of a vault have a null address."""
    amount = F.coalesce("amount", _zero())

    def leg(applies, address, **amounts):
        columns = [amounts.get(c, _zero()).alias(c) for c in ("deposited", "withdrawn", "rewards")]
        deposit = F.lit("deposited" in amounts)
        return F.when(applies, F.struct(address.alias("address"), *columns, deposit.alias("deposit")))

    legs = F.array(
        leg(F.col("is_in") & ~F.col("is_reward"), F.col("from_address"), deposited=amount),
        leg(F.col("is_out"), F.col("to_address"), withdrawn=amount),
        leg(F.col("is_reward"), F.lit(None).cast("string"), rewards=amount),
    )
    rows = flows.staking_rows(ledger).select("vault_id", "week", F.inline(F.array_compact(legs)))
    return rows.groupBy(*STAKER, "week").agg(
        *(F.sum(c).cast(AMOUNT).alias(c) for c in ("deposited", "withdrawn", "rewards")), F.bool_or("deposit").alias("deposit")
    )


def staker_earnings(ledger: Ledger) -> DataFrame:
    """``vault_id, address, deposited, withdrawn, stake, earned`` of everyone who deposited or was paid out.

    Each week's rewards go to the stakes above zero at its end. ``unit`` is what
    one staked token has earned since the beginning. Between two changes of its
    stake an address earns the stake times the growth of ``unit``, so nobody
    needs a row for weeks without a change.
    """
    (weekly,) = materialize(weekly_stake_changes(ledger))
    by_week = Window.partitionBy(*STAKER).orderBy("week")
    stakes = weekly.where("address is not null").withColumn("stake", F.sum(F.col("deposited") - F.col("withdrawn")).over(by_week).cast(AMOUNT))
    positive = F.greatest("stake", _zero())
    rise = (positive - F.coalesce(F.lag(positive).over(by_week), _zero())).cast(AMOUNT)
    vaults = stakes.select("vault_id", "week", rise.alias("rise"), _zero().alias("rewards")).union(
        weekly.where("address is null").select("vault_id", "week", _zero(), "rewards")
    )
    vaults = vaults.groupBy("vault_id", "week").agg(F.sum("rise").alias("rise"), F.sum("rewards").alias("rewards"))
    vaults = vaults.withColumn("total", series.running_sum("rise", ["vault_id"], "week"))
    vaults = vaults.withColumn("paid", F.when(F.col("total") > 0, F.col("rewards").cast("double") / F.col("total").cast("double")).otherwise(0.0))
    history = Window.partitionBy("vault_id").orderBy("week")
    units = vaults.select(
        "vault_id",
        "week",
        F.coalesce(F.sum("paid").over(history.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("unit"),
        F.sum("paid").over(Window.partitionBy("vault_id")).alias("last_unit"),
    )
    held = stakes.join(units, ["vault_id", "week"])
    growth = F.coalesce(F.lead("unit").over(by_week), F.col("last_unit")) - F.col("unit")
    return (
        held.withColumn("earned", positive.cast("double") * growth)
        .groupBy(*STAKER)
        .agg(
            F.sum("deposited").cast(AMOUNT).alias("deposited"),
            F.sum("withdrawn").cast(AMOUNT).alias("withdrawn"),
            F.sum(F.col("deposited") - F.col("withdrawn")).cast(AMOUNT).alias("stake"),
            F.sum("earned").alias("earned"),
        )
    )


def vault_depositor_retention(ledger: Ledger) -> DataFrame:
    """``vault_id, week, depositors, retained_4w, retained_8w, retained_12w`` by the week of an address's first deposit.

    A count is null while its week has not begun at the ledger's latest block time.
    """
    weekly = weekly_stake_changes(ledger).where("address is not null")
    first = F.min(F.when(F.col("deposit"), F.col("week"))).over(Window.partitionBy(*STAKER))
    known = weekly.withColumn("first", first).where("first is not null")
    change = F.col("deposited") - F.col("withdrawn")
    stays = known.groupBy(*STAKER, "first").agg(
        *(F.sum(F.when(F.col("week") <= F.date_add("first", 7 * n), change)).alias(f"stake_{n}") for n in RETENTION_WEEKS)
    )
    counted = stays.groupBy("vault_id", F.col("first").alias("week")).agg(
        F.count("*").alias("depositors"), *(F.count_if(F.col(f"stake_{n}") > 0).alias(f"retained_{n}w") for n in RETENTION_WEEKS)
    )
    last_day = ledger.transfers.agg(epoch_day(F.max("block_timestamp"))).scalar()
    begun = lambda n: F.unix_date("week") + 7 * n <= last_day
    return counted.select("vault_id", "week", "depositors", *(F.when(begun(n), F.col(f"retained_{n}w")).alias(f"retained_{n}w") for n in RETENTION_WEEKS))


def exit_latencies(ledger: Ledger) -> DataFrame:
    """``vault_id, week, seconds`` for every exit: how long until a payout completes it, null if none does.

    Exits queue up and payouts settle the oldest first. ``queued`` and ``settled``
    are running totals along that queue: an exit is complete at the first payout
    whose ``settled`` reaches its ``queued``. A payout beyond all open exits
    settles nothing later, so what payouts exceeded exits by at most is taken off.
    """
    is_exit = F.col("vault_sends") & F.col("exit_receives")
    order = ["vault_id", "block_timestamp", "block_number", "event_index", "tx_hash", "inserted_timestamp"]
    events = flows.staking_rows(ledger).where((F.col("amount") > 0) & (is_exit | F.col("is_out")))
    events = events.select(*order, "week", F.when(is_exit, F.col("amount")).otherwise(_zero()).alias("exit"), F.when(F.col("is_out"), F.col("amount")).otherwise(_zero()).alias("payout"))
    rows = in_ranges(events, *order)
    here = Window.partitionBy("range", "vault_id").orderBy("place")
    earlier = Window.partitionBy("vault_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)

    rows = rows.withColumns({"exits": F.sum("exit").over(here), "payouts": F.sum("payout").over(here)})
    rows = rows.withColumn("lowest", F.min(F.col("exits") - F.col("payouts")).over(here))
    ranges = rows.groupBy("range", "vault_id").agg(F.sum("exit").alias("exit"), F.sum("payout").alias("payout"), F.min("lowest").alias("lowest"))
    ranges = ranges.withColumns({"exits_before": F.coalesce(F.sum("exit").over(earlier), _zero()), "payouts_before": F.coalesce(F.sum("payout").over(earlier), _zero())})
    open_before = F.col("exits_before") - F.col("payouts_before")
    lowest_before = F.least(F.min(open_before + F.col("lowest")).over(earlier), _zero())
    before = ranges.select("range", "vault_id", "exits_before", "payouts_before", lowest_before.alias("lowest_before"))
    rows = rows.join(F.broadcast(before), ["range", "vault_id"])  # one row for each range and vault
    surplus = -F.least("lowest_before", open_before + F.col("lowest"))
    queued, settled = F.col("exits_before") + F.col("exits"), F.col("payouts_before") + F.col("payouts") - surplus

    at = F.col("block_timestamp")
    sides = F.array(
        F.when(F.col("exit") > 0, F.struct(queued.cast(AMOUNT).alias("total"), F.lit(0).alias("side"), at.alias("at"))),
        F.when(F.col("payout") > 0, F.struct(settled.cast(AMOUNT).alias("total"), F.lit(1).alias("side"), at.alias("at"))),
    )
    queue = in_ranges(rows.select("vault_id", "week", F.inline(F.array_compact(sides))), "vault_id", "total", "side", "at")
    paid_at = F.when(F.col("side") == 1, F.col("at"))
    later = Window.partitionBy("vault_id").orderBy("range").rowsBetween(1, Window.unboundedFollowing)
    firsts = queue.groupBy("range", "vault_id").agg(F.min_by(paid_at, F.when(F.col("side") == 1, F.col("place"))).alias("first"))
    after = firsts.select("range", "vault_id", F.first("first", ignorenulls=True).over(later).alias("paid_later"))
    soonest = F.last(paid_at, ignorenulls=True).over(Window.partitionBy("range", "vault_id").orderBy(F.desc("place")))
    done = queue.withColumn("paid", soonest).where("side = 0").join(F.broadcast(after), ["range", "vault_id"])
    waited = F.unix_micros(F.coalesce("paid", "paid_later")) - F.unix_micros("at")
    return done.select("vault_id", "week", F.floor(waited / 1_000_000).alias("seconds"))


def exit_queue_latency(latencies: DataFrame) -> DataFrame:
    """``vault_id, week, exits, unpaid`` and the latencies at ranks ceil(q * exits); unpaid exits rank last.

    Equal latencies are counted first, so a week has at most one row for each second that exits waited.
    """
    counts = latencies.groupBy("vault_id", "week", "seconds").agg(F.count("*").alias("n"))
    week = Window.partitionBy("vault_id", "week")
    ranked = counts.withColumns({"upto": F.sum("n").over(week.orderBy(F.asc_nulls_last("seconds"))), "exits": F.sum("n").over(week)})
    quantile = lambda percent: F.min(F.when(100 * F.col("upto") >= percent * F.col("exits"), F.struct(F.col("seconds").isNull(), "seconds")))["seconds"]
    return ranked.groupBy("vault_id", "week").agg(
        F.sum("n").alias("exits"),
        F.coalesce(F.sum(F.when(F.col("seconds").isNull(), F.col("n"))), F.lit(0)).alias("unpaid"),
        *(quantile(p).alias(f"p{p}_seconds") for p in (50, 90, 99)),
    )
