"""The weekly report: seven ordered messages built as DataFrame rows.

Message contents (``C`` is the compact amount style, ``P`` the percent style,
missing values print ``n/a``):

1. ``C(total supply)`` of the report week, then ``label: P(share)`` for each
   chain active that week.
2. ``label: P(supply change)`` for every supply row before the report week.
3. ``label: C(net minted)`` of the report week for every chain ever seen;
   a chain quiet that week prints ``0``.
4. ``C(staked)`` of the vault's latest kept week.
5. ``C(net staked)`` of that week, then ``Week yyyy-MM-dd: P(change)`` for
   every earlier kept week.
6. ``C(rewards)`` and 7. ``P(APY)`` of the vault's earliest kept week before
   its latest (or, in the corrected variant, of the kept week just before it).

Lines are grouped per report week and message, sorted inside the group, and
joined to a seven-row skeleton so that every message exists even without
lines. The builder is keyed by ``report_week``: the weekly run builds one
report week, the backfill every supply week, from the same weekly tables.
Everything here runs on weekly rows, never on transfers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintwatch.functions.format import absent_or_compact, compact_text, percent_text
from mintwatch.functions.ratios import share_pct
from mintwatch.operators import series

MESSAGES = 7
DEFAULT_VAULT = "sv-main"


@dataclass(frozen=True)
class Wording:
    """Headers of the seven messages; ``{asset}`` is replaced by the asset name."""

    asset: str = "USDK"
    headers: tuple[str, ...] = (
        "{asset} weekly stats. Total supply and share by chain:",
        "How supply moved on each chain, week by week:",
        "Net {asset} minted this week by chain:",
        "{asset} now held by the staking vault:",
        "Net {asset} staked this week, then the weekly change of the staked balance:",
        "Staking rewards paid:",
        "Annualised staking APY:",
    )

    def header(self, seq: int) -> str:
        return self.headers[seq - 1].format(asset=self.asset)


def _week_text(c: Column | str) -> Column:
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM-dd")


def _line(df: DataFrame, seq: int, k0: int, k1: Column, k2: Column, text: Column) -> DataFrame:
    return df.select(
        "report_week",
        F.lit(seq).alias("seq"),
        F.struct(
            F.lit(k0).alias("k0"), k1.cast("string").alias("k1"), k2.cast("date").alias("k2"), text.alias("line")
        ).alias("entry"),
    )


def assign_latest(weekly: DataFrame, report_week: Column) -> DataFrame:
    """Every row belongs to the single report week."""
    return weekly.withColumn("report_week", report_week)


def assign_backfill(weekly: DataFrame, report_weeks: DataFrame, last_week: Column) -> DataFrame:
    """Each row belongs to every report week on or after its own week.

    The pairing is an equi-join of an exploded week sequence with the report
    weeks, so it emits exactly the (row, report week) pairs a backfilled
    report lists; its size is that of the output.
    """
    exploded = weekly.withColumn(
        "report_week", F.explode(F.sequence(F.col("week"), last_week, F.expr("INTERVAL 7 DAYS")))
    )
    return exploded.join(report_weeks.select("report_week"), "report_week")


def supply_lines(supply_by_report: DataFrame, previous_week_only: bool = False) -> DataFrame:
    """Lines of messages 1-3 from supply rows tagged with their report week."""
    current = supply_by_report.where(F.col("week") == F.col("report_week"))
    totals = current.groupBy("report_week").agg(F.coalesce(F.sum("supply"), F.lit(0)).alias("total_supply"))
    msg1_total = _line(totals, 1, 0, F.lit(""), F.lit(None), compact_text("total_supply"))
    shares = current.join(totals, "report_week").withColumn(
        "share_pct", share_pct(F.col("supply"), F.col("total_supply"))
    )
    msg1_shares = _line(
        shares, 1, 1, F.col("label"), F.lit(None), F.concat_ws(": ", "label", percent_text("share_pct"))
    )

    earlier = supply_by_report.where(F.col("week") < F.col("report_week"))
    if previous_week_only:
        prev = earlier.groupBy("report_week").agg(F.max("week").alias("prev_week"))
        earlier = earlier.join(prev, "report_week").where(F.col("week") == F.col("prev_week"))
    msg2 = _line(
        earlier, 2, 1, F.col("label"), F.col("week"), F.concat_ws(": ", "label", percent_text("supply_change_pct"))
    )

    in_week = F.col("week") == F.col("report_week")
    per_label = supply_by_report.groupBy("report_week", "label").agg(
        F.sum(F.when(in_week, F.col("net_minted"))).alias("net_minted"),
        (~F.bool_or(in_week)).alias("absent"),
    )
    msg3 = _line(
        per_label,
        3,
        1,
        F.col("label"),
        F.lit(None),
        F.concat_ws(": ", "label", absent_or_compact("net_minted", "absent")),
    )
    return msg1_total.unionByName(msg1_shares).unionByName(msg2).unionByName(msg3)


def staking_lines(report_weeks: DataFrame, staking_by_report: DataFrame, previous_week_only: bool = False) -> DataFrame:
    """Lines of messages 4-7 from one vault's kept weeks tagged with their report week."""
    latest = staking_by_report.groupBy("report_week").agg(F.max("week").alias("latest_week"))
    tagged = staking_by_report.join(latest, "report_week")
    current = tagged.where(F.col("week") == F.col("latest_week")).select(
        "report_week", "staked", "net_staked"
    )
    before = tagged.where(F.col("week") < F.col("latest_week"))
    pick = F.max_by if previous_week_only else F.min_by
    history = before.groupBy("report_week").agg(
        pick("rewards", "week").alias("rewards"), pick("apy_pct", "week").alias("apy_pct")
    )
    snap = report_weeks.select("report_week").join(current, "report_week", "left").join(history, "report_week", "left")
    none = F.lit(None)
    msg4 = _line(snap, 4, 0, F.lit(""), none, compact_text("staked"))
    msg5_head = _line(snap, 5, 0, F.lit(""), none, compact_text("net_staked"))
    msg6 = _line(snap, 6, 0, F.lit(""), none, compact_text("rewards"))
    msg7 = _line(snap, 7, 0, F.lit(""), none, percent_text("apy_pct"))
    changes = before
    if previous_week_only:
        prev = before.groupBy("report_week").agg(F.max("week").alias("prev_week"))
        changes = before.join(prev, "report_week").where(F.col("week") == F.col("prev_week"))
    msg5_weeks = _line(
        changes,
        5,
        1,
        F.lit(""),
        F.col("week"),
        F.concat(F.lit("Week "), _week_text("week"), F.lit(": "), percent_text("staked_change_pct")),
    )
    return msg4.unionByName(msg5_head).unionByName(msg5_weeks).unionByName(msg6).unionByName(msg7)


def assemble(report_weeks: DataFrame, lines: DataFrame, wording: Wording) -> DataFrame:
    """Seven rows per report week: ``report_week, seq, reply_to_seq, lines, text``."""
    grouped = lines.groupBy("report_week", "seq").agg(
        F.transform(F.array_sort(F.collect_list("entry")), lambda e: e["line"]).alias("lines")
    )
    skeleton = report_weeks.select(
        "report_week", F.explode(F.sequence(F.lit(1), F.lit(MESSAGES))).alias("seq")
    )
    headers = F.element_at(F.array(*[F.lit(wording.header(i)) for i in range(1, MESSAGES + 1)]), F.col("seq"))
    out = skeleton.join(grouped, ["report_week", "seq"], "left").withColumn(
        "lines", F.coalesce(F.col("lines"), F.array().cast("array<string>"))
    )
    return out.select(
        "report_week",
        F.col("seq").cast("int").alias("seq"),
        F.when(F.col("seq") > 1, F.col("seq") - 1).cast("int").alias("reply_to_seq"),
        "lines",
        F.concat_ws("\n", headers, F.array_join("lines", "\n")).alias("text"),
    )


def weekly_report(
    supply: DataFrame,
    staking_table: DataFrame,
    vault_id: str = DEFAULT_VAULT,
    wording: Wording = Wording(),
    previous_week_only: bool = False,
) -> DataFrame:
    """The report of the latest supply week.

    ``supply`` is the weekly supply series (with ``supply_change_pct``);
    ``staking_table`` the published staking table. With
    ``previous_week_only`` the change lists show only the week before the
    latest and rewards and APY come from that week.
    """
    latest = series.latest_value(supply)
    report_weeks = supply.agg(F.max("week").alias("report_week")).where("report_week is not null")
    supply_by_report = assign_latest(supply, latest)
    staking_by_report = assign_latest(staking_table.where(F.col("vault_id") == vault_id), latest)
    lines = supply_lines(supply_by_report, previous_week_only).unionByName(
        staking_lines(report_weeks, staking_by_report, previous_week_only)
    )
    return assemble(report_weeks, lines, wording)


def report_backfill(
    supply: DataFrame,
    staking_table: DataFrame,
    vault_id: str = DEFAULT_VAULT,
    wording: Wording = Wording(),
    report_weeks: DataFrame | None = None,
) -> DataFrame:
    """The report as it would have read at the end of every supply week.

    A transfer counts for report week W when its block time is before W + 7
    days, that is when its own week is W or earlier. Weekly sums, running
    balances and changes only look backwards, so the weekly tables restricted
    to weeks up to W are exactly the tables of that cut-off, and each report
    is built from them without rescanning the ledger. ``report_weeks``
    limits the reports built (default: every supply week).
    """
    if report_weeks is None:
        report_weeks = supply.select(F.col("week").alias("report_week")).distinct()
    last = series.latest_value(supply)
    supply_by_report = assign_backfill(supply, report_weeks, last)
    vault_rows = staking_table.where(F.col("vault_id") == vault_id)
    staking_by_report = assign_backfill(vault_rows, report_weeks, F.greatest(last, F.col("week")))
    lines = supply_lines(supply_by_report).unionByName(staking_lines(report_weeks, staking_by_report))
    return assemble(report_weeks, lines, wording)


def _positions(df: DataFrame, group: list[str], order: list[str], first_pos: int = 1) -> DataFrame:
    """Number rows 1.. within ``group`` by ``order``."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn("pos", (F.row_number().over(w) + F.lit(first_pos - 1)).cast("int"))


def supply_change_lines(supply: DataFrame) -> DataFrame:
    """``pos, label, week, line`` of message 2, numbered by label then week.

    The numbering window has one partition, over the earlier chain-weeks of
    the weekly series: chains times weeks, however large the ledger.
    """
    return _positions(series.earlier_rows(supply), [], ["label", "week"]).select(
        "pos",
        "label",
        "week",
        F.concat_ws(": ", "label", percent_text("supply_change_pct")).alias("line"),
    )


def dominance_lines(supply: DataFrame) -> DataFrame:
    """``pos, line`` of message 1: the total, then one share per active chain.

    One pass over the latest week's rows: the total is a window sum over
    them (one row per active chain), and the first chain's row also emits
    the total line, so the series is not read twice. An empty series has
    no latest week and gives no lines.
    """
    everything = Window.partitionBy()
    latest = series.latest_rows(supply).select(
        "label",
        "supply",
        F.coalesce(F.sum("supply").over(everything), F.lit(0)).alias("total_supply"),
        (F.row_number().over(everything.orderBy("label")) + F.lit(1)).cast("int").alias("pos"),
    )
    share_line = F.struct(
        F.col("pos").alias("pos"),
        F.concat_ws(": ", "label", percent_text(share_pct(F.col("supply"), F.col("total_supply")))).alias("line"),
    )
    total_line = F.struct(F.lit(1).alias("pos"), compact_text("total_supply").alias("line"))
    lines = F.when(F.col("pos") == 2, F.array(total_line, share_line)).otherwise(F.array(share_line))
    return latest.select(F.inline(lines))


def net_minted_lines(latest_net: DataFrame) -> DataFrame:
    """``pos, label, line`` of message 3 from the latest-week net minted table."""
    return _positions(latest_net, [], ["label"]).select(
        "pos", "label", F.concat_ws(": ", "label", absent_or_compact("net_minted", "absent")).alias("line")
    )


def staking_change_lines(staking_table: DataFrame) -> DataFrame:
    """``vault_id, pos, line`` of message 5 for every vault.

    The latest week gives line 1 (its net staked); earlier weeks follow in
    order from line 2, numbered by one window over the vault's weeks.
    """
    latest = F.col("week") == F.col("latest")
    order = F.row_number().over(Window.partitionBy("vault_id").orderBy("week"))
    return series.with_latest(staking_table, "week", ["vault_id"]).select(
        "vault_id",
        F.when(latest, F.lit(1)).otherwise(order + F.lit(1)).cast("int").alias("pos"),
        F.when(latest, compact_text("net_staked"))
        .otherwise(F.concat(F.lit("Week "), _week_text("week"), F.lit(": "), percent_text("staked_change_pct")))
        .alias("line"),
    )


def compact_amounts(supply: DataFrame) -> DataFrame:
    """Every weekly supply row's net minted and supply in the compact style."""
    return supply.select(
        "label",
        "week",
        compact_text("net_minted").alias("net_minted_text"),
        compact_text("supply").alias("supply_text"),
    )


def percent_values(supply: DataFrame, staking_table: DataFrame) -> DataFrame:
    """Supply changes, staking changes and APYs in the percent style, one row per value."""
    supply_part = supply.select(
        F.lit("supply_change").alias("kind"),
        F.col("label").alias("name"),
        "week",
        percent_text("supply_change_pct").alias("value_text"),
    )
    staking_part = staking_table.select(
        F.col("vault_id").alias("name"),
        "week",
        F.explode(
            F.array(
                F.struct(F.lit("staked_change").alias("kind"), percent_text("staked_change_pct").alias("text")),
                F.struct(F.lit("apy").alias("kind"), percent_text("apy_pct").alias("text")),
            )
        ).alias("v"),
    ).select(F.col("v.kind").alias("kind"), "name", "week", F.col("v.text").alias("value_text"))
    return supply_part.unionByName(staking_part)
