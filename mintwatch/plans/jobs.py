"""Runnable jobs: each takes a Spark session and a folder holding the ledger.

The folder must contain ``transfers.parquet``, ``tokens.parquet`` and
``vaults.parquet``. Each job returns a lazy DataFrame with the columns its
docstring names. Jobs that publish tables write them under the shared work
folder of the session (see :mod:`mintwatch.sources.storage`) and return the
table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mintwatch.plans import activity, approx, curation, forecast, holders, incremental, payouts, provenance, publish, quality, report, stakers, staking, supply, valuation
from mintwatch.sources import ingest
from mintwatch.sources.ledger import open_folder
from mintwatch.sources.storage import RunTables, run_folder
from mintwatch.streaming.feed import feed_ledger
from mintwatch.streaming.ledger_streams import STREAMS


# ---------------------------------------------------------------- supply


def daily_minted(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, day, minted: minted amount per chain label and UTC day."""
    return supply.daily_minted(open_folder(spark, data_dir))


def daily_burned(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, day, burned: negated burned amount per chain label and UTC day."""
    return supply.daily_burned(open_folder(spark, data_dir))


def weekly_net_minted(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, net_minted: mints minus burns per label and week."""
    return supply.weekly_net_minted(open_folder(spark, data_dir))


def weekly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, net_minted, supply: running supply at each active week."""
    return supply.weekly_supply(open_folder(spark, data_dir)).drop("supply_change_pct")


def supply_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, supply, supply_change_pct: change from the label's previous row."""
    return supply.supply_change(supply.weekly_supply(open_folder(spark, data_dir)))


def total_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """week, total_supply: total over the labels active that week."""
    return supply.total_supply(supply.weekly_supply(open_folder(spark, data_dir)))


def chain_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """week, label, supply, share_pct: shares in the latest week."""
    return supply.chain_dominance(supply.weekly_supply(open_folder(spark, data_dir)))


def latest_net_minted(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, net_minted, absent: latest-week net minted of every label seen."""
    return supply.latest_net_minted(supply.weekly_supply(open_folder(spark, data_dir)))


def latest_supply_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply rows of the latest week."""
    return supply.latest_supply_rows(supply.weekly_supply(open_folder(spark, data_dir)))


def earlier_supply_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply rows before the latest week."""
    return supply.earlier_supply_rows(supply.weekly_supply(open_folder(spark, data_dir)))


def gap_filled_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, net_minted, supply, supply_change_pct over every week since the label started."""
    return supply.gap_filled_supply(supply.weekly_net_minted(open_folder(spark, data_dir)))


def gap_filled_total_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """week, total_supply, chains: total with carried balances."""
    filled = supply.gap_filled_supply(supply.weekly_net_minted(open_folder(spark, data_dir)))
    return supply.gap_filled_total_supply(filled)


def gap_filled_chain_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """week, label, supply, share_pct: carried shares in the latest week."""
    filled = supply.gap_filled_supply(supply.weekly_net_minted(open_folder(spark, data_dir)))
    return supply.gap_filled_chain_dominance(filled)


def daily_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, day, net_minted, supply at each day with a mint or burn."""
    return supply.daily_supply(open_folder(spark, data_dir))


def negative_supply_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, net_minted, supply where the running supply is below zero."""
    return supply.negative_supply_weeks(supply.weekly_supply(open_folder(spark, data_dir)))


# ---------------------------------------------------------------- staking


def weekly_stake_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, week, inflow."""
    return staking.weekly_stake_inflow(open_folder(spark, data_dir))


def weekly_stake_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, week, outflow (negated)."""
    return staking.weekly_stake_outflow(open_folder(spark, data_dir))


def staked_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, week, net_staked, staked (every week with a flow)."""
    return staking.staked_balance(open_folder(spark, data_dir))


def weekly_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, week, rewards."""
    return staking.weekly_rewards(open_folder(spark, data_dir))


def staking_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, week, staked, rewards, weekly_yield for kept weeks."""
    table = staking.weekly_staking_table(open_folder(spark, data_dir))
    return table.select("vault_id", "week", "staked", "rewards", "weekly_yield")


def annualized_apy(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, week, weekly_yield, apy_pct for kept weeks."""
    table = staking.weekly_staking_table(open_folder(spark, data_dir))
    return table.select("vault_id", "week", "weekly_yield", "apy_pct")


def staked_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, week, staked, staked_change_pct for kept weeks."""
    table = staking.weekly_staking_table(open_folder(spark, data_dir))
    return table.select("vault_id", "week", "staked", "staked_change_pct")


def staking_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vault: latest kept week, with rewards and APY of the earliest earlier kept week."""
    return staking.staking_snapshot(staking.weekly_staking_table(open_folder(spark, data_dir)))


def staking_snapshot_previous_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vault: latest kept week, with rewards and APY of the kept week before it."""
    return staking.staking_snapshot_previous_week(staking.weekly_staking_table(open_folder(spark, data_dir)))


def gap_filled_staking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every week of each vault's span with carried balance, rewards, yield and APY."""
    return staking.gap_filled_staking(open_folder(spark, data_dir))


def dropped_staking_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, week, net_staked, staked where the balance is not positive."""
    return staking.dropped_staking_weeks(open_folder(spark, data_dir))


def reward_gap_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, week, staked: kept weeks without a reward payment."""
    return staking.reward_gap_weeks(open_folder(spark, data_dir))


def vault_flows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, day, inflow, outflow, rewards, net_staked."""
    return staking.vault_flows_daily(open_folder(spark, data_dir))


def staking_share_of_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, week, staked, chain_supply, staked_share_pct."""
    view = publish.series_view(open_folder(spark, data_dir))
    filled = supply.gap_filled_supply(supply.weekly_net_minted(view))
    return staking.staking_share_of_supply(staking.weekly_staking_table(view), filled, view)


def vault_exit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, week, staked, vault_held, exit_held, gap."""
    return staking.vault_exit_reconciliation(open_folder(spark, data_dir))


# ---------------------------------------------------------------- report


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_week, seq, reply_to_seq, lines, text: the seven messages of the latest week."""
    ledger = open_folder(spark, data_dir)
    wording = report.Wording(asset=publish.asset_name(ledger))
    view = publish.series_view(ledger)
    weekly, table = publish.materialize(supply.weekly_supply(view), staking.weekly_staking_table(view))
    return report.weekly_report(weekly, table, wording=wording)


def weekly_thread(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly run: tables and outbox written under the shared folder; the messages as stored."""
    return publish.weekly_thread(open_folder(spark, data_dir), RunTables(spark, "weekly_thread"))


def weekly_thread_previous_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly run with history taken from the week just before the latest."""
    tables = RunTables(spark, "weekly_thread_previous_week")
    return publish.weekly_thread(open_folder(spark, data_dir), tables, previous_week_only=True)


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of every supply week, written to the outbox partition of its week."""
    return publish.report_backfill(open_folder(spark, data_dir), RunTables(spark, "report_backfill"))


def weekly_supply_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supply job: the weekly supply table as written."""
    return publish.write_supply_table(open_folder(spark, data_dir), RunTables(spark, "weekly_supply_table"))


def weekly_staking_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staking job: the weekly staking table as written."""
    return publish.write_staking_table(open_folder(spark, data_dir), RunTables(spark, "weekly_staking_table"))


def supply_change_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """pos, label, week, line: message 2 of the report."""
    return report.supply_change_lines(supply.weekly_supply(open_folder(spark, data_dir)))


def dominance_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """pos, line: message 1 of the report."""
    return report.dominance_lines(supply.weekly_supply(open_folder(spark, data_dir)))


def net_minted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """pos, label, line: message 3 of the report."""
    return report.net_minted_lines(supply.latest_net_minted(supply.weekly_supply(open_folder(spark, data_dir))))


def staking_change_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, pos, line: message 5 of the report for every vault."""
    return report.staking_change_lines(staking.weekly_staking_table(open_folder(spark, data_dir)))


def compact_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, net_minted_text, supply_text in the compact style."""
    return report.compact_amounts(supply.weekly_supply(open_folder(spark, data_dir)))


def percent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """kind, name, week, value_text for supply changes, staking changes and APY."""
    view = publish.series_view(open_folder(spark, data_dir))
    return report.percent_values(supply.weekly_supply(view), staking.weekly_staking_table(view))


# ---------------------------------------------------------------- activity


def monthly_mint_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, month, minted, burned, net_minted per UTC calendar month."""
    return activity.monthly_mint_burn(open_folder(spark, data_dir))


def supply_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, supply at the default instant (2025-06-30 23:59:59 UTC)."""
    return activity.supply_as_of(open_folder(spark, data_dir))


def mint_burn_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, mint_rows, burn_rows, minted, burned, supply, first_time, last_time."""
    return activity.mint_burn_totals(open_folder(spark, data_dir))


def weekly_mint_burn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, mint_rows, burn_rows, mint_receivers."""
    return activity.weekly_mint_burn_counts(open_folder(spark, data_dir))


def largest_mints(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, rank, amount, block_timestamp, tx_hash, event_index, to_address: top ten mints per label."""
    return activity.largest_mints(open_folder(spark, data_dir))


# ---------------------------------------------------------------- holders


def holder_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, address, balance of every address that moved the tracked token."""
    return holders.holder_balances(open_folder(spark, data_dir))


def top_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, rank, address, balance, share_pct: twenty largest balances per label."""
    return holders.top_holders(holders.holder_balances(open_folder(spark, data_dir)))


def holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, holders, held, top10_share_pct, top100_share_pct over positive balances."""
    return holders.holder_concentration(holders.holder_balances(open_folder(spark, data_dir)))


def holder_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, address, week, net, balance for every week an address moved tokens."""
    return holders.holder_balance_history(open_folder(spark, data_dir))


def holder_concentration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, holders, held, top10_share_pct, top100_share_pct, gini at the end of every week."""
    return holders.holder_concentration_history(open_folder(spark, data_dir))


def funding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, address, cluster, addresses: groups of addresses that first funded one another."""
    return holders.funding_clusters(open_folder(spark, data_dir))


def supply_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, min_days, amount, holders, share_pct: how long balances have stayed where they are."""
    return payouts.supply_age(open_folder(spark, data_dir))


def holder_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, address, average_balance, payout of a million tokens for the first half of 2025, as written."""
    return payouts.write_payouts(payouts.holder_payout(open_folder(spark, data_dir)), RunTables(spark, "holder_payout"))


def token_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, address, reached_at, hops: when and how minted tokens could first have reached every address."""
    return provenance.token_provenance(open_folder(spark, data_dir))


def shared_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """chain, contract_address, users, shared, share_pct, lift of the other tokens that users of the tracked one use."""
    return provenance.shared_users(open_folder(spark, data_dir))


# ---------------------------------------------------------------- stakers


def staker_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, address, deposited, withdrawn, stake, earned of every staker."""
    return stakers.staker_earnings(open_folder(spark, data_dir))


def vault_depositor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, week, depositors and how many of them still have a stake 4, 8 and 12 weeks later."""
    return stakers.vault_depositor_retention(open_folder(spark, data_dir))


def exit_queue_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, week, exits, unpaid and how long exits waited for their payout, as quantiles."""
    return stakers.exit_queue_latency(stakers.exit_latencies(open_folder(spark, data_dir)))


# ---------------------------------------------------------------- value and movement


def weekly_usd_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, price_usd, supply, supply_usd, staked, staked_usd."""
    return valuation.weekly_usd_value(open_folder(spark, data_dir))


def weekly_flow_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, volume, average_supply, velocity of ordinary transfers."""
    return valuation.weekly_flow_velocity(open_folder(spark, data_dir))


def peg_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, start_time, end_time, hours, worst_price, amount of every spell off one dollar."""
    return valuation.peg_breaks(open_folder(spark, data_dir))


# ---------------------------------------------------------------- clean ledger


def curated_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ledger as written: one row per event, lower-case addresses, repaired amounts, first_inserted."""
    return curation.write_curated(open_folder(spark, data_dir).transfers, RunTables(spark, "curated_ledger"))


def supply_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, published_supply, current_supply, corrected_supply, correction."""
    return curation.supply_restatement(open_folder(spark, data_dir))


# ---------------------------------------------------------------- data quality


def repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """chain, tx_hash, event_index, copies, deliveries, first_inserted, last_inserted."""
    return quality.repeated_events(open_folder(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """chain, week, rows, late_rows, max_delay_seconds with a one-day threshold."""
    return quality.late_arrivals(open_folder(spark, data_dir))


def address_case_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """chain, column_name, bad_rows, missed_rows."""
    return quality.address_case_audit(open_folder(spark, data_dir))


def symbol_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, week, rows, amount of vault flows skipped for their symbol."""
    return quality.symbol_mismatch_rows(open_folder(spark, data_dir))


def null_amount_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, null_rows, all_null."""
    return quality.null_amount_weeks(open_folder(spark, data_dir))


def lookalike_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """chain, contract_address, rows, symbols of contracts imitating the tracked symbol."""
    return quality.lookalike_tokens(open_folder(spark, data_dir))


# ---------------------------------------------------------------- approximate statistics


def approx_weekly_active_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, active_holders (HyperLogLog++, 1% relative standard deviation)."""
    return approx.approx_weekly_active_holders(open_folder(spark, data_dir))


def approx_transfer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, rows, p50, p90, p99 of ordinary transfer sizes."""
    return approx.approx_transfer_quantiles(open_folder(spark, data_dir))


def approx_vault_heavy_depositors(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, address, deposits for addresses with at least 1% of a vault's deposits."""
    return approx.approx_vault_heavy_depositors(open_folder(spark, data_dir))


# ---------------------------------------------------------------- forecasts and anomalies


def forecast_weekly_net_minted(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, horizon, forecast_net_minted, lower, upper, fitted_weeks for the open week and the next four."""
    filled = supply.gap_filled_supply(supply.weekly_net_minted(open_folder(spark, data_dir)))
    return forecast.forecast_weekly_net_minted(filled)


def forecast_staking_apy(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, week, forecast_staked, forecast_rewards, forecast_weekly_yield, forecast_apy_pct."""
    return forecast.forecast_staking_apy(staking.gap_filled_staking(open_folder(spark, data_dir)))


def mint_anomaly_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, net_minted, mean, sd, z for weeks far from the eight before."""
    filled = supply.gap_filled_supply(supply.weekly_net_minted(open_folder(spark, data_dir)))
    return forecast.mint_anomaly_weeks(filled)


# ---------------------------------------------------------------- ingestion and incremental merges

DEFAULT_MERGE_CUTOFF = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def ingest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after loading the delivered transfers: good rows, every column, plus week."""
    ledger = open_folder(spark, data_dir)
    tables = RunTables(spark, "ingest_transfers")
    ingest.load(ledger.transfers, ledger.tokens, tables, "delivery")
    return ingest.read_ledger(spark, tables.path("ledger"))


def quarantined_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """chain, tx_hash, event_index, inserted_timestamp, reason of every bad delivered row."""
    ledger = open_folder(spark, data_dir)
    return ingest.bad_rows(ingest.classify(ledger.transfers, ledger.tokens))


def supply_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly supply stored from rows that arrived before 2025-09-01 UTC, then merged with the rest."""
    ledger = open_folder(spark, data_dir)
    before, after = incremental.split_by_arrival(ledger, DEFAULT_MERGE_CUTOFF)
    tables = RunTables(spark, "supply_incremental_merge")
    store = incremental.WeeklySupplyStore(spark, tables.folder)
    tables.replace(store.merge(before, "arrived-before-2025-09-01"), "weekly_supply")
    return tables.replace(store.merge(after, "arrived-from-2025-09-01"), "weekly_supply")


def staking_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly staking stored from rows that arrived before 2025-09-01 UTC, then merged with the rest."""
    ledger = open_folder(spark, data_dir)
    before, after = incremental.split_by_arrival(ledger, DEFAULT_MERGE_CUTOFF)
    tables = RunTables(spark, "staking_incremental_merge")
    store = incremental.WeeklyStakingStore(spark, tables.folder)
    tables.replace(store.merge(before, "arrived-before-2025-09-01"), "weekly_staking")
    return tables.replace(store.merge(after, "arrived-from-2025-09-01"), "weekly_staking")


# ---------------------------------------------------------------- streams over the transfer feed


# Each stream reads the feed from its start, in a new folder. To go on where one stopped, use the
# command line with ``--state``.


def _run(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return STREAMS[name](feed_ledger(spark, data_dir), run_folder(spark, name))


def stream_weekly_net_minted(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, net_minted kept up to date from the transfer feed."""
    return _run(spark, data_dir, "stream_weekly_net_minted")


def stream_weekly_stake_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """vault_id, week, inflow, outflow, rewards kept up to date from the transfer feed."""
    return _run(spark, data_dir, "stream_weekly_stake_flows")


def stream_latest_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, last_week, supply kept up to date from the transfer feed."""
    return _run(spark, data_dir, "stream_latest_supply")


def stream_mint_burn_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, week, minted, burned, net_minted, mint_rows, burn_rows with a 14-day watermark."""
    return _run(spark, data_dir, "stream_mint_burn_watermarked")


def stream_ingest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger loaded from the transfer feed, micro-batch by micro-batch."""
    return _run(spark, data_dir, "stream_ingest_transfers")


def stream_report_on_week_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outbox of reports written as weeks close in the transfer feed."""
    return _run(spark, data_dir, "stream_report_on_week_close")
