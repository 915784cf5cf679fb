"""Where tokens came from, and what else their users use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintwatch.operators import flows
from mintwatch.plans.curation import curated_transfers, lower_hex
from mintwatch.plans.publish import materialize
from mintwatch.sources.ledger import Ledger


def token_provenance(ledger: Ledger) -> DataFrame:
    """``label, address, reached_at, hops``: when and over how few transfers minted tokens could first have arrived.

    A search in rounds: round n finds who can be reached by n transfers, each
    later than the one before, and how early. Only addresses that were reached
    earlier than known pass on anything in the next round. Both results are null
    for addresses that no mint can have reached.
    """
    order = F.struct("block_timestamp", "block_number", "event_index")
    rows = flows.tracked_transfers(curated_transfers(ledger)).where("amount > 0 and to_address != zero_address")
    minted = F.col("from_address") == F.col("zero_address")
    (rows,) = materialize(rows.select("label", F.when(~minted, F.col("from_address")).alias("sender"), F.col("to_address").alias("address"), order.alias("at")))
    key = ["label", "address"]
    found = rows.where("sender is null").groupBy(*key).agg(F.min("at").alias("at"))
    (reached,) = materialize(found.withColumns({"hops": F.lit(1), "round": F.lit(1)}))
    step = 1
    while not (fresh := reached.where(F.col("round") == step)).isEmpty():
        senders = fresh.select("label", F.col("address").alias("sender"), F.col("at").alias("since"))
        found = rows.join(senders, ["label", "sender"]).where(F.col("at") > F.col("since")).groupBy(*key).agg(F.min("at").alias("found"))
        step += 1
        earlier = F.col("at").isNull() | (F.col("found") < F.col("at"))
        merged = reached.join(found, key, "full").select(
            *key, F.least("at", "found").alias("at"), F.coalesce("hops", F.lit(step)).alias("hops"), F.when(earlier, step).otherwise(F.col("round")).alias("round")
        )
        (reached,) = materialize(merged)
    known = rows.select("label", F.explode(F.array("sender", "address")).alias("address")).where("address is not null").distinct()
    return known.join(reached, key, "left").select(*key, F.col("at.block_timestamp").alias("reached_at"), "hops")


def shared_users(ledger: Ledger) -> DataFrame:
    """``chain, contract_address, users, shared, share_pct, lift`` of every other token that a tracked token's users use.

    Each use of a contract by an address counts once, so busy addresses weigh no more than others.
    """
    tokens = ledger.tokens.frame(ledger.spark).select("chain", F.col("contract_address").alias("tracked"), "zero_address")
    rows = ledger.transfers.where(F.col("chain").isin(ledger.tokens.chains)).join(tokens, "chain")
    sides = F.explode(F.array(lower_hex("from_address"), lower_hex("to_address"))).alias("address")
    contract = lower_hex("contract_address")
    uses = rows.select("chain", contract.alias("contract_address"), (contract == F.col("tracked")).alias("own"), "zero_address", sides)
    (uses,) = materialize(uses.where("address != zero_address").drop("zero_address").distinct())
    people = uses.groupBy("chain", "address").agg(F.bool_or("own").alias("shares"))
    chains = people.groupBy("chain").agg((F.count_if("shares") / F.count("*")).alias("usual"))
    counted = uses.where("not own").join(people, ["chain", "address"]).groupBy("chain", "contract_address").agg(F.count("*").alias("users"), F.count_if("shares").alias("shared"))
    share = F.col("shared") / F.col("users")
    return counted.where("shared > 0").join(F.broadcast(chains), "chain").select(
        "chain", "contract_address", "users", "shared", (share * 100).alias("share_pct"), (share / F.col("usual")).alias("lift")
    )
