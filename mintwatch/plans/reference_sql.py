"""Reference SQL (DuckDB dialect) for the ledger queries.

Each constant is a standalone query over views named ``transfers``,
``tokens`` and ``vaults`` and returns the same columns as the Spark job of
the same name. They are written independently of the Spark plans: legs are
separate SELECTs joined by UNION ALL, rewards are a separate aggregate
joined back, and every window runs in SQL, so the tests that compare the two
check the single-scan design against a direct formulation.

UTC days come from epoch seconds, so the session time zone does not matter.
"""

from __future__ import annotations

_DAY = "DATE '1970-01-01' + CAST(floor(epoch(t.block_timestamp) / 86400) AS INTEGER)"

# Mint and burn rows of the tracked token with label, day and week.
_MINT_BURN = f"""
tok AS (
    SELECT chain, lower(contract_address) AS contract_address, label, lower(zero_address) AS zero_address
    FROM tokens
),
mb AS (
    SELECT k.label, t.amount, t.block_timestamp, t.from_address, t.to_address, t.tx_hash, t.event_index,
           t.inserted_timestamp,
           t.from_address = k.zero_address AS is_mint, t.to_address = k.zero_address AS is_burn,
           {_DAY} AS day,
           CAST(date_trunc('week', {_DAY}) AS DATE) AS week
    FROM transfers t
    JOIN tok k ON t.chain = k.chain AND t.contract_address = k.contract_address
    WHERE t.from_address = k.zero_address OR t.to_address = k.zero_address
)"""

# Net minted per label and week as a union of a mint leg and a burn leg.
_NET = (
    _MINT_BURN
    + """,
legs AS (
    SELECT label, week, amount AS v FROM mb WHERE is_mint
    UNION ALL
    SELECT label, week, -amount AS v FROM mb WHERE is_burn
),
net AS (
    SELECT label, week, CAST(sum(v) AS DECIMAL(38, 6)) AS net_minted FROM legs GROUP BY label, week
)"""
)

_SUPPLY = (
    _NET
    + """,
sup AS (
    SELECT label, week, net_minted,
           CAST(sum(net_minted) OVER (PARTITION BY label ORDER BY week) AS DECIMAL(38, 6)) AS supply
    FROM net
),
chg AS (
    SELECT label, week, net_minted, supply,
           (CAST(supply AS DOUBLE) / NULLIF(CAST(lag(supply) OVER (PARTITION BY label ORDER BY week) AS DOUBLE), 0) - 1)
               * 100 AS supply_change_pct
    FROM sup
)"""
)

# Staking rows of each vault, and the weekly staking table built from separate aggregates.
_STAKING_ROWS = f"""
st AS (
    SELECT v.vault_id, t.amount, t.from_address, t.to_address, v.vault_address, v.exit_address, v.reward_address,
           {_DAY} AS day,
           CAST(date_trunc('week', {_DAY}) AS DATE) AS week
    FROM transfers t
    JOIN vaults v ON t.chain = v.chain AND t.contract_address = v.contract_address AND t.symbol = v.symbol
)"""

_STAKING = (
    _STAKING_ROWS
    + """,
rew AS (
    SELECT vault_id, week, CAST(sum(amount) AS DECIMAL(38, 6)) AS rewards
    FROM st WHERE from_address = reward_address AND to_address = vault_address GROUP BY vault_id, week
),
slegs AS (
    SELECT vault_id, week, amount AS v FROM st WHERE to_address = vault_address
    UNION ALL
    SELECT vault_id, week, -amount AS v FROM st WHERE from_address = exit_address
),
bal AS (
    SELECT vault_id, week, CAST(sum(v) AS DECIMAL(38, 6)) AS net_staked FROM slegs GROUP BY vault_id, week
),
bal2 AS (
    SELECT vault_id, week, net_staked,
           CAST(sum(net_staked) OVER (PARTITION BY vault_id ORDER BY week) AS DECIMAL(38, 6)) AS staked
    FROM bal
),
kept AS (
    SELECT b.vault_id, b.week, b.net_staked, b.staked, r.rewards,
           CAST(r.rewards AS DOUBLE) / CAST(b.staked AS DOUBLE) AS weekly_yield
    FROM bal2 b LEFT JOIN rew r ON b.vault_id = r.vault_id AND b.week = r.week
    WHERE b.staked > 0
),
tbl AS (
    SELECT vault_id, week, net_staked, staked, rewards, weekly_yield,
           (pow(1 + weekly_yield, 52) - 1) * 100 AS apy_pct,
           (CAST(staked AS DOUBLE) / CAST(lag(staked) OVER (PARTITION BY vault_id ORDER BY week) AS DOUBLE) - 1) * 100
               AS staked_change_pct
    FROM kept
)"""
)

DAILY_MINTED = (
    "WITH"
    + _MINT_BURN
    + """
SELECT label, day, CAST(sum(amount) AS DECIMAL(38, 6)) AS minted FROM mb WHERE is_mint GROUP BY label, day"""
)

DAILY_BURNED = (
    "WITH"
    + _MINT_BURN
    + """
SELECT label, day, CAST(-sum(amount) AS DECIMAL(38, 6)) AS burned FROM mb WHERE is_burn GROUP BY label, day"""
)

WEEKLY_NET_MINTED = "WITH" + _NET + "\nSELECT label, week, net_minted FROM net"

WEEKLY_SUPPLY = "WITH" + _SUPPLY + "\nSELECT label, week, net_minted, supply FROM sup"

SUPPLY_CHANGE = "WITH" + _SUPPLY + "\nSELECT label, week, supply, supply_change_pct FROM chg"

TOTAL_SUPPLY = (
    "WITH"
    + _SUPPLY
    + "\nSELECT week, CAST(coalesce(sum(supply), 0) AS DECIMAL(38, 6)) AS total_supply FROM sup GROUP BY week"
)

CHAIN_DOMINANCE = (
    "WITH"
    + _SUPPLY
    + """,
last AS (SELECT label, week, supply FROM sup WHERE week = (SELECT max(week) FROM sup)),
tot AS (SELECT coalesce(sum(supply), 0) AS total FROM last)
SELECT week, label, supply, CAST(supply AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) * 100 AS share_pct
FROM last, tot"""
)

LATEST_NET_MINTED = (
    "WITH"
    + _SUPPLY
    + """,
lw AS (SELECT max(week) AS w FROM sup),
labels AS (SELECT DISTINCT label FROM sup)
SELECT l.label, lw.w AS week, CAST(coalesce(s.net_minted, 0) AS DECIMAL(38, 6)) AS net_minted,
       s.label IS NULL AS absent
FROM labels l CROSS JOIN lw LEFT JOIN sup s ON s.label = l.label AND s.week = lw.w"""
)

LATEST_SUPPLY_ROWS = (
    "WITH"
    + _SUPPLY
    + "\nSELECT label, week, net_minted, supply, supply_change_pct FROM chg WHERE week = (SELECT max(week) FROM chg)"
)

EARLIER_SUPPLY_ROWS = (
    "WITH"
    + _SUPPLY
    + "\nSELECT label, week, net_minted, supply, supply_change_pct FROM chg WHERE week < (SELECT max(week) FROM chg)"
)

NEGATIVE_SUPPLY_WEEKS = "WITH" + _SUPPLY + "\nSELECT label, week, net_minted, supply FROM sup WHERE supply < 0"

DAILY_SUPPLY = (
    "WITH"
    + _MINT_BURN
    + """,
legs AS (
    SELECT label, day, amount AS v FROM mb WHERE is_mint
    UNION ALL
    SELECT label, day, -amount AS v FROM mb WHERE is_burn
),
dnet AS (SELECT label, day, CAST(sum(v) AS DECIMAL(38, 6)) AS net_minted FROM legs GROUP BY label, day)
SELECT label, day, net_minted,
       CAST(sum(net_minted) OVER (PARTITION BY label ORDER BY day) AS DECIMAL(38, 6)) AS supply
FROM dnet"""
)

_GAP_FILLED = (
    _NET
    + """,
span AS (SELECT label, min(week) AS first_week, (SELECT max(week) FROM net) AS last_week FROM net GROUP BY label),
grid AS (
    SELECT label, CAST(unnest(generate_series(first_week, last_week, INTERVAL 7 DAY)) AS DATE) AS week FROM span
),
gsup AS (
    SELECT g.label, g.week,
           CAST(CASE WHEN n.label IS NULL THEN 0 ELSE n.net_minted END AS DECIMAL(38, 6)) AS net_minted,
           CAST(sum(n.net_minted) OVER (PARTITION BY g.label ORDER BY g.week) AS DECIMAL(38, 6)) AS supply
    FROM grid g LEFT JOIN net n ON g.label = n.label AND g.week = n.week
),
gchg AS (
    SELECT label, week, net_minted, supply,
           (CAST(supply AS DOUBLE) / NULLIF(CAST(lag(supply) OVER (PARTITION BY label ORDER BY week) AS DOUBLE), 0) - 1)
               * 100 AS supply_change_pct
    FROM gsup
)"""
)

GAP_FILLED_SUPPLY = "WITH" + _GAP_FILLED + "\nSELECT label, week, net_minted, supply, supply_change_pct FROM gchg"

GAP_FILLED_TOTAL_SUPPLY = (
    "WITH"
    + _GAP_FILLED
    + """
SELECT week, CAST(coalesce(sum(supply), 0) AS DECIMAL(38, 6)) AS total_supply, CAST(count(*) AS INTEGER) AS chains
FROM gsup GROUP BY week"""
)

GAP_FILLED_CHAIN_DOMINANCE = (
    "WITH"
    + _GAP_FILLED
    + """,
last AS (SELECT label, week, supply FROM gsup WHERE week = (SELECT max(week) FROM net)),
tot AS (SELECT coalesce(sum(supply), 0) AS total FROM last)
SELECT week, label, supply, CAST(supply AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) * 100 AS share_pct
FROM last, tot"""
)

# Gap-filled weeks whose net minted lies more than three population standard
# deviations from the mean of the eight weeks before it.
MINT_ANOMALY_WEEKS = (
    "WITH"
    + _GAP_FILLED
    + """,
scored AS (
    SELECT label, week, CAST(coalesce(net_minted, 0) AS DECIMAL(38, 6)) AS net_minted,
           CAST(coalesce(net_minted, 0) AS DOUBLE) AS y,
           count(*) OVER w8 AS n,
           avg(CAST(coalesce(net_minted, 0) AS DOUBLE)) OVER w8 AS mean,
           stddev_pop(CAST(coalesce(net_minted, 0) AS DOUBLE)) OVER w8 AS sd
    FROM gsup
    WINDOW w8 AS (PARTITION BY label ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT label, week, net_minted, mean, sd, (y - mean) / sd AS z
FROM scored WHERE n = 8 AND sd > 0 AND abs(y - mean) > 3 * sd"""
)

WEEKLY_SUPPLY_TABLE = "WITH" + _SUPPLY + "\nSELECT label, week, net_minted, supply, supply_change_pct FROM chg"

WEEKLY_STAKE_INFLOW = (
    "WITH"
    + _STAKING_ROWS
    + """
SELECT vault_id, week, CAST(sum(amount) AS DECIMAL(38, 6)) AS inflow
FROM st WHERE to_address = vault_address GROUP BY vault_id, week"""
)

WEEKLY_STAKE_OUTFLOW = (
    "WITH"
    + _STAKING_ROWS
    + """
SELECT vault_id, week, CAST(-sum(amount) AS DECIMAL(38, 6)) AS outflow
FROM st WHERE from_address = exit_address GROUP BY vault_id, week"""
)

WEEKLY_REWARDS = "WITH" + _STAKING + "\nSELECT vault_id, week, rewards FROM rew"

STAKED_BALANCE = "WITH" + _STAKING + "\nSELECT vault_id, week, net_staked, staked FROM bal2"

STAKING_YIELD = "WITH" + _STAKING + "\nSELECT vault_id, week, staked, rewards, weekly_yield FROM tbl"

ANNUALIZED_APY = "WITH" + _STAKING + "\nSELECT vault_id, week, weekly_yield, apy_pct FROM tbl"

STAKED_CHANGE = "WITH" + _STAKING + "\nSELECT vault_id, week, staked, staked_change_pct FROM tbl"

WEEKLY_STAKING_TABLE = (
    "WITH"
    + _STAKING
    + "\nSELECT vault_id, week, net_staked, staked, rewards, weekly_yield, apy_pct, staked_change_pct FROM tbl"
)

DROPPED_STAKING_WEEKS = (
    "WITH" + _STAKING + "\nSELECT vault_id, week, net_staked, staked FROM bal2 WHERE staked IS NULL OR staked <= 0"
)

_SNAPSHOT = (
    _STAKING
    + """,
lt AS (SELECT vault_id, max(week) AS latest_week FROM tbl GROUP BY vault_id),
cur AS (
    SELECT t.vault_id, lt.latest_week, t.staked, t.net_staked, t.staked_change_pct
    FROM tbl t JOIN lt ON t.vault_id = lt.vault_id AND t.week = lt.latest_week
),
pick AS (SELECT t.vault_id, {pick}(t.week) AS rewards_week FROM tbl t JOIN lt ON t.vault_id = lt.vault_id
         WHERE t.week < lt.latest_week GROUP BY t.vault_id)
SELECT c.vault_id, c.latest_week, c.staked, c.net_staked, c.staked_change_pct, p.rewards_week, t.rewards, t.apy_pct
FROM cur c
LEFT JOIN pick p ON c.vault_id = p.vault_id
LEFT JOIN tbl t ON t.vault_id = p.vault_id AND t.week = p.rewards_week"""
)

STAKING_SNAPSHOT = "WITH" + _SNAPSHOT.replace("{pick}", "min")

STAKING_SNAPSHOT_PREVIOUS_WEEK = "WITH" + _SNAPSHOT.replace("{pick}", "max")

GAP_FILLED_STAKING = (
    "WITH"
    + _STAKING
    + """,
span AS (SELECT vault_id, min(week) AS first_week, max(week) AS last_week FROM bal GROUP BY vault_id),
grid AS (
    SELECT vault_id, CAST(unnest(generate_series(first_week, last_week, INTERVAL 7 DAY)) AS DATE) AS week FROM span
),
filled AS (
    SELECT g.vault_id, g.week,
           CAST(CASE WHEN b.vault_id IS NULL THEN 0 ELSE b.net_staked END AS DECIMAL(38, 6)) AS net_staked,
           r.rewards
    FROM grid g
    LEFT JOIN bal b ON g.vault_id = b.vault_id AND g.week = b.week
    LEFT JOIN rew r ON g.vault_id = r.vault_id AND g.week = r.week
),
fb AS (
    SELECT vault_id, week, net_staked, rewards,
           CAST(sum(net_staked) OVER (PARTITION BY vault_id ORDER BY week) AS DECIMAL(38, 6)) AS staked
    FROM filled
),
fy AS (
    SELECT *, CASE WHEN staked > 0 THEN CAST(rewards AS DOUBLE) / CAST(staked AS DOUBLE) END AS weekly_yield FROM fb
)
SELECT vault_id, week, net_staked, staked, rewards, weekly_yield, (pow(1 + weekly_yield, 52) - 1) * 100 AS apy_pct
FROM fy"""
)

REWARD_GAP_WEEKS = (
    "WITH"
    + _STAKING
    + """,
paid AS (SELECT DISTINCT vault_id, week FROM st WHERE from_address = reward_address AND to_address = vault_address)
SELECT b.vault_id, b.week, b.staked
FROM bal2 b
WHERE b.staked > 0 AND NOT EXISTS (SELECT 1 FROM paid p WHERE p.vault_id = b.vault_id AND p.week = b.week)"""
)

VAULT_FLOWS_DAILY = (
    "WITH"
    + _STAKING_ROWS
    + """,
days AS (
    SELECT DISTINCT vault_id, day FROM st WHERE to_address = vault_address OR from_address = exit_address
),
i AS (SELECT vault_id, day, sum(amount) AS s FROM st WHERE to_address = vault_address GROUP BY 1, 2),
o AS (SELECT vault_id, day, sum(amount) AS s FROM st WHERE from_address = exit_address GROUP BY 1, 2),
r AS (SELECT vault_id, day, sum(amount) AS s FROM st
      WHERE from_address = reward_address AND to_address = vault_address GROUP BY 1, 2)
SELECT d.vault_id, d.day,
       CAST(coalesce(i.s, 0) AS DECIMAL(38, 6)) AS inflow,
       CAST(coalesce(o.s, 0) AS DECIMAL(38, 6)) AS outflow,
       CAST(coalesce(r.s, 0) AS DECIMAL(38, 6)) AS rewards,
       CAST(coalesce(i.s, 0) - coalesce(o.s, 0) AS DECIMAL(38, 6)) AS net_staked
FROM days d
LEFT JOIN i ON d.vault_id = i.vault_id AND d.day = i.day
LEFT JOIN o ON d.vault_id = o.vault_id AND d.day = o.day
LEFT JOIN r ON d.vault_id = r.vault_id AND d.day = r.day"""
)

# Tracked rows (any transfer of the tracked contract) with label and zero address.
_TRACKED = f"""
tok AS (
    SELECT chain, lower(contract_address) AS contract_address, label, lower(zero_address) AS zero_address
    FROM tokens
),
tr AS (
    SELECT k.label, k.zero_address, t.*, {_DAY} AS day, CAST(date_trunc('week', {_DAY}) AS DATE) AS week
    FROM transfers t
    JOIN tok k ON t.chain = k.chain AND t.contract_address = k.contract_address
)"""

_HOLDER_LEGS = (
    _TRACKED
    + """,
hl AS (
    SELECT label, week, to_address AS address, amount AS delta FROM tr WHERE to_address <> zero_address
    UNION ALL
    SELECT label, week, from_address AS address, -amount AS delta FROM tr WHERE from_address <> zero_address
)"""
)

HOLDER_BALANCES = (
    "WITH"
    + _HOLDER_LEGS
    + """
SELECT label, address, CAST(coalesce(sum(delta), 0) AS DECIMAL(38, 6)) AS balance FROM hl GROUP BY label, address"""
)

# Positive balances per label and the share held by the 10 and 100 largest.
HOLDER_CONCENTRATION = (
    "WITH"
    + _HOLDER_LEGS
    + """,
hb AS (SELECT label, address, CAST(coalesce(sum(delta), 0) AS DECIMAL(38, 6)) AS balance FROM hl GROUP BY label, address),
ranked AS (
    SELECT label, balance, row_number() OVER (PARTITION BY label ORDER BY balance DESC, address COLLATE "binary") AS rk
    FROM hb WHERE balance > 0
)
SELECT label, CAST(count(*) AS BIGINT) AS holders, CAST(sum(balance) AS DECIMAL(38, 6)) AS held,
       CAST(sum(CASE WHEN rk <= 10 THEN balance END) AS DOUBLE) / NULLIF(CAST(sum(balance) AS DOUBLE), 0) * 100
           AS top10_share_pct,
       CAST(sum(CASE WHEN rk <= 100 THEN balance END) AS DOUBLE) / NULLIF(CAST(sum(balance) AS DOUBLE), 0) * 100
           AS top100_share_pct
FROM ranked GROUP BY label"""
)

TOP_HOLDERS = (
    "WITH"
    + _HOLDER_LEGS
    + """,
hb AS (SELECT label, address, CAST(coalesce(sum(delta), 0) AS DECIMAL(38, 6)) AS balance FROM hl GROUP BY label, address),
pos AS (SELECT label, sum(CASE WHEN balance > 0 THEN balance END) AS positive FROM hb GROUP BY label),
ranked AS (
    SELECT label, address, balance,
           row_number() OVER (PARTITION BY label ORDER BY balance DESC, address COLLATE "binary") AS rank
    FROM hb
)
SELECT r.label, CAST(r.rank AS INTEGER) AS rank, r.address, r.balance,
       CAST(r.balance AS DOUBLE) / NULLIF(CAST(p.positive AS DOUBLE), 0) * 100 AS share_pct
FROM ranked r JOIN pos p ON r.label = p.label
WHERE r.rank <= 20"""
)

HOLDER_BALANCE_HISTORY = (
    "WITH"
    + _HOLDER_LEGS
    + """,
hw AS (SELECT label, address, week, CAST(coalesce(sum(delta), 0) AS DECIMAL(38, 6)) AS net FROM hl GROUP BY 1, 2, 3)
SELECT label, address, week, net,
       CAST(sum(net) OVER (PARTITION BY label, address ORDER BY week) AS DECIMAL(38, 6)) AS balance
FROM hw"""
)

MONTHLY_MINT_BURN = (
    "WITH"
    + _MINT_BURN
    + """,
m AS (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM mb)
SELECT label, month,
       CAST(coalesce(sum(CASE WHEN is_mint THEN amount END), 0) AS DECIMAL(38, 6)) AS minted,
       CAST(coalesce(sum(CASE WHEN is_burn THEN amount END), 0) AS DECIMAL(38, 6)) AS burned,
       CAST(coalesce(sum(CASE WHEN is_mint THEN amount END), 0) - coalesce(sum(CASE WHEN is_burn THEN amount END), 0)
            AS DECIMAL(38, 6)) AS net_minted
FROM m GROUP BY label, month"""
)

SUPPLY_AS_OF = (
    "WITH"
    + _MINT_BURN
    + """,
cut AS (SELECT * FROM mb WHERE epoch(block_timestamp) <= epoch(TIMESTAMPTZ '2025-06-30 23:59:59+00')),
legs AS (
    SELECT label, amount AS v FROM cut WHERE is_mint
    UNION ALL
    SELECT label, -amount AS v FROM cut WHERE is_burn
)
SELECT label, CAST(coalesce(sum(v), 0) AS DECIMAL(38, 6)) AS supply FROM legs GROUP BY label"""
)

MINT_BURN_TOTALS = (
    "WITH"
    + _MINT_BURN
    + """
SELECT label,
       count(*) FILTER (WHERE is_mint) AS mint_rows,
       count(*) FILTER (WHERE is_burn) AS burn_rows,
       CAST(coalesce(sum(amount) FILTER (WHERE is_mint), 0) AS DECIMAL(38, 6)) AS minted,
       CAST(coalesce(sum(amount) FILTER (WHERE is_burn), 0) AS DECIMAL(38, 6)) AS burned,
       CAST(coalesce(sum(amount) FILTER (WHERE is_mint), 0) - coalesce(sum(amount) FILTER (WHERE is_burn), 0)
            AS DECIMAL(38, 6)) AS supply,
       min(block_timestamp) AS first_time,
       max(block_timestamp) AS last_time
FROM mb GROUP BY label"""
)

WEEKLY_MINT_BURN_COUNTS = (
    "WITH"
    + _MINT_BURN
    + """
SELECT label, week,
       count(*) FILTER (WHERE is_mint) AS mint_rows,
       count(*) FILTER (WHERE is_burn) AS burn_rows,
       count(DISTINCT to_address) FILTER (WHERE is_mint) AS mint_receivers
FROM mb GROUP BY label, week"""
)

LARGEST_MINTS = (
    "WITH"
    + _MINT_BURN
    + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY amount DESC, block_timestamp, tx_hash, event_index,
                                 inserted_timestamp) AS rank
    FROM mb WHERE is_mint AND amount IS NOT NULL
)
SELECT label, CAST(rank AS INTEGER) AS rank, amount, block_timestamp, tx_hash, event_index, to_address
FROM ranked WHERE rank <= 10"""
)

NULL_AMOUNT_WEEKS = (
    "WITH"
    + _MINT_BURN
    + """
SELECT label, week, count(*) FILTER (WHERE amount IS NULL) AS null_rows, bool_and(amount IS NULL) AS all_null
FROM mb GROUP BY label, week HAVING count(*) FILTER (WHERE amount IS NULL) > 0"""
)

REPEATED_EVENTS = """
SELECT chain, tx_hash, event_index, count(*) AS copies, count(DISTINCT inserted_timestamp) AS deliveries,
       min(inserted_timestamp) AS first_inserted, max(inserted_timestamp) AS last_inserted
FROM transfers GROUP BY chain, tx_hash, event_index HAVING count(*) > 1"""

LATE_ARRIVALS = f"""
WITH x AS (
    SELECT t.chain, CAST(date_trunc('week', {_DAY}) AS DATE) AS week,
           epoch_us(t.inserted_timestamp) - epoch_us(t.block_timestamp) AS delay
    FROM transfers t
)
SELECT chain, week, count(*) AS rows, count(*) FILTER (WHERE delay > 86400000000) AS late_rows,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM x GROUP BY chain, week"""

ADDRESS_CASE_AUDIT = """
WITH known AS (
    SELECT chain, lower(contract_address) AS address FROM tokens
    UNION SELECT chain, lower(zero_address) FROM tokens
    UNION SELECT chain, lower(vault_address) FROM vaults
    UNION SELECT chain, lower(exit_address) FROM vaults
    UNION SELECT chain, lower(reward_address) FROM vaults
),
vals AS (
    SELECT chain, 'contract_address' AS column_name, contract_address AS v FROM transfers
    UNION ALL SELECT chain, 'from_address', from_address FROM transfers
    UNION ALL SELECT chain, 'to_address', to_address FROM transfers
),
bad AS (SELECT * FROM vals WHERE regexp_matches(v, '[A-F]'))
SELECT b.chain, b.column_name, count(*) AS bad_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM known k WHERE k.chain = b.chain AND k.address = lower(b.v)))
           AS missed_rows
FROM bad b GROUP BY b.chain, b.column_name"""

SYMBOL_MISMATCH_ROWS = f"""
WITH c AS (
    SELECT v.vault_id, t.amount, CAST(date_trunc('week', {_DAY}) AS DATE) AS week
    FROM transfers t
    JOIN vaults v ON t.chain = v.chain AND t.contract_address = v.contract_address
    WHERE (t.to_address = v.vault_address OR t.from_address = v.exit_address)
      AND (t.symbol IS NULL OR t.symbol <> v.symbol)
)
SELECT vault_id, week, count(*) AS rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 6)) AS amount
FROM c GROUP BY vault_id, week"""

STAKING_SHARE_OF_SUPPLY = (
    "WITH"
    + _STAKING
    + ","
    + _GAP_FILLED.replace("tok AS (", "tok2 AS (", 1).replace("JOIN tok k", "JOIN tok2 k", 1)
    + """
SELECT t.vault_id, t.week, t.staked, g.supply AS chain_supply,
       CASE WHEN g.supply > 0 THEN CAST(t.staked AS DOUBLE) / CAST(g.supply AS DOUBLE) * 100 END AS staked_share_pct
FROM tbl t
JOIN vaults v ON t.vault_id = v.vault_id
LEFT JOIN tokens k ON k.chain = v.chain
LEFT JOIN gsup g ON g.label = k.label AND g.week = t.week"""
)

VAULT_EXIT_RECONCILIATION = f"""
WITH s AS (
    SELECT v.vault_id, t.amount, t.from_address, t.to_address, v.vault_address, v.exit_address,
           CAST(date_trunc('week', {_DAY}) AS DATE) AS week
    FROM transfers t
    JOIN vaults v ON t.chain = v.chain AND t.contract_address = v.contract_address AND t.symbol = v.symbol
),
span AS (SELECT vault_id, min(week) AS first_week, max(week) AS last_week FROM s GROUP BY vault_id),
grid AS (
    SELECT vault_id, CAST(unnest(generate_series(first_week, last_week, INTERVAL 7 DAY)) AS DATE) AS week FROM span
),
d AS (
    SELECT vault_id, week,
           coalesce(sum(amount) FILTER (WHERE to_address = vault_address), 0)
             - coalesce(sum(amount) FILTER (WHERE from_address = exit_address), 0) AS d_staked,
           coalesce(sum(amount) FILTER (WHERE to_address = vault_address), 0)
             - coalesce(sum(amount) FILTER (WHERE from_address = vault_address), 0) AS d_vault,
           coalesce(sum(amount) FILTER (WHERE to_address = exit_address), 0)
             - coalesce(sum(amount) FILTER (WHERE from_address = exit_address), 0) AS d_exit
    FROM s GROUP BY vault_id, week
),
r AS (
    SELECT g.vault_id, g.week,
           CAST(sum(coalesce(d.d_staked, 0)) OVER w AS DECIMAL(38, 6)) AS staked,
           CAST(sum(coalesce(d.d_vault, 0)) OVER w AS DECIMAL(38, 6)) AS vault_held,
           CAST(sum(coalesce(d.d_exit, 0)) OVER w AS DECIMAL(38, 6)) AS exit_held
    FROM grid g LEFT JOIN d ON g.vault_id = d.vault_id AND g.week = d.week
    WINDOW w AS (PARTITION BY g.vault_id ORDER BY g.week)
)
SELECT vault_id, week, staked, vault_held, exit_held, CAST(staked - vault_held - exit_held AS DECIMAL(38, 6)) AS gap
FROM r"""


def _percent(x: str) -> str:
    """The report's percent style in DuckDB: two decimals, one trailing zero dropped, sign kept."""
    return (
        f"CASE WHEN {x} IS NULL OR isnan({x}) THEN 'n/a' ELSE "
        f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END) || regexp_replace(printf('%.2f', abs({x})), '0$', '') || '%' END"
    )


def _compact(x: str) -> str:
    """The report's compact style in DuckDB for amounts with at most six decimals."""
    v = f"CAST({x} AS DOUBLE)"
    plain = f"regexp_replace(regexp_replace(printf('%.6f', {v}), '0+$', ''), '\\.$', '.0')"
    return (
        f"CASE WHEN {x} IS NULL THEN 'n/a' "
        f"WHEN {v} >= 1e9 THEN printf('%.1fB', {v} / 1e9) "
        f"WHEN {v} >= 1e6 THEN printf('%.1fM', {v} / 1e6) "
        f"WHEN {v} >= 1e3 THEN printf('%.1fk', {v} / 1e3) "
        f"ELSE {plain} END"
    )


COMPACT_AMOUNTS = (
    "WITH"
    + _SUPPLY
    + f"""
SELECT label, week, {_compact('net_minted')} AS net_minted_text, {_compact('supply')} AS supply_text FROM sup"""
)

PERCENT_VALUES = (
    "WITH"
    + _SUPPLY
    + ","
    + _STAKING
    + f"""
SELECT 'supply_change' AS kind, label AS name, week, {_percent('supply_change_pct')} AS value_text FROM chg
UNION ALL
SELECT 'staked_change', vault_id, week, {_percent('staked_change_pct')} FROM tbl
UNION ALL
SELECT 'apy', vault_id, week, {_percent('apy_pct')} FROM tbl"""
)

SUPPLY_CHANGE_LINES = (
    "WITH"
    + _SUPPLY
    + f"""
SELECT CAST(row_number() OVER (ORDER BY label COLLATE "binary", week) AS INTEGER) AS pos, label, week,
       label || ': ' || {_percent('supply_change_pct')} AS line
FROM chg WHERE week < (SELECT max(week) FROM chg)"""
)

NET_MINTED_LINES = (
    "WITH"
    + _SUPPLY
    + f""",
lw AS (SELECT max(week) AS w FROM sup),
labels AS (SELECT DISTINCT label FROM sup),
lm AS (
    SELECT l.label, s.label IS NULL AS absent, coalesce(s.net_minted, 0) AS net_minted
    FROM labels l CROSS JOIN lw LEFT JOIN sup s ON s.label = l.label AND s.week = lw.w
)
SELECT CAST(row_number() OVER (ORDER BY label COLLATE "binary") AS INTEGER) AS pos, label,
       label || ': ' || CASE WHEN absent THEN '0' ELSE {_compact('net_minted')} END AS line
FROM lm"""
)
