"""DuckDB SQL equivalents of ``queries.features``."""

from claimlens import schema as S
from claimlens.queries.cleaning_sql import TYPED_CLEANED_CLAIMS
from claimlens.queries.values_sql import FINITE_NUMBERS, is_known_sql

HISTORY = "desynpuf_id, icd9_dgns_cd_1, clm_drg_cd"
FILLED_KEYS = ", ".join(
    f"coalesce({c}, 'Unknown') AS {c}"
    for c in (*S.HISTORY_KEYS, *S.PHYSICIAN_PAIR_KEYS)
)
FINITE_CLAIMS = f"SELECT * REPLACE ({FINITE_NUMBERS}) FROM labelled_claims"
KEYED_CLAIMS = f"SELECT * REPLACE ({FILLED_KEYS}) FROM ({FINITE_CLAIMS})"
_FEATURE_COLUMNS = ", ".join((*S.CONTEXT_COLUMNS, *S.FEATURES))


def _zscore_sql(value: str) -> str:
    return f"""coalesce(
        CASE WHEN clm_drg_cd IS NOT NULL AND min({value}) OVER peers < max({value}) OVER peers
            THEN ({value} - avg({value}) OVER peers) / stddev_samp({value}) OVER peers END, 0)"""


def with_features_sql(claims_query: str) -> str:
    """Build SQL that adds the seven feature columns to a typed claims query."""
    return f"""
WITH compared AS (
    SELECT * REPLACE ({FILLED_KEYS}),
        {_zscore_sql("clm_pmt_amt")} AS payment_zscore_in_drg,
        {_zscore_sql("clm_utlztn_day_cnt")} AS los_zscore_in_drg
    FROM (SELECT * REPLACE ({FINITE_NUMBERS}) FROM ({claims_query}))
    WINDOW peers AS (PARTITION BY clm_drg_cd)
)
SELECT *,
    clm_pmt_amt / if(clm_utlztn_day_cnt < 1, 1, clm_utlztn_day_cnt) AS payment_per_los,
    CASE WHEN prvdr_num IS NOT NULL AND clm_from_dt IS NOT NULL
        THEN count(clm_id) OVER (PARTITION BY prvdr_num, clm_from_dt)
    END AS provider_daily_claim_ct,
    CAST(at_physn_npi = op_physn_npi AS INTEGER) AS same_at_op_physician,
    if(at_physn_npi = op_physn_npi, 0,
        count(clm_id) OVER (PARTITION BY at_physn_npi, op_physn_npi) / nullif(least(
            count(clm_id) OVER (PARTITION BY at_physn_npi),
            count(clm_id) OVER (PARTITION BY op_physn_npi)), 0)) AS physician_pair_concentration,
    if(clm_from_dt IS NULL, 0, count(*) OVER nearby - 1) AS patient_dx_drg_dup_ct
FROM compared
WINDOW nearby AS (
    PARTITION BY {HISTORY} ORDER BY clm_from_dt
    RANGE BETWEEN INTERVAL 5 DAYS PRECEDING AND INTERVAL 5 DAYS FOLLOWING
)
"""


def peer_stats_sql(claims_query: str) -> str:
    """Build SQL that computes DRG peer statistics from a typed claims query."""
    return f"""
SELECT clm_drg_cd, count(*) AS n_rows, count(*) FILTER (clm_pmt_amt = 0) AS n_unpaid,
    avg(clm_pmt_amt) AS payment_mean, stddev_samp(clm_pmt_amt) AS payment_sd,
    avg(clm_utlztn_day_cnt) AS stay_mean, stddev_samp(clm_utlztn_day_cnt) AS stay_sd
FROM (SELECT * REPLACE ({FINITE_NUMBERS}) FROM ({claims_query}))
WHERE clm_drg_cd IS NOT NULL
GROUP BY clm_drg_cd
"""


def physician_pairs_sql(claims_query: str) -> str:
    """Build SQL that computes physician pair counts and concentration from a typed claims query."""
    return f"""
SELECT at_physn_npi, op_physn_npi, count(clm_id) AS pair_claims,
    CAST(sum(pair_claims) OVER (PARTITION BY at_physn_npi) AS BIGINT) AS attending_claims,
    CAST(sum(pair_claims) OVER (PARTITION BY op_physn_npi) AS BIGINT) AS operating_claims,
    if(at_physn_npi = op_physn_npi, 0,
        pair_claims / nullif(least(attending_claims, operating_claims), 0)
    ) AS physician_pair_concentration
FROM (SELECT * REPLACE ({FILLED_KEYS}) FROM ({claims_query}))
GROUP BY at_physn_npi, op_physn_npi
"""


LABELLED_WITH_FEATURES = with_features_sql("FROM labelled_claims")

LABELLED_FEATURES = f"""
SELECT row_id, {_FEATURE_COLUMNS}, is_injected_fraud, fraud_pattern FROM ({LABELLED_WITH_FEATURES})
"""

RAW_CLAIM_FEATURES = (
    f"SELECT {_FEATURE_COLUMNS} FROM ({with_features_sql(TYPED_CLEANED_CLAIMS)})"
)

DRG_PEER_PROFILE = peer_stats_sql("FROM labelled_claims")

PHYSICIAN_PAIRS = physician_pairs_sql("FROM labelled_claims")

ASSIGNED_DRG_ZSCORES = f"""
SELECT row_id, claim.clm_drg_cd, measured.clm_drg_cd IN ('000', 'Unknown') AS excluded,
    if(excluded, 0, payment_zscore_in_drg) AS payment_zscore_in_drg,
    if(excluded, 0, los_zscore_in_drg) AS los_zscore_in_drg
FROM labelled_claims AS claim JOIN ({LABELLED_FEATURES}) AS measured USING (row_id)
"""

DUPLICATE_PAIRS = f"""
WITH claims AS ({KEYED_CLAIMS})
SELECT a.row_id AS row_id_a, b.row_id AS row_id_b,
    CAST(abs(a.clm_from_dt - b.clm_from_dt) AS INTEGER) AS days_apart,
    coalesce(a.clm_id = b.clm_id, false) AS same_claim,
    coalesce(a.prvdr_num = b.prvdr_num, false) AS same_provider
FROM claims AS a JOIN claims AS b USING ({HISTORY})
WHERE a.row_id < b.row_id AND abs(a.clm_from_dt - b.clm_from_dt) <= 5
"""

DUPLICATE_LINKS = f"""
WITH claims AS ({KEYED_CLAIMS})
SELECT own.row_id, earlier.row_id AS earlier_row_id,
    CAST(own.clm_from_dt - earlier.clm_from_dt AS INTEGER) AS days_apart
FROM claims AS own JOIN claims AS earlier USING ({HISTORY})
WHERE days_apart BETWEEN 1 AND 5 OR (days_apart = 0 AND earlier.row_id < own.row_id)
QUALIFY row_number() OVER (PARTITION BY own.row_id ORDER BY days_apart, earlier.row_id) = 1
"""

DUPLICATE_EPISODES = f"""
WITH gaps AS (
    SELECT *,
        clm_from_dt - lag(clm_from_dt) OVER (PARTITION BY {HISTORY} ORDER BY clm_from_dt) AS gap
    FROM ({KEYED_CLAIMS})
    WHERE clm_from_dt IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > 5) OVER (PARTITION BY {HISTORY} ORDER BY clm_from_dt) AS episode
    FROM gaps
)
SELECT {HISTORY}, min(clm_from_dt) AS first_date, max(clm_from_dt) AS last_date, count(*) AS n_rows,
    count(DISTINCT clm_id) AS n_claims, coalesce(sum(clm_pmt_amt), 0) AS total_payment
FROM numbered
GROUP BY {HISTORY}, episode
HAVING count(*) > 1
"""

OVERLAPPING_STAYS = f"""
WITH stays AS (FROM labelled_claims WHERE {is_known_sql("desynpuf_id")} AND {is_known_sql("prvdr_num")})
SELECT own.row_id, desynpuf_id, own.prvdr_num, own.clm_from_dt, own.clm_thru_dt,
    count(*) AS open_stays_elsewhere
FROM stays AS own JOIN stays AS other USING (desynpuf_id)
WHERE own.prvdr_num <> other.prvdr_num
    AND other.clm_from_dt <= own.clm_from_dt AND own.clm_from_dt < other.clm_thru_dt
GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT is_past, unnest({list(S.FEATURES)}) AS feature,
        round(unnest([{", ".join(S.FEATURES)}]), 9) AS value
    FROM (
        SELECT true AS is_past, {_FEATURE_COLUMNS} FROM ({LABELLED_FEATURES})
        UNION ALL
        SELECT false, {_FEATURE_COLUMNS} FROM ({with_features_sql("SELECT DISTINCT * FROM claim_feed")})
    )
), deciles AS (
    SELECT feature, quantile_cont(value, {[i / 10 for i in range(1, 10)]}) FILTER (is_past) AS edges
    FROM cells
    GROUP BY feature
), bins AS (
    SELECT feature, count(*) FILTER (is_past) AS past, count(*) - past AS present,
        greatest(past / sum(past) OVER (PARTITION BY feature), 1e-4) AS p,
        greatest(present / sum(present) OVER (PARTITION BY feature), 1e-4) AS q
    FROM cells JOIN deciles USING (feature)
    GROUP BY feature, value IS NULL, len([edge FOR edge IN edges IF value > edge + 1e-11])
)
SELECT feature, CAST(sum(past) AS BIGINT) AS n_baseline, CAST(sum(present) AS BIGINT) AS n_current,
    CASE WHEN least(n_baseline, n_current) > 0 THEN sum((q - p) * ln(q / p)) END AS stability_index
FROM bins
GROUP BY feature
"""

_LOG_TRANSFORMED_FEATURES = (
    "payment_per_los",
    "provider_daily_claim_ct",
    "patient_dx_drg_dup_ct",
)


def log_transform_sql(features_query: str) -> str:
    """Build SQL that drops rows with null features and log-transforms the skewed features."""
    return f"""
SELECT * REPLACE ({", ".join(f"ln(1 + greatest({c}, 0)) AS {c}" for c in _LOG_TRANSFORMED_FEATURES)})
FROM ({features_query})
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in S.FEATURES)}
"""


def _standardize_sql(value: str) -> str:
    return f"""if(min({value}) OVER () = max({value}) OVER (), 0,
        ({value} - avg({value}) OVER ()) / stddev_pop({value}) OVER ()) AS scaled_{value}"""


SCALED_FEATURES = f"""
SELECT row_id, {", ".join(f"{c} AS log_{c}" for c in _LOG_TRANSFORMED_FEATURES)},
    {", ".join(map(_standardize_sql, S.FEATURES))}
FROM ({log_transform_sql(LABELLED_FEATURES)})
"""

TOP_DAILY_PAYMENTS = f"""
SELECT row_id, payment_per_los, quantile_cont(payment_per_los, 0.95) OVER () AS threshold,
    if(payment_per_los > threshold, 1, 0) AS flagged
FROM ({LABELLED_FEATURES})
"""
