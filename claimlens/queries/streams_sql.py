"""DuckDB SQL for the final results of ``queries.streams`` that have no batch query equivalent."""

from claimlens.queries.features_sql import (
    DRG_PEER_PROFILE,
    HISTORY,
    peer_stats_sql,
    physician_pairs_sql,
    with_features_sql,
)
from claimlens.queries.values_sql import FINITE_NUMBERS, blank

MESSAGES = f"SELECT DISTINCT * REPLACE ({FINITE_NUMBERS}) FROM claim_feed"
MESSAGE_FEATURES = with_features_sql(MESSAGES)

_ALL_PHYSICIANS_MISSING = " AND ".join(
    f"({blank(c)} OR {c} = 'Unknown')"
    for c in ("at_physn_npi", "op_physn_npi", "ot_physn_npi")
)

INTAKE_AUDIT = f"""
SELECT received_date, count(*) AS n_deliveries, count(DISTINCT feed_id) AS n_messages,
    count(DISTINCT feed_id) FILTER (clm_pmt_amt < 0 OR nch_prmry_pyr_clm_pd_amt < 0) AS n_negative,
    count(DISTINCT feed_id) FILTER (clm_pmt_amt IS NULL OR clm_utlztn_day_cnt IS NULL)
        AS n_missing_number,
    count(DISTINCT feed_id) FILTER ({_ALL_PHYSICIANS_MISSING}) AS n_no_physician,
    count(DISTINCT feed_id) FILTER (received_date - clm_from_dt > 30) AS n_late
FROM (
    SELECT * REPLACE ({FINITE_NUMBERS}),
        CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_date
    FROM claim_feed
)
GROUP BY received_date
"""

FEED_PROVIDER_VELOCITY = f"""
SELECT DISTINCT prvdr_num, clm_from_dt, provider_daily_claim_ct
FROM ({MESSAGE_FEATURES})
WHERE provider_daily_claim_ct IS NOT NULL
"""

FEED_PHYSICIAN_PAIRS = physician_pairs_sql(MESSAGES)

FEED_PEER_PROFILE = peer_stats_sql(MESSAGES)

DUPLICATE_ALERTS = f"""
SELECT feed_id, {HISTORY}, clm_from_dt, patient_dx_drg_dup_ct
FROM ({MESSAGE_FEATURES})
WHERE patient_dx_drg_dup_ct > 0
"""

PAYMENT_ALERTS = f"""
SELECT feed_id, clm_id, prvdr_num, clm_drg_cd, clm_pmt_amt,
    (clm_pmt_amt - payment_mean) / payment_sd AS payment_zscore_in_drg
FROM ({MESSAGES}) JOIN ({DRG_PEER_PROFILE}) USING (clm_drg_cd)
WHERE payment_sd > 0 AND round(payment_zscore_in_drg, 9) > 3
"""
