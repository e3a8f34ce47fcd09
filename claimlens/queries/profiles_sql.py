"""DuckDB SQL equivalents of the queries in ``queries.profiles``."""

from claimlens.queries.features_sql import (
    HISTORY,
    KEYED_CLAIMS,
    LABELLED_FEATURES,
    PHYSICIAN_PAIRS,
)
from claimlens.queries.values_sql import is_known_sql

PAYMENT_BANDS = """
SELECT bucket, ordinal, count(clm_pmt_amt) AS n,
    coalesce(100 * n / nullif(sum(n) OVER (), 0), 0) AS pct
FROM (
    VALUES (1, 'Under 5000', -1, 5000), (2, '5001-10000', 5000, 10000),
        (3, '10001-15000', 10000, 15000), (4, 'Over 15000', 15000, CAST('inf' AS DOUBLE))
) AS bands (ordinal, bucket, above, up_to)
LEFT JOIN labelled_claims ON isfinite(clm_pmt_amt) AND clm_pmt_amt > above AND clm_pmt_amt <= up_to
GROUP BY bucket, ordinal
"""

TOP_PAYMENT_OUTLIERS = f"""
SELECT row_id,
    CAST(row_number() OVER (ORDER BY round(payment_zscore_in_drg, 9) DESC, row_id) AS INTEGER)
        AS ordinal,
    claim.desynpuf_id, claim.clm_id, claim.prvdr_num, claim.clm_drg_cd, measured.clm_pmt_amt,
    payment_zscore_in_drg, measured.clm_drg_cd = '000' AS unassigned_drg
FROM labelled_claims AS claim JOIN ({LABELLED_FEATURES}) AS measured USING (row_id)
QUALIFY ordinal <= 20
"""

PROVIDER_PEAK_DAYS = """
SELECT prvdr_num, count(*) AS active_days, CAST(sum(n) AS BIGINT) AS n_claims,
    max(n) AS peak_claims, first(clm_from_dt ORDER BY n DESC, clm_from_dt) AS peak_date,
    max(n) / avg(n) AS peak_ratio
FROM (
    SELECT prvdr_num, clm_from_dt, count(*) AS n
    FROM labelled_claims
    WHERE prvdr_num IS NOT NULL AND clm_from_dt IS NOT NULL AND clm_id IS NOT NULL
    GROUP BY prvdr_num, clm_from_dt
)
GROUP BY prvdr_num
"""

PROVIDER_PAYMENT_EXCESS = """
SELECT prvdr_num, count(*) AS n_rows, sum(clm_pmt_amt) AS total_payment,
    sum(mean) AS expected_payment,
    coalesce((total_payment - expected_payment) / nullif(sqrt(sum(variance)), 0), 0)
        AS excess_zscore
FROM (
    SELECT *, avg(clm_pmt_amt) OVER peers AS mean, var_samp(clm_pmt_amt) OVER peers AS variance
    FROM labelled_claims
    WHERE isfinite(clm_pmt_amt) AND clm_drg_cd NOT IN ('000', 'Unknown')
    WINDOW peers AS (PARTITION BY clm_drg_cd)
)
GROUP BY prvdr_num
"""

HISTORY_ORDER = f"""
SELECT row_id, {HISTORY}, clm_from_dt,
    row_number() OVER (ORDER BY {HISTORY}, clm_from_dt NULLS LAST, row_id) AS ordinal
FROM ({KEYED_CLAIMS})
"""

ATTENDING = f"SELECT DISTINCT at_physn_npi AS npi FROM labelled_claims WHERE {is_known_sql('npi')}"
OPERATING = f"SELECT DISTINCT op_physn_npi AS npi FROM labelled_claims WHERE {is_known_sql('npi')}"

PHYSICIAN_ROLES = f"""
SELECT npi, 'both' AS physician_role FROM ({ATTENDING} INTERSECT {OPERATING})
UNION ALL SELECT npi, 'attending_only' FROM ({ATTENDING} EXCEPT {OPERATING})
UNION ALL SELECT npi, 'operating_only' FROM ({OPERATING} EXCEPT {ATTENDING})
"""

PHYSICIAN_OVERLAP = f"""
SELECT category, ordinal, count(npi) AS n, coalesce(100 * n / nullif(sum(n) OVER (), 0), 0) AS pct
FROM (
    VALUES (1, 'Common Physicians', 'both'), (2, 'Unique Attending Physicians', 'attending_only'),
        (3, 'Unique Operating Physicians', 'operating_only')
) AS categories (ordinal, category, physician_role)
LEFT JOIN ({PHYSICIAN_ROLES}) USING (physician_role)
GROUP BY category, ordinal
"""

_HAS_DISTINCT_PHYSICIANS = f"{is_known_sql('at_physn_npi')} AND {is_known_sql('op_physn_npi')} AND at_physn_npi <> op_physn_npi"

PHYSICIAN_RINGS = f"""
WITH RECURSIVE exclusive_pairs AS (
    SELECT at_physn_npi AS a, op_physn_npi AS b, pair_claims
    FROM ({PHYSICIAN_PAIRS})
    WHERE {_HAS_DISTINCT_PHYSICIANS} AND pair_claims >= 3 AND physician_pair_concentration >= 0.8
), links AS (
    SELECT a, b FROM exclusive_pairs UNION SELECT b, a FROM exclusive_pairs
), reachable (npi, other) AS (
    SELECT a, a FROM links UNION SELECT npi, b FROM reachable JOIN links ON other = a
), members AS (
    SELECT npi, min(other) AS ring_id, count(*) AS ring_size FROM reachable GROUP BY npi
), totals AS (
    SELECT ring_id, CAST(sum(pair_claims) AS BIGINT) AS ring_claims
    FROM members JOIN exclusive_pairs ON npi = a
    GROUP BY ring_id
)
SELECT npi, ring_id, ring_size, ring_claims FROM members JOIN totals USING (ring_id)
"""

PHYSICIAN_TRIANGLES = f"""
WITH pairs AS (
    SELECT at_physn_npi AS a, op_physn_npi AS b FROM labelled_claims WHERE {_HAS_DISTINCT_PHYSICIANS}
), partners AS (
    SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), closed AS (
    SELECT x.a, count(*) AS n
    FROM partners AS x
    JOIN partners AS y ON x.a = y.a AND x.b < y.b
    JOIN partners AS z ON z.a = x.b AND z.b = y.b
    GROUP BY x.a
)
SELECT a AS npi, count(*) AS n_partners, coalesce(max(n), 0) AS n_triangles,
    if(n_partners > 1, 2 * n_triangles / (n_partners * (n_partners - 1)), 0) AS clustering
FROM partners LEFT JOIN closed USING (a)
GROUP BY a
"""
