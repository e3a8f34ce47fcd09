"""DuckDB SQL equivalents of ``queries.cleaning``."""

from claimlens.queries.values_sql import (
    EXPORT_COLUMNS,
    TYPED_EXPORT_COLUMNS,
    blank,
    number,
)

_NOMINALS = (
    "at_physn_npi",
    "op_physn_npi",
    "ot_physn_npi",
    "admtng_icd9_dgns_cd",
    "clm_drg_cd",
    "icd9_prcdr_cd_1",
)
FILLED_NOMINALS = ", ".join(f"if({blank(c)}, 'Unknown', {c}) AS {c}" for c in _NOMINALS)
NO_PHYSICIAN = (
    f"{blank('at_physn_npi')} AND {blank('op_physn_npi')} AND {blank('ot_physn_npi')}"
)

JUDGED_CLAIMS = f"""
SELECT * EXCLUDE (negative),
    CASE
        WHEN negative THEN 'negative_amount'
        WHEN clm_id IS NOT NULL AND bool_or(negative) OVER (PARTITION BY clm_id)
            THEN 'negative_sibling'
        WHEN {NO_PHYSICIAN} THEN 'no_physician'
    END AS reason
FROM (
    SELECT *, {number("clm_pmt_amt")} < 0 OR {number("nch_prmry_pyr_clm_pd_amt")} < 0 AS negative
    FROM inpatient_claims
)
"""

CLEANED_CLAIMS = f"""
SELECT {EXPORT_COLUMNS}
FROM (SELECT * REPLACE ({FILLED_NOMINALS}) FROM ({JUDGED_CLAIMS}) WHERE reason IS NULL)
"""

TYPED_CLEANED_CLAIMS = f"SELECT {TYPED_EXPORT_COLUMNS} FROM ({CLEANED_CLAIMS})"

RAW_CLAIMS_AUDIT = f"""
SELECT count(*) AS total_rows,
    count(*) FILTER (payment < 0) AS negative_clm_pmt_amt,
    count(*) FILTER (payer < 0) AS negative_nch_prmry_pyr_clm_pd_amt,
    count(*) FILTER (payment IS NULL AND NOT {blank("clm_pmt_amt")}) AS bad_clm_pmt_amt,
    count(*) FILTER (payer IS NULL AND NOT {blank("nch_prmry_pyr_clm_pd_amt")})
        AS bad_nch_prmry_pyr_clm_pd_amt,
    count(*) FILTER (stay IS NULL AND NOT {blank("clm_utlztn_day_cnt")}) AS bad_clm_utlztn_day_cnt
FROM (
    SELECT *, {number("clm_pmt_amt")} AS payment, {number("nch_prmry_pyr_clm_pd_amt")} AS payer,
        {number("clm_utlztn_day_cnt")} AS stay
    FROM inpatient_claims
)
"""

REJECTED_ROWS = f"""
SELECT desynpuf_id, clm_id, segment, prvdr_num, clm_pmt_amt, nch_prmry_pyr_clm_pd_amt,
    at_physn_npi, op_physn_npi, ot_physn_npi, reason
FROM ({JUDGED_CLAIMS})
WHERE reason IS NOT NULL
"""

RECONCILIATION = f"""
SELECT prvdr_num, count(*) AS n_raw,
    count(*) FILTER (reason LIKE 'negative%') AS n_negative,
    count(*) FILTER (reason = 'no_physician') AS n_no_physician,
    count(*) FILTER (reason IS NULL) AS n_kept,
    count(*) FILTER (reason IS NULL AND {blank("at_physn_npi")}) AS n_attending_filled,
    count(*) FILTER (reason IS NULL AND {blank("op_physn_npi")}) AS n_operating_filled,
    count(*) FILTER (reason IS NULL AND {blank("clm_drg_cd")}) AS n_drg_filled
FROM ({JUDGED_CLAIMS})
GROUP BY prvdr_num
"""

REPEATED_CLAIM_IDS = f"""
SELECT clm_id, count(*) AS n_rows, count(DISTINCT claim) AS n_distinct_rows,
    count(DISTINCT segment) FILTER (NOT {blank("segment")}) AS n_segments
FROM inpatient_claims AS claim
WHERE NOT {blank("clm_id")}
GROUP BY clm_id
HAVING count(*) > 1
"""

MONTHLY_TOTALS = f"""
SELECT coalesce(strftime(clm_from_dt, '%Y-%m'), 'undated') AS claim_month, count(*) AS n_rows,
    count(DISTINCT clm_id) AS n_claims, coalesce(sum(clm_pmt_amt), 0) AS total_payment
FROM ({TYPED_CLEANED_CLAIMS})
GROUP BY claim_month
"""

PAYMENT_RANGE_COUNTS = f"""
SELECT
    CASE
        WHEN amount < 5000 THEN 'Under 5000'
        WHEN amount <= 10000 THEN '5000-10000'
        WHEN amount >= 10001 AND amount <= 15000 THEN '10001-15000'
        ELSE 'Over 15000'
    END AS payment_range,
    count(*) AS n
FROM (
    SELECT if(regexp_full_match(clm_pmt_amt, ' *'), 0, {number("clm_pmt_amt")}) AS amount
    FROM ({CLEANED_CLAIMS})
)
GROUP BY payment_range
"""

DIAGNOSIS_FREQUENCY = f"""
SELECT icd9_dgns_cd_1, count(DISTINCT desynpuf_id) AS patient_frequency,
    row_number() OVER (ORDER BY patient_frequency DESC, icd9_dgns_cd_1 NULLS LAST) AS ordinal
FROM ({CLEANED_CLAIMS})
GROUP BY icd9_dgns_cd_1
"""

PROVIDER_CLAIM_COUNTS = f"""
SELECT prvdr_num, count(DISTINCT clm_id) AS claim_count,
    row_number() OVER (ORDER BY claim_count DESC, prvdr_num NULLS LAST) AS ordinal
FROM ({CLEANED_CLAIMS})
GROUP BY prvdr_num
"""
