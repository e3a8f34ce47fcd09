"""DuckDB SQL equivalents of the exactly reproducible queries in ``queries.validation``."""

from claimlens import schema as S
from claimlens.queries.detection_sql import ECOD_SCORES
from claimlens.queries.features_sql import LABELLED_FEATURES

SINGLE_FEATURE_VALIDATION = f"""
WITH cells AS (
    SELECT is_injected_fraud, fraud_pattern, unnest({list(S.FEATURES)}) AS feature,
        round(unnest([{", ".join(S.FEATURES)}]), 9) AS value
    FROM ({LABELLED_FEATURES})
), flags AS (
    SELECT *, value > quantile_cont(value, 0.95) OVER (PARTITION BY feature) AS flagged FROM cells
), totals AS (
    SELECT *, count(*) FILTER (flagged) OVER (PARTITION BY feature) AS n_flagged FROM flags
)
SELECT feature, fraud_pattern, n_flagged, count(*) AS n_positive, count(*) FILTER (flagged) AS tp,
    tp / n_positive AS recall, coalesce(tp / nullif(n_flagged, 0), 0) AS share_of_flags
FROM totals
WHERE is_injected_fraud = 1 AND fraud_pattern IS NOT NULL
GROUP BY feature, fraud_pattern, n_flagged
"""

CONTAMINATION_SWEEP = f"""
WITH scored AS MATERIALIZED (
    SELECT ecod_score, is_injected_fraud = 1 AS positive
    FROM ({ECOD_SCORES}) JOIN labelled_claims USING (row_id)
), thresholds AS (
    SELECT CAST(unnest(range(90, 100)) AS INTEGER) AS flag_percentile,
        unnest(quantile_cont(ecod_score, {[p / 100 for p in range(90, 100)]})) AS threshold,
        count(*) FILTER (positive) AS n_positive
    FROM scored
)
SELECT flag_percentile, threshold, count(ecod_score) AS n_flagged, count(*) FILTER (positive) AS tp,
    coalesce(tp / nullif(n_flagged, 0), 0) AS precision,
    coalesce(tp / nullif(n_positive, 0), 0) AS recall,
    coalesce(2 * tp / nullif(n_flagged + n_positive, 0), 0) AS f1
FROM thresholds LEFT JOIN scored ON ecod_score > threshold
GROUP BY flag_percentile, threshold, n_positive
"""
