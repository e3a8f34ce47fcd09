"""Exact DuckDB SQL equivalents of ``queries.detection``.

Only ECOD is covered, since the other detectors require model fitting.
"""

from claimlens import schema as S
from claimlens.queries.features_sql import LABELLED_FEATURES, log_transform_sql


def _terms(features_query: str) -> str:
    return f"""
WITH cells AS (
    SELECT row_id, unnest(range({len(S.FEATURES)})) AS place, unnest({list(S.FEATURES)}) AS feature,
        round(unnest([{", ".join(S.FEATURES)}]), 9) AS value
    FROM ({log_transform_sql(features_query)})
), shapes AS (
    SELECT feature, abs(avg(centred ** 3)) < 1e-12 * avg(centred ** 2) ** 1.5 AS is_symmetric
    FROM (SELECT feature, value - avg(value) OVER (PARTITION BY feature) AS centred FROM cells)
    GROUP BY feature
)
SELECT row_id, place, feature,
    -ln(cume_dist() OVER (PARTITION BY feature ORDER BY value)) AS low,
    -ln(cume_dist() OVER (PARTITION BY feature ORDER BY value DESC)) AS high,
    if(is_symmetric, low + high, greatest(low, high)) AS term
FROM cells JOIN shapes USING (feature)
"""


def ecod_scores(features_query: str) -> str:
    """Build SQL for the ECOD score and flag of each ``row_id`` in a features query."""
    return f"""
SELECT row_id, ecod_score,
    if(ecod_score > quantile_cont(ecod_score, 0.95) OVER (), 1, 0) AS ecod_is_fraud
FROM ({features_query})
LEFT JOIN (
    SELECT row_id, sum(term ORDER BY place) AS ecod_score FROM ({_terms(features_query)}) GROUP BY row_id
) USING (row_id)
"""


ECOD_SCORES = ecod_scores(LABELLED_FEATURES)

ECOD_FLAG_REASONS = f"""
SELECT row_id, ecod_score, feature AS top_feature, if(low > high, 'low', 'high') AS tail,
    term AS top_term, term / ecod_score AS top_share
FROM ({ECOD_SCORES}) JOIN ({_terms(LABELLED_FEATURES)}) USING (row_id)
WHERE ecod_is_fraud = 1
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY term DESC, place) = 1
"""
