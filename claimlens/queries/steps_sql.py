"""DuckDB SQL equivalents of the queries in ``queries.steps``."""

from claimlens import schema as S
from claimlens.queries.cleaning_sql import FILLED_NOMINALS, JUDGED_CLAIMS, NO_PHYSICIAN
from claimlens.queries.features_sql import HISTORY, LABELLED_WITH_FEATURES
from claimlens.queries.mining_sql import BASKETS
from claimlens.queries.profiles_sql import ATTENDING, OPERATING, PHYSICIAN_ROLES

_WORKING_COLUMNS = ", ".join(S.WORKING_COLUMNS)

UNREVERSED_ROWS = f"""
SELECT {_WORKING_COLUMNS} FROM ({JUDGED_CLAIMS}) WHERE reason IS NULL OR reason = 'no_physician'
"""

ROWS_WITH_PHYSICIAN = (
    f"SELECT {_WORKING_COLUMNS} FROM inpatient_claims WHERE NOT ({NO_PHYSICIAN})"
)

FILLED_ROWS = f"""
SELECT {_WORKING_COLUMNS} FROM (SELECT * REPLACE ({FILLED_NOMINALS}) FROM inpatient_claims)
"""

PAYMENT_ZSCORES = (
    f"SELECT row_id, payment_zscore_in_drg FROM ({LABELLED_WITH_FEATURES})"
)

STAY_ZSCORES = f"SELECT row_id, los_zscore_in_drg FROM ({LABELLED_WITH_FEATURES})"

PROVIDER_VELOCITY = f"""
SELECT row_id, clm_id, prvdr_num, clm_from_dt, provider_daily_claim_ct
FROM ({LABELLED_WITH_FEATURES})
"""

PAIR_CONCENTRATION = f"""
SELECT row_id, clm_id, at_physn_npi, op_physn_npi, same_at_op_physician,
    physician_pair_concentration
FROM ({LABELLED_WITH_FEATURES})
"""

DUPLICATE_COUNTS = f"""
SELECT row_id, {HISTORY}, clm_from_dt, patient_dx_drg_dup_ct FROM ({LABELLED_WITH_FEATURES})
"""

CLAIM_BUCKETS = f"SELECT row_id, payment_bucket, los_bucket FROM ({BASKETS})"

KNOWN_PHYSICIANS = f"""
SELECT npi, 'at_physn_npi' AS named_in FROM ({ATTENDING})
UNION ALL SELECT npi, 'op_physn_npi' FROM ({OPERATING})
"""

PHYSICIANS_IN_BOTH_ROLES = f"{ATTENDING} INTERSECT {OPERATING}"

PHYSICIANS_IN_ONE_ROLE = (
    f"SELECT * FROM ({PHYSICIAN_ROLES}) WHERE physician_role <> 'both'"
)
