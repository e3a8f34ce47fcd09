"""Column names and declared types of the claim tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PATIENT = "desynpuf_id"
CLAIM_ID = "clm_id"
SEGMENT = "segment"
PROVIDER = "prvdr_num"
START_DATE = "clm_from_dt"
END_DATE = "clm_thru_dt"
PAYMENT = "clm_pmt_amt"
PRIMARY_PAYER_AMOUNT = "nch_prmry_pyr_clm_pd_amt"
ATTENDING = "at_physn_npi"
OPERATING = "op_physn_npi"
OTHER_PHYSICIAN = "ot_physn_npi"
LENGTH_OF_STAY = "clm_utlztn_day_cnt"
DRG = "clm_drg_cd"
ADMITTING_DIAGNOSIS = "admtng_icd9_dgns_cd"
DIAGNOSIS = "icd9_dgns_cd_1"
PROCEDURE = "icd9_prcdr_cd_1"

ROW_ID = "row_id"
FEED_ID = "feed_id"
RECEIVED_AT = "received_at"
LABEL = "is_injected_fraud"
PATTERN = "fraud_pattern"
SOURCE = "source"
SOURCE_ID = "source_id"

PAYMENT_ZSCORE = "payment_zscore_in_drg"
LOS_ZSCORE = "los_zscore_in_drg"
DAILY_PAYMENT = "payment_per_los"
VELOCITY = "provider_daily_claim_ct"
SAME_PHYSICIAN = "same_at_op_physician"
CONCENTRATION = "physician_pair_concentration"
DUPLICATE_COUNT = "patient_dx_drg_dup_ct"
RING_SIZE = "ring_size"
VOTE_COUNT = "model_agreement_count"

# Placeholders for a missing ID or code, and for claims that were never assigned a DRG.
UNKNOWN = "Unknown"
UNASSIGNED_DRG = "000"

# Placeholder DRG values that do not form valid peer groups.
UNGROUPED_DRGS = (UNASSIGNED_DRG, UNKNOWN)

AMOUNT_COLUMNS = (PAYMENT, PRIMARY_PAYER_AMOUNT)
NUMERIC_COLUMNS = (*AMOUNT_COLUMNS, LENGTH_OF_STAY)
DATE_COLUMNS = (START_DATE, END_DATE)
PHYSICIAN_COLUMNS = (ATTENDING, OPERATING, OTHER_PHYSICIAN)
LABEL_COLUMNS = (LABEL, PATTERN)

PHYSICIAN_PAIR_KEYS = (ATTENDING, OPERATING)
PROVIDER_DAY_KEYS = (PROVIDER, START_DATE)
HISTORY_KEYS = (PATIENT, DIAGNOSIS, DRG)
HISTORY_DAY_KEYS = (*HISTORY_KEYS, START_DATE)

# Keys that uniquely identify a row: its export row ID, its file position or its source.
POSITION_KEYS = ("file_name", "line_no")
SOURCE_KEYS = (SOURCE, SOURCE_ID)
ROW_KEYS = (ROW_ID, *POSITION_KEYS, *SOURCE_KEYS)

# The raw columns that preprocessing keeps, in table order.
WORKING_COLUMNS = (
    PATIENT,
    CLAIM_ID,
    SEGMENT,
    START_DATE,
    END_DATE,
    PROVIDER,
    PAYMENT,
    PRIMARY_PAYER_AMOUNT,
    *PHYSICIAN_COLUMNS,
    "clm_admsn_dt",
    ADMITTING_DIAGNOSIS,
    "clm_pass_thru_per_diem_amt",
    "nch_bene_ip_ddctbl_amt",
    "nch_bene_pta_coinsrnc_lblty_am",
    "nch_bene_blood_ddctbl_lblty_am",
    LENGTH_OF_STAY,
    "nch_bene_dschrg_dt",
    DRG,
    DIAGNOSIS,
    PROCEDURE,
)

# The fields of an export file, in file order.
EXPORT_COLUMNS = (
    PATIENT,
    CLAIM_ID,
    PROVIDER,
    *DATE_COLUMNS,
    *AMOUNT_COLUMNS,
    *PHYSICIAN_COLUMNS,
    LENGTH_OF_STAY,
    DRG,
    ADMITTING_DIAGNOSIS,
    DIAGNOSIS,
    PROCEDURE,
)

# Feature table columns: claim context for investigators, followed by the seven features.
CONTEXT_COLUMNS = (
    PATIENT,
    CLAIM_ID,
    PROVIDER,
    ATTENDING,
    OPERATING,
    DRG,
    PAYMENT,
    LENGTH_OF_STAY,
)
FEATURES = (
    PAYMENT_ZSCORE,
    LOS_ZSCORE,
    DAILY_PAYMENT,
    VELOCITY,
    SAME_PHYSICIAN,
    CONCENTRATION,
    DUPLICATE_COUNT,
)

DETECTORS = ("isolation_forest", "cblof", "ecod", "ocsvm")
SCORES = {detector: f"{detector}_score" for detector in DETECTORS}
FLAGS = {detector: f"{detector}_is_fraud" for detector in DETECTORS}

RULE_SIDES = ("antecedents", "consequents")
RULE_METRICS = (
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "leverage",
    "conviction",
)
QUALITY_METRICS = ("precision", "recall", "f1")

# Unlisted columns default to strings, so IDs and codes keep their leading zeros.
COLUMN_TYPES: dict[str, DataType] = {
    RECEIVED_AT: TimestampType(),
    **dict.fromkeys(DATE_COLUMNS, DateType()),
    **dict.fromkeys((ROW_ID, FEED_ID, SOURCE_ID, "line_no", "ordinal"), LongType()),
    **dict.fromkeys((VELOCITY, DUPLICATE_COUNT, RING_SIZE), LongType()),
    **dict.fromkeys(
        (SEGMENT, LABEL, SAME_PHYSICIAN, VOTE_COUNT, *FLAGS.values()), IntegerType()
    ),
    **dict.fromkeys(
        (PAYMENT_ZSCORE, LOS_ZSCORE, DAILY_PAYMENT, CONCENTRATION), DoubleType()
    ),
    **dict.fromkeys(
        (*NUMERIC_COLUMNS, *SCORES.values(), *RULE_METRICS, *QUALITY_METRICS),
        DoubleType(),
    ),
}


def declared_schema(columns: Iterable[str]) -> StructType:
    """Build a schema for the given columns using their declared types."""
    return StructType(
        [StructField(c, COLUMN_TYPES.get(c, StringType())) for c in columns]
    )


def string_schema(columns: Iterable[str]) -> StructType:
    """Build an all-string schema for the given columns."""
    return StructType([StructField(c, StringType()) for c in columns])


RAW_CLAIMS_SCHEMA = string_schema(WORKING_COLUMNS)
LABELLED_CLAIMS_SCHEMA = declared_schema((ROW_ID, *EXPORT_COLUMNS, *LABEL_COLUMNS))
FEED_SCHEMA = declared_schema((FEED_ID, RECEIVED_AT, SEGMENT, *EXPORT_COLUMNS))
EXPORT_LINES_SCHEMA = declared_schema(("file_name", "line_no", "line"))


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise a ``ValueError`` listing the columns missing from ``table_name``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")
    return df


def present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the optional ``columns`` that exist in ``df``."""
    return [column for column in columns if column in df.columns]
