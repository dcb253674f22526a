"""Call record schemas for each stage: raw text, typed and enriched."""

GROUP_COLUMN = "resourcegroupdesc"
OUTCOME_COLUMN = "disposition_desc"

# The 13 fields of a dialer export, in file order, with their parsed types.
CALL_TYPES = {
    "callstartdt": "timestamp_ntz",
    "seqnum": "bigint",
    "callid": "bigint",
    "detectiondt": "timestamp_ntz",
    "answerdt": "timestamp_ntz",
    "wrapenddt": "timestamp_ntz",
    "callinsertdt": "timestamp_ntz",
    "callenddt": "timestamp_ntz",
    "timephonestartingringing": "timestamp_ntz",
    "dialednum": "string",
    "disp_c": "string",
    "disposition_desc": "string",
    "resourcegroupdesc": "string",
}
RECORD_FIELDS = tuple(CALL_TYPES)
TIME_FIELDS = tuple(
    name for name, dtype in CALL_TYPES.items() if dtype == "timestamp_ntz"
)
TEXT_FIELDS = tuple(name for name, dtype in CALL_TYPES.items() if dtype == "string")

# Redials share a call ID, so the key includes the sequence number to identify each attempt.
KEY_FIELDS = ("callid", "seqnum")

# Start and end columns for each duration. Talk time includes after-call work.
DURATIONS = {
    "ring_time_sec": ("timephonestartingringing", "answerdt"),
    "talk_time_sec": ("answerdt", "wrapenddt"),
    "call_duration_sec": ("callstartdt", "callenddt"),
    "wrap_time_sec": ("callenddt", "wrapenddt"),
}

ENRICHED_TYPES = {
    "chave_unica": "string",
    **CALL_TYPES,
    **dict.fromkeys(DURATIONS, "double"),
    "atendida": "tinyint",
    "sla_15s": "tinyint",
    "sla_30s": "tinyint",
    "hora": "int",
    "data": "date",
}
ENRICHED_FIELDS = tuple(ENRICHED_TYPES)

# Placeholders for missing labels and key components.
NO_GROUP = "SEM_GRUPO"
NO_OUTCOME = "SEM_DISPOSITION"
NO_CALLID = "SEM_CALLID"
NO_SEQNUM = "SEM_SEQNUM"

# SLA ring-time thresholds, and the target percentage of answered calls within the first threshold.
SLA_LIMITS_SEC = (15, 30)
SLA_TARGET_PERCENT = 80

# Minimum sample size: rates based on fewer calls are too noisy to flag.
MIN_CALLS_TO_FLAG = 30


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


RAW_SCHEMA = to_ddl(dict.fromkeys(RECORD_FIELDS, "string"))
CALL_SCHEMA = to_ddl(CALL_TYPES)
ENRICHED_SCHEMA = to_ddl(ENRICHED_TYPES)
