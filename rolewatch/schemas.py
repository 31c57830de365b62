"""Table schemas and the allowed labels for the model logs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(*bases: StructType, **columns: DataType) -> StructType:
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Canonical posting schema that every source is mapped to.
POSTING = _build_schema(
    source=_STRING,
    source_posting_id=_STRING,
    company=_STRING,
    title=_STRING,
    location=_STRING,
    url=_STRING,
    description=_STRING,
    remote=BooleanType(),
    salary_min=_DOUBLE,
    salary_max=_DOUBLE,
    salary_currency=_STRING,
    posted_at=_TIMESTAMP,
    ingested_at=_TIMESTAMP,
    company_norm=_STRING,
    title_norm=_STRING,
    location_norm=_STRING,
    raw_payload=_STRING,
)

JOB_POSTINGS = _build_schema(_build_schema(row_id=_LONG), POSTING, loaded_at=_TIMESTAMP)

# Ingestion also records each row's source partition and offset, and any fields not yet in the posting schema.
RAW_LOG = _build_schema(
    JOB_POSTINGS,
    msg_partition=_INT,
    msg_offset=_LONG,
    extra_values=MapType(_STRING, _STRING),
)

MESSAGES = _build_schema(
    msg_offset=_LONG,
    msg_partition=_INT,
    published_at=_TIMESTAMP,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

QUARANTINE = _build_schema(MESSAGES, reject_reason=_STRING)

SNAPSHOTS = _build_schema(
    snapshot_id=_STRING,
    posting_key=_STRING,
    listing_id=_STRING,
    source=_STRING,
    source_posting_id=_STRING,
    company=_STRING,
    title=_STRING,
    location=_STRING,
    url=_STRING,
    remote=BooleanType(),
    salary_min=_DOUBLE,
    salary_max=_DOUBLE,
    salary_currency=_STRING,
    posted_at=_TIMESTAMP_NTZ,
    ingested_at=_TIMESTAMP_NTZ,
    description=_STRING,
)

MONTHLY_STATES = _build_schema(
    build_month=DateType(),
    posting_key=_STRING,
    title=_STRING,
    url=_STRING,
    salary_min=_DOUBLE,
    salary_max=_DOUBLE,
    first_seen=_TIMESTAMP_NTZ,
    last_seen=_TIMESTAMP_NTZ,
    n_snapshots=_LONG,
    repost_count=_LONG,
    days_span=_INT,
    is_active=BooleanType(),
    ghost_suspected=BooleanType(),
    change=_STRING,
)

SEARCH_RESPONSES = _build_schema(
    response_id=_LONG,
    run_id=_LONG,
    source=_STRING,
    polled_at=_TIMESTAMP,
    keyword=_STRING,
    page=_INT,
    status=_INT,
    body=_STRING,
)

BOARD_RESPONSES = _build_schema(
    response_id=_LONG,
    ats=_STRING,
    slug=_STRING,
    polled_at=_TIMESTAMP,
    status=_INT,
    body=_STRING,
)

COMPANY_BOARDS = _build_schema(board_id=_LONG, name=_STRING, ats=_STRING, slug=_STRING)

SKILL_ALIASES = _build_schema(alias=_STRING, canonical=_STRING)

CANDIDATE_PROFILES = _build_schema(
    profile_id=_LONG,
    target_titles=_STRING_ARRAY,
    core_stack=_STRING_ARRAY,
    experience_years=_INT,
    seniority=_STRING_ARRAY,
    salary_floor_usd=_INT,
    locations=_STRING_ARRAY,
    remote_preference=_STRING,
    dealbreakers=_STRING_ARRAY,
)

EXTRACTION = _build_schema(
    skills=_STRING_ARRAY,
    seniority=_STRING,
    remote_type=_STRING,
    role_category=_STRING,
    min_years_experience=_INT,
)
ENRICHMENT_LOG = _build_schema(
    _build_schema(posting_key=_STRING), EXTRACTION, extracted_at=_TIMESTAMP_NTZ
)

FIT = _build_schema(fit_score=_INT, verdict=_STRING, reason=_STRING)
FIT_LOG = _build_schema(
    _build_schema(posting_key=_STRING), FIT, scored_at=_TIMESTAMP_NTZ
)

MODEL_CALLS = _build_schema(
    posting_key=_STRING,
    prompt_digest=_STRING,
    attempts=_INT,
    reply=_STRING,
    error=_STRING,
    outcome=_STRING,
    waited_ms=_LONG,
)

FAILED_ROLES = _build_schema(posting_key=_STRING)

CHECK_RESULTS = _build_schema(
    relation=_STRING,
    column_name=_STRING,
    check_name=_STRING,
    row_count=_LONG,
    violations=_LONG,
    passed=BooleanType(),
)

INPUT_TABLES = {
    "job_postings": JOB_POSTINGS,
    "posting_messages": MESSAGES,
    "search_responses": SEARCH_RESPONSES,
    "board_responses": BOARD_RESPONSES,
    "company_boards": COMPANY_BOARDS,
    "job_enrichment": ENRICHMENT_LOG,
    "job_fit": FIT_LOG,
    "skill_aliases": SKILL_ALIASES,
    "candidate_profiles": CANDIDATE_PROFILES,
}

# Allowed labels for extraction and scoring results. Only the target categories are scored.
SENIORITIES = ("junior", "mid", "senior", "staff", "lead", "manager", "unknown")
REMOTE_TYPES = ("remote", "hybrid", "onsite", "unknown")
TARGET_CATEGORIES = (
    "Analytics Engineer",
    "Data Engineer",
    "Data Analyst",
    "BI",
    "Data Scientist",
    "ML Engineer",
)
ROLE_CATEGORIES = (*TARGET_CATEGORIES, "Other")
VERDICTS = ("strong", "possible", "weak")
FIT_SCORE_RANGE = (0, 100)
