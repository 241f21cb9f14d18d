"""Schemas and record ordering for the daily client extract."""

KEY = "client_id"
INGESTION_DATE_COLUMN = "ingestion_date"

# Ordering used to deduplicate clients that appear more than once in an extract.
RECORD_ORDER = ("updated_at", "client_name", "country", "segment", "balance")

EXTRACT_SCHEMA = (
    "client_id bigint, client_name string, country string, segment string, "
    "balance decimal(16,2), updated_at timestamp_ntz"
)

# Metadata columns added to every ingested row.
INGESTION_METADATA_SCHEMA = (
    f"{INGESTION_DATE_COLUMN} date, ingestion_ts timestamp_ntz, run_id string"
)

# Maps client columns to party columns so that the party rules can validate them.
PARTY_COLUMN_MAPPING = {
    "client_id": "party_key",
    "client_name": "name",
    "updated_at": "source_updated_at",
}
