-- All quarantined records with their reasons, last checked first.
-- The rows of one run share a check time; the second sort key spreads them over many tasks.
SELECT party_key, name, country, dob, source_updated_at, ingested_at, dq_reasons, dq_checked_at
FROM IDENTIFIER(:quarantine)
ORDER BY dq_checked_at DESC, xxhash64(party_key, spark_partition_id())
