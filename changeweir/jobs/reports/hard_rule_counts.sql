-- The raw records that break each pre-ingestion rule, all counted in one scan.
WITH counts AS (
  SELECT
    count_if(party_key IS NULL) AS party_key_null,
    count_if(source_updated_at IS NULL) AS source_updated_at_null,
    count_if(ingested_at < source_updated_at) AS ingested_before_source,
    count_if(country NOT IN ('US', 'IN', 'UK', 'CA')) AS invalid_country,
    count_if(dob RLIKE r'\A\d{4}-\d{2}-\d{2}\z' AND try_cast(dob AS DATE) > :today) AS dob_future
  FROM IDENTIFIER(:bronze)
)
SELECT violation, violation_count
FROM counts
UNPIVOT (
  violation_count FOR violation IN (
    party_key_null, source_updated_at_null, ingested_before_source, invalid_country, dob_future
  )
)
ORDER BY violation_count DESC, violation
