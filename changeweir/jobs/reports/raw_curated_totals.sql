-- How many of the raw keys the curated rows cover, with alerts for none and for too many.
SELECT
  raw_total_records,
  raw_distinct_keys,
  (SELECT count(*) FROM IDENTIFIER(:gold)) AS curated_total_records,
  raw_distinct_keys - curated_total_records AS missing_keys,
  double(round(try_divide(100BD * curated_total_records, raw_distinct_keys), 2)) AS coverage_pct,
  curated_total_records = 0 AS alert_empty,
  missing_keys < 0 AS alert_inflated
FROM (
  SELECT count(*) AS raw_total_records, count(DISTINCT party_key) AS raw_distinct_keys
  FROM IDENTIFIER(:bronze)
)
