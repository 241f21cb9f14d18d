-- Raw keys against curated rows for each business date of the raw table.
-- Both tables are reduced to one row per date before they meet, so no records are joined.
WITH per_side (update_date, raw_keys, raw_rows, curated_rows) AS (
  SELECT date(source_updated_at), count(DISTINCT party_key), count(*), NULL
  FROM IDENTIFIER(:bronze)
  GROUP BY 1
  UNION ALL
  SELECT date(source_updated_at), NULL, NULL, count(*)
  FROM IDENTIFIER(:gold)
  WHERE source_updated_at IS NOT NULL
  GROUP BY 1
)
SELECT
  update_date,
  sum(raw_keys) AS raw_distinct_keys,
  sum(raw_rows) AS raw_total_records,
  sum(curated_rows) AS curated_count,
  sum(raw_keys) - zeroifnull(sum(curated_rows)) AS delta
FROM per_side
GROUP BY update_date
HAVING raw_total_records > 0
ORDER BY update_date DESC NULLS LAST
