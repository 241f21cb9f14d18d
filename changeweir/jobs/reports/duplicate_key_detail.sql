-- Every raw record of a repeated key, beside the key's counts and time range.
-- A key with over a quarter of a task's share of the records meets its summary by broadcast, so it
-- is not gathered in one task. There are at most four per task. The last sort key spreads ties.
WITH keyed AS (
  SELECT party_key, name, country, source_updated_at, ingested_at, is_deleted
  FROM IDENTIFIER(:bronze)
  WHERE party_key IS NOT NULL
),
repeated AS (
  SELECT
    party_key,
    count(*) AS record_count,
    count(DISTINCT source_updated_at) AS distinct_timestamps,
    min(source_updated_at) AS earliest_update,
    max(source_updated_at) AS latest_update
  FROM keyed
  GROUP BY party_key
  HAVING record_count > 1
),
hottest AS (
  SELECT * FROM repeated
  WHERE record_count > (SELECT sum(record_count) FROM repeated) / (4 * :tasks)
),
detail AS (
  SELECT /*+ BROADCAST(hottest) */ * FROM hottest JOIN keyed USING (party_key)
  UNION ALL
  SELECT *
  FROM repeated
  JOIN (SELECT /*+ BROADCAST(hottest) */ * FROM keyed ANTI JOIN hottest USING (party_key))
    USING (party_key)
)
SELECT *
FROM detail
ORDER BY
  record_count DESC,
  party_key,
  source_updated_at DESC NULLS LAST,
  xxhash64(ingested_at, spark_partition_id())
