-- The reasons for quarantine, most frequent first. A record counts under each of its reasons.
-- Every quarantined record has exactly one first reason, which gives their number without a
-- second scan.
WITH per_reason AS (
  SELECT reason, count(*) AS violation_count, count_if(position = 0) AS first_reason_count
  FROM (SELECT posexplode(dq_reasons) AS (position, reason) FROM IDENTIFIER(:quarantine))
  GROUP BY reason
)
SELECT
  reason,
  violation_count,
  double(round(100BD * violation_count / sum(first_reason_count) OVER (), 2)) AS pct_of_rejections,
  double(round(100BD * violation_count / sum(violation_count) OVER (), 2)) AS pct_of_violations
FROM per_reason
ORDER BY violation_count DESC, reason
