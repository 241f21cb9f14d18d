-- The share of rejected records on each check date that has any, with an alert above 5%.
-- The enriched layer has both counts, so one scan and no join is needed.
SELECT
  *,
  double(round(100BD * rejected_count / enriched_count, 2)) AS rejection_rate_pct,
  rejection_rate_pct > 5 AS alert
FROM (
  SELECT
    date(dq_checked_at) AS check_date,
    count_if(is_quarantined) AS rejected_count,
    count(*) AS enriched_count
  FROM IDENTIFIER(:enriched)
  GROUP BY check_date
)
WHERE rejected_count > 0
ORDER BY check_date DESC
