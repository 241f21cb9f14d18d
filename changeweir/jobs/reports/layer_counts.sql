-- The records in each quality layer, in flow order.
SELECT inline(array(
  ('bronze_raw_customers', 1, bronze AS records),
  ('silver_customers_enriched', 2, enriched AS records),
  ('silver_customers_valid', 3, valid AS records),
  ('silver_customers_quarantine', 4, quarantine AS records),
  ('gold_customer_curated', 5, gold AS records)
)) AS (layer, layer_order, record_count)
FROM (
  SELECT
    (SELECT count(*) FROM IDENTIFIER(:bronze)) AS bronze,
    (SELECT count(*) FROM IDENTIFIER(:enriched)) AS enriched,
    (SELECT count(*) FROM IDENTIFIER(:valid)) AS valid,
    (SELECT count(*) FROM IDENTIFIER(:quarantine)) AS quarantine,
    (SELECT count(*) FROM IDENTIFIER(:gold)) AS gold
)
ORDER BY layer_order
