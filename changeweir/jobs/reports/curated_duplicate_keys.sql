-- Keys that the curated table holds more than once. A sound table gives no rows.
SELECT party_key, count(*) AS duplicate_count
FROM IDENTIFIER(:gold)
GROUP BY party_key
HAVING duplicate_count > 1
ORDER BY duplicate_count DESC, party_key
