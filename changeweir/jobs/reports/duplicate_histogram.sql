-- How many keys have one raw record, two, and so on. All null keys form one key.
SELECT records_per_key, count(*) AS num_keys, count(*) * records_per_key AS total_records
FROM (SELECT count(*) AS records_per_key FROM IDENTIFIER(:bronze) GROUP BY party_key)
GROUP BY records_per_key
ORDER BY records_per_key
