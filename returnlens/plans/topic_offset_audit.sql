-- Per topic partition: offsets, gaps, re-landed copies, time range and conflicting copies.
WITH allrows AS (
  SELECT * FROM quote_messages UNION ALL SELECT * FROM indicator_messages
),
per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS n, min("timestamp") AS f, max("timestamp") AS l,
         count(DISTINCT (key, value, topic, "partition", "offset", "timestamp", "timestampType")) AS variants
  FROM allrows GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", sum(n) AS rows, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets, sum(n) - count(*) AS relanded,
       timezone('UTC', min(f)) AS first_ts, timezone('UTC', max(l)) AS last_ts,
       count(*) FILTER (WHERE variants > 1) AS conflicting
FROM per_offset GROUP BY topic, "partition"
