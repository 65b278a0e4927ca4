-- One fact per ticker or series and date, with the issuer version valid on that date.
WITH rec_doc AS (
  SELECT topic, "partition", "offset", "timestamp" AS ts, CASE WHEN json_valid(TRY(decode(value))) THEN TRY(decode(value))::JSON END AS j
  FROM (SELECT * FROM quote_messages UNION ALL BY NAME SELECT * FROM indicator_messages)
),
rec AS (
  SELECT topic, (ts, "partition", "offset") AS seq,
         CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
         CASE WHEN topic = 'empresas' AND json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description') END AS description,
         CASE WHEN json_type(j, '$.date') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(json_extract_string(j, '$.date') AS DATE) END AS date,
         CASE WHEN json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value
  FROM rec_doc
),
daily AS (
  SELECT topic, name, date, arg_max(value, seq) FILTER (WHERE value IS NOT NULL) AS value,
         trim(regexp_replace(lower(nfc_normalize(arg_max(description, seq) FILTER (WHERE description IS NOT NULL))), '\s+', ' ', 'g')) AS own
  FROM rec WHERE name IS NOT NULL AND date IS NOT NULL GROUP BY topic, name, date
),
named AS (
  SELECT topic, name, date, own, lag(own) OVER (PARTITION BY topic, name ORDER BY date) AS previous FROM daily WHERE own IS NOT NULL
),
versions AS (
  SELECT topic, name, date, own, count(*) FILTER (WHERE own IS DISTINCT FROM previous) OVER (PARTITION BY topic, name ORDER BY date) AS version FROM named
),
firsts AS (SELECT topic, name, arg_min(own, date) AS own FROM versions GROUP BY topic, name)
SELECT d.topic, d.name, d.date, d.value, CAST(coalesce(v.version, 1) AS INTEGER) AS version, coalesce(v.own, f.own) AS description_norm
FROM daily d ASOF LEFT JOIN versions v ON v.topic = d.topic AND v.name = d.name AND v.date <= d.date
LEFT JOIN firsts f ON f.topic = d.topic AND f.name = d.name
WHERE d.value IS NOT NULL
