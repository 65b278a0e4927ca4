-- Quotes of landed responses that no record of the share topic holds.
WITH docs AS (
  SELECT fetch_id, fetched_at, body::JSON AS j FROM quote_payloads
  WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.titulos') = 'ARRAY'
),
items AS (
  SELECT fetch_id, fetched_at, unnest(json_extract(j, '$.titulos[*]')) AS item, generate_subscripts(json_extract(j, '$.titulos[*]'), 1) AS pos FROM docs
),
typed AS (
  SELECT fetch_id, fetched_at, pos,
         CASE WHEN json_type(item, '$.simbolo') = 'VARCHAR' THEN json_extract_string(item, '$.simbolo') END AS name,
         CASE WHEN json_type(item, '$.fecha') = 'VARCHAR' THEN split_part(json_extract_string(item, '$.fecha'), 'T', 1) END AS day,
         CASE WHEN json_type(item, '$.ultimoPrecio') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(item, '$.ultimoPrecio') AS DOUBLE) END AS value,
         CASE WHEN json_type(item, '$.descripcion') = 'VARCHAR' THEN json_extract_string(item, '$.descripcion') END AS description
  FROM items
),
quotes AS (
  SELECT name, TRY_CAST(day AS DATE) AS date, value,
         arg_max(description, (fetched_at, fetch_id, pos)) FILTER (WHERE description IS NOT NULL) AS description,
         count(DISTINCT fetch_id) AS fetches, min(fetched_at) AS first_fetched_at
  FROM typed
  WHERE name IS NOT NULL AND value IS NOT NULL AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(day AS DATE) IS NOT NULL
  GROUP BY ALL
),
rec AS (
  SELECT CASE WHEN json_valid(TRY(decode(value))) THEN TRY(decode(value))::JSON END AS j FROM quote_messages
),
held AS (
  SELECT DISTINCT CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
         CASE WHEN json_type(j, '$.date') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(json_extract_string(j, '$.date') AS DATE) END AS date,
         CASE WHEN json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value
  FROM rec
)
SELECT q.name, q.date, q.value, q.description, q.fetches, timezone('UTC', q.first_fetched_at) AS first_fetched_at,
       CASE WHEN EXISTS (SELECT 1 FROM held h WHERE h.name = q.name AND h.date = q.date) THEN 'other_value' ELSE 'no_quote' END AS reason
FROM quotes q WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.name = q.name AND h.date = q.date AND h.value = q.value)
