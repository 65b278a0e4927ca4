-- Landed responses that cannot feed the producers, with the first failing reason.
WITH quotes AS (
  SELECT 'quotes' AS source, fetch_id, fetched_at,
         CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty'
              WHEN NOT json_valid(body) THEN 'not_json'
              WHEN json_type(body::JSON) <> 'OBJECT' OR coalesce(json_type(body::JSON, '$.titulos'), '') <> 'ARRAY' THEN 'wrong_shape'
         END AS reason
  FROM quote_payloads
),
series AS (
  SELECT 'series' AS source, fetch_id, fetched_at,
         CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty'
              WHEN NOT json_valid(body) THEN 'not_json'
              WHEN json_type(body::JSON) <> 'ARRAY' THEN 'wrong_shape'
         END AS reason
  FROM series_payloads
)
SELECT source, fetch_id, timezone('UTC', fetched_at) AS fetched_at, reason FROM quotes WHERE reason IS NOT NULL
UNION ALL
SELECT source, fetch_id, timezone('UTC', fetched_at) AS fetched_at, reason FROM series WHERE reason IS NOT NULL
