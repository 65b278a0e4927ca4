-- Per ticker, the price from the newest response listing it with a numeric price.
WITH docs AS (
  SELECT fetch_id, fetched_at, body::JSON AS j FROM quote_payloads
  WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.titulos') = 'ARRAY'
),
items AS (
  SELECT fetch_id, fetched_at, unnest(json_extract(j, '$.titulos[*]')) AS item,
         generate_subscripts(json_extract(j, '$.titulos[*]'), 1) - 1 AS pos
  FROM docs
),
typed AS (
  SELECT fetch_id, fetched_at, pos,
         CASE WHEN json_type(item, '$.simbolo') = 'VARCHAR' THEN json_extract_string(item, '$.simbolo') END AS name,
         CASE WHEN json_type(item, '$.fecha') = 'VARCHAR' THEN split_part(json_extract_string(item, '$.fecha'), 'T', 1) END AS day_text,
         CASE WHEN json_type(item, '$.ultimoPrecio') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(item, '$.ultimoPrecio') AS DOUBLE) END AS value,
         CASE WHEN json_type(item, '$.descripcion') = 'VARCHAR' THEN json_extract_string(item, '$.descripcion') END AS description
  FROM items
),
best AS (
  SELECT name, arg_max((fetch_id, value, day_text, description), (fetched_at, fetch_id, pos)) FILTER (WHERE value IS NOT NULL) AS p
  FROM typed WHERE name IS NOT NULL GROUP BY name
)
SELECT name, p[1] AS fetch_id, p[2] AS value,
       CASE WHEN regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(p[3] AS DATE) END AS trade_date,
       p[4] AS description
FROM best
