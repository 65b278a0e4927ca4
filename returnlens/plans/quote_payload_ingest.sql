-- One flat quote message per item of the landed whole-market responses.
WITH docs AS (
  SELECT fetch_id, body::JSON AS j FROM quote_payloads
  WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.titulos') = 'ARRAY'
),
items AS (
  SELECT fetch_id, unnest(json_extract(j, '$.titulos[*]')) AS item,
         generate_subscripts(json_extract(j, '$.titulos[*]'), 1) - 1 AS pos
  FROM docs
),
typed AS (
  SELECT fetch_id, pos,
         CASE WHEN json_type(item, '$.simbolo') = 'VARCHAR' THEN json_extract_string(item, '$.simbolo') END AS name,
         CASE WHEN json_type(item, '$.fecha') = 'VARCHAR' THEN split_part(json_extract_string(item, '$.fecha'), 'T', 1) END AS day_text,
         CASE WHEN json_type(item, '$.ultimoPrecio') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(item, '$.ultimoPrecio') AS DOUBLE) END AS value,
         CASE WHEN json_type(item, '$.descripcion') = 'VARCHAR' THEN json_extract_string(item, '$.descripcion') END AS description
  FROM items
)
SELECT fetch_id, CAST(pos AS INTEGER) AS pos, 'acciones_argentinas' AS key, name,
       CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(day_text AS DATE) END AS date,
       value, description
FROM typed
