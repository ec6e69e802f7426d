WITH p AS (
  SELECT credit_union, entity_id, coalesce(foreign_address = 1, false) AS phys,
         upper(trim(CASE WHEN foreign_address = 1 THEN physical_address1 ELSE address1 END)) AS address,
         upper(trim(CASE WHEN foreign_address = 1 THEN physical_city ELSE city END)) AS c,
         upper(trim(CASE WHEN foreign_address = 1 THEN physical_state ELSE state END)) AS s,
         upper(trim(CASE WHEN foreign_address = 1 THEN physical_zip ELSE zip END)) AS z,
         upper(trim(CASE WHEN foreign_address = 1 THEN physical_country ELSE country END)) AS k
  FROM entity
), u AS (
  SELECT credit_union, entity_id, phys, address,
         CASE WHEN c IS NULL OR c = '' THEN 'Unknown' ELSE c END AS city,
         CASE WHEN s IS NULL OR s = '' THEN 'Unknown' ELSE s END AS state,
         CASE WHEN z IS NULL OR z = '' THEN 'Unknown' ELSE z END AS zip,
         CASE WHEN k IS NULL OR k = '' THEN 'Unknown' ELSE k END AS country
  FROM p
)
SELECT credit_union, entity_id, address, city, state, zip, country,
       city || ', ' || state AS city_state,
       CASE WHEN phys THEN 'Physical' ELSE 'Mailing' END AS address_kind
FROM u
