WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), m AS (
  SELECT "Region" AS region, string_agg(DISTINCT trim("Person"), ', ' ORDER BY trim("Person")) AS managers
  FROM region_managers WHERE "Person" IS NOT NULL AND "Region" IS NOT NULL
  GROUP BY 1
)
SELECT c.region, count(*)::BIGINT AS lines, coalesce(sum(sales), 0)::DOUBLE AS revenue, any_value(m.managers) AS managers
FROM cur c LEFT JOIN m ON c.region = m.region
WHERE c.region IS NOT NULL
GROUP BY c.region
