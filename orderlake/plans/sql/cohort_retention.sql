WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), a AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
  FROM cur WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), f AS (
  SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1
), s AS (
  SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1
), act AS (
  SELECT f.cohort_month,
         ((year(a.month) * 12 + month(a.month)) - (year(f.cohort_month) * 12 + month(f.cohort_month)))::BIGINT AS months_since,
         count(*)::BIGINT AS active
  FROM a JOIN f USING (customer_id) GROUP BY 1, 2
)
SELECT act.cohort_month, months_since, s.cohort_size::BIGINT AS cohort_size, active,
       active::DOUBLE / s.cohort_size AS retention
FROM act JOIN s USING (cohort_month)
