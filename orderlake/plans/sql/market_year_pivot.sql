WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT market,
       coalesce(sum(sales) FILTER (WHERE year(order_date) = 2019), 0)::DOUBLE AS revenue_2019,
       coalesce(sum(sales) FILTER (WHERE year(order_date) = 2020), 0)::DOUBLE AS revenue_2020,
       coalesce(sum(sales) FILTER (WHERE year(order_date) = 2021), 0)::DOUBLE AS revenue_2021,
       coalesce(sum(sales) FILTER (WHERE year(order_date) = 2022), 0)::DOUBLE AS revenue_2022,
       coalesce(sum(sales) FILTER (WHERE year(order_date) = 2023), 0)::DOUBLE AS revenue_2023,
       coalesce(sum(sales) FILTER (WHERE year(order_date) = 2024), 0)::DOUBLE AS revenue_2024
FROM cur WHERE market IS NOT NULL
GROUP BY market
