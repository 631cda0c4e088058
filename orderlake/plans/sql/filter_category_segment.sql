WITH cur AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
)
SELECT row_id, order_date, category, segment FROM cur WHERE order_date >= TIMESTAMP '2021-01-01' AND order_date <= TIMESTAMP '2022-12-31' AND category IN ('Furnishings', 'Kitchen') AND segment IN ('Corporate')
