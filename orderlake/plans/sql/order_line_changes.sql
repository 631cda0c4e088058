WITH d AS (
  SELECT DISTINCT * FROM order_lines
), w AS (
  SELECT row_id, loaded_at, row_number() OVER o AS delivery, sales, lag(sales) OVER o AS previous_sales,
         struct_pack(category, city, country, customer_id, customer_name, discount, market, order_date, order_id,
                     order_priority, postal_code, product_id, product_name, profit, quantity, region, sales, segment,
                     ship_date, ship_mode, shipping_cost, state, sub_category) AS line,
         lag(line) OVER o AS old
  FROM d WINDOW o AS (PARTITION BY row_id ORDER BY loaded_at)
), c AS (
  SELECT *, nullif(concat_ws(',',
    CASE WHEN line.category IS DISTINCT FROM old.category THEN 'category' END,
    CASE WHEN line.city IS DISTINCT FROM old.city THEN 'city' END,
    CASE WHEN line.country IS DISTINCT FROM old.country THEN 'country' END,
    CASE WHEN line.customer_id IS DISTINCT FROM old.customer_id THEN 'customer_id' END,
    CASE WHEN line.customer_name IS DISTINCT FROM old.customer_name THEN 'customer_name' END,
    CASE WHEN line.discount IS DISTINCT FROM old.discount THEN 'discount' END,
    CASE WHEN line.market IS DISTINCT FROM old.market THEN 'market' END,
    CASE WHEN line.order_date IS DISTINCT FROM old.order_date THEN 'order_date' END,
    CASE WHEN line.order_id IS DISTINCT FROM old.order_id THEN 'order_id' END,
    CASE WHEN line.order_priority IS DISTINCT FROM old.order_priority THEN 'order_priority' END,
    CASE WHEN line.postal_code IS DISTINCT FROM old.postal_code THEN 'postal_code' END,
    CASE WHEN line.product_id IS DISTINCT FROM old.product_id THEN 'product_id' END,
    CASE WHEN line.product_name IS DISTINCT FROM old.product_name THEN 'product_name' END,
    CASE WHEN line.profit IS DISTINCT FROM old.profit THEN 'profit' END,
    CASE WHEN line.quantity IS DISTINCT FROM old.quantity THEN 'quantity' END,
    CASE WHEN line.region IS DISTINCT FROM old.region THEN 'region' END,
    CASE WHEN line.sales IS DISTINCT FROM old.sales THEN 'sales' END,
    CASE WHEN line.segment IS DISTINCT FROM old.segment THEN 'segment' END,
    CASE WHEN line.ship_date IS DISTINCT FROM old.ship_date THEN 'ship_date' END,
    CASE WHEN line.ship_mode IS DISTINCT FROM old.ship_mode THEN 'ship_mode' END,
    CASE WHEN line.shipping_cost IS DISTINCT FROM old.shipping_cost THEN 'shipping_cost' END,
    CASE WHEN line.state IS DISTINCT FROM old.state THEN 'state' END,
    CASE WHEN line.sub_category IS DISTINCT FROM old.sub_category THEN 'sub_category' END), '') AS differing
  FROM w
)
SELECT row_id, loaded_at, delivery,
       CASE WHEN delivery = 1 THEN 'new' WHEN differing IS NOT NULL THEN 'corrected' ELSE 'repeated' END AS change,
       CASE WHEN delivery > 1 THEN differing END AS changed_columns, previous_sales, sales
FROM c
