-- The verdict on each purchase month of the orders.
WITH sliced AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, order_status,
           count(*) OVER (PARTITION BY purchase_month, order_id) AS copies
    FROM shop_orders
),
slices AS (
    SELECT purchase_month, count(*) AS source_rows,
           count(*) FILTER (WHERE copies > 1) AS duplicate_rows,
           count(*) FILTER (WHERE order_status NOT IN
               ('delivered', 'invoiced', 'shipped', 'processing', 'unavailable', 'canceled',
                'created', 'approved')
           ) AS invalid_status_rows
    FROM sliced
    GROUP BY purchase_month
)
SELECT *, if(duplicate_rows + invalid_status_rows = 0, 'promoted', 'rejected') AS outcome,
       if(outcome = 'promoted', source_rows, 0) AS staged_rows
FROM slices
