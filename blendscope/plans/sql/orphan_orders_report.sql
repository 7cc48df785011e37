WITH o AS (SELECT LOT_NUM, count(*) AS order_rows, count(DISTINCT TRGT_WGHT) AS distinct_weights FROM p2_orders GROUP BY 1),
a AS (SELECT DISTINCT LOT_NUM FROM p2_additions)
SELECT LOT_NUM, 'no additions' AS issue, order_rows, distinct_weights FROM o WHERE LOT_NUM NOT IN (SELECT LOT_NUM FROM a)
UNION ALL
SELECT LOT_NUM, 'no order', 0, 0 FROM a WHERE LOT_NUM NOT IN (SELECT LOT_NUM FROM o)
UNION ALL
SELECT LOT_NUM, 'several orders', order_rows, distinct_weights FROM o WHERE order_rows > 1
