WITH sold AS (SELECT item, count(*) AS baskets FROM basket_items GROUP BY ALL)
SELECT
    source AS product_a, target AS product_b, weight AS pair_orders,
    a.baskets AS orders_a, b.baskets AS orders_b,
    weight / a.baskets AS confidence,
    weight * (SELECT count(DISTINCT basket) FROM basket_items) / (a.baskets * b.baskets) AS lift
FROM product_links JOIN sold AS a ON a.item = source JOIN sold AS b ON b.item = target
WHERE source < target AND weight >= 3
