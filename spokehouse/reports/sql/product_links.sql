-- Every ordered pair of products that share a basket, with the number of such baskets.
SELECT a.item AS source, b.item AS target, count(*) AS weight
FROM basket_items AS a JOIN basket_items AS b USING (basket)
WHERE a.item <> b.item
GROUP BY ALL
