WITH members AS (
    SELECT *, (SELECT count(DISTINCT basket) FROM basket_items) AS n FROM basket_items
), twos AS (
    SELECT basket, n, [a.item, b.item] AS products
    FROM members AS a JOIN members AS b USING (basket, n)
    WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY products) >= greatest(5, n / 10000)
), threes AS (
    SELECT basket, n, twos.products || [item] AS products FROM twos JOIN members USING (basket, n)
    WHERE twos.products[-1] < item
    QUALIFY count(*) OVER (PARTITION BY twos.products, item) >= greatest(5, n / 10000)
), fours AS (
    SELECT basket, n, threes.products || [item] AS products
    FROM threes JOIN members USING (basket, n)
    WHERE threes.products[-1] < item
    QUALIFY count(*) OVER (PARTITION BY threes.products, item) >= greatest(5, n / 10000)
)
SELECT products, len(products)::INT AS bundle_size, count(*) AS order_count, count(*) / n AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY products, n
