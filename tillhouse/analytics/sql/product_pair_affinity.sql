-- The pairs of products on at least three invoices, by brute force.
WITH items AS (SELECT *, count(*) OVER (PARTITION BY code) AS baskets FROM {{basket_items}})
SELECT a.code AS code_a, b.code AS code_b, count(*) AS pair_baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) / a.baskets AS confidence,
       count(*) * (SELECT count(DISTINCT invoice_no) FROM items) / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b ON a.invoice_no = b.invoice_no AND a.code < b.code
GROUP BY a.code, b.code, a.baskets, b.baskets
HAVING count(*) >= 3
