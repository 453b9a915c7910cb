-- The sets of two to four products on at least 0.2% of the invoices and on at least three.
WITH items AS (SELECT *, count(DISTINCT invoice_no) OVER () AS baskets FROM {{basket_items}}),
ones AS (
    SELECT *, [code] AS codes FROM items QUALIFY count(*) OVER (PARTITION BY code) >= greatest(3, baskets * 0.002)
), twos AS (
    SELECT items.*, smaller.codes || [items.code] AS codes
    FROM ones AS smaller JOIN items ON items.invoice_no = smaller.invoice_no AND items.code > smaller.code
    QUALIFY count(*) OVER (PARTITION BY smaller.codes, items.code) >= greatest(3, items.baskets * 0.002)
), threes AS (
    SELECT items.*, smaller.codes || [items.code] AS codes
    FROM twos AS smaller JOIN items ON items.invoice_no = smaller.invoice_no AND items.code > smaller.code
    QUALIFY count(*) OVER (PARTITION BY smaller.codes, items.code) >= greatest(3, items.baskets * 0.002)
), fours AS (
    SELECT items.*, smaller.codes || [items.code] AS codes
    FROM threes AS smaller JOIN items ON items.invoice_no = smaller.invoice_no AND items.code > smaller.code
    QUALIFY count(*) OVER (PARTITION BY smaller.codes, items.code) >= greatest(3, items.baskets * 0.002)
)
SELECT array_to_string(codes, '|') AS product_set, len(codes)::INT AS set_size, count(*) AS basket_count,
       count(*) / baskets AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY codes, baskets
