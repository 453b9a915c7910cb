-- The families of stock codes, from the transitive closure of shared descriptions.
WITH RECURSIVE uses AS (
    SELECT stock_code,
           translate(trim(description, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS wording,
           sum(line_total) AS revenue
    FROM staged_lines
    WHERE is_valid_sale
    GROUP BY 1, 2
), links AS (
    SELECT DISTINCT one.stock_code AS source, other.stock_code AS target
    FROM uses AS one JOIN uses AS other USING (wording)
    WHERE wording NOT IN ('', 'UNKNOWN PRODUCT')
), reached(stock_code, member) AS (
    SELECT stock_code, stock_code FROM uses
    UNION
    SELECT target, member FROM reached JOIN links ON source = stock_code WHERE member < target
), families AS (SELECT stock_code, min(member) AS family_code FROM reached GROUP BY 1)
SELECT stock_code, family_code, count(*) OVER family AS family_size, sum(sum(revenue)) OVER family AS family_revenue
FROM families JOIN uses USING (stock_code)
GROUP BY 1, 2
WINDOW family AS (PARTITION BY family_code)
