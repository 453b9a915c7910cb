-- Recency, frequency and value scores of the registered customers.
WITH scored AS (
    SELECT customer_key, last_purchase_date::DATE AS last_purchase_day, frequency, monetary_value,
           (1 + 5 * (rank() OVER (ORDER BY last_purchase_day) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary_value) - 1) // count(*) OVER ())::INT AS m_score
    FROM {{mart_customer_segments}}
)
SELECT * EXCLUDE (points),
       CASE WHEN points >= 13 THEN 'Champions' WHEN points >= 10 THEN 'Loyal' WHEN points >= 8 THEN 'Potential'
            WHEN points >= 5 THEN 'At Risk' ELSE 'Lost' END AS segment
FROM (SELECT *, r_score + f_score + m_score AS points FROM scored)
