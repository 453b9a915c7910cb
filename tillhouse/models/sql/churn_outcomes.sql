-- The customers to be scored for churn, with what they then did.
SELECT customer_key, recency_days, churned FROM {{churn_feature_table}}
