"""Machine learning models: customer segmentation, churn, forecasting, recommendations and anomaly detection.

A fitted model is stored as a warehouse table, and scoring is a column expression built from it.
"""
