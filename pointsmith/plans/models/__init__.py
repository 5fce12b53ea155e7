"""Models built on profile metrics: segmentation, similarity, churn, forecasting and uplift."""
