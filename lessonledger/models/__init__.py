"""Models trained on lesson history: revenue forecasting, churn, segmentation and fee estimation."""
