"""Models trained on sales history: clustering, forecasts, recommendations and anomaly detection."""
