"""Models trained on event counts: clustering, forecasting, and change point, anomaly and fault detection."""
