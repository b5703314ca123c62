"""Models trained on stored rates and spans: seasonality, anomaly detection and name templates."""
