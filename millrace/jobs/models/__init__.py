"""Feature engineering, model training and scoring jobs."""
