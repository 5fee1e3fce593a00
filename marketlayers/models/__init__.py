"""Models trained on historical data, with feature engineering, fitting and scoring in Spark."""
