"""Model training and scoring: the wind-power regressor and the load forecaster."""
