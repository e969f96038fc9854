"""Statistical models of the readings: imputation, forecasting and plausibility scoring."""
