"""Forecasting models. A fitted model is a table; predictions are column expressions."""
