"""Forecasting models and the Spark jobs that fit them."""
