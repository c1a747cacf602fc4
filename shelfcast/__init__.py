"""Retail demand forecasting on Spark: predict next month's unit sales per shop and item."""

__version__ = "0.1.0"
