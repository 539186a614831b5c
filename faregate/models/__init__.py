"""Ridership models: station types, trends, forecasts and passenger flows."""
