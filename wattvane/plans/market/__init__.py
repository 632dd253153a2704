"""Ingestion and analysis of electricity market prices and production forecasts."""
