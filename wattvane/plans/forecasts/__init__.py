"""Gridded forecasts: the model run catalogue, forecast files, and station and zone values."""
