"""Station observations: raw poll responses, the stored time series and yearly archives."""
