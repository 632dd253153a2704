"""Weather-based price modelling: feature tables, regression models and weather regimes."""
