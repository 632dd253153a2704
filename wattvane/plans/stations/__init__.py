"""Station selection, spatial matching and validation of the station table."""
