"""Data sources: tables, topics, web services, ZIP archives and GRIB files."""
