"""Published weather measures and the formulas used to derive them."""

from pyspark.sql import Column

# The five measures in every published weather record, in field order.
MEASURES = ("temp_dry", "cloud_cover", "humidity", "wind_dir", "wind_speed")

ZERO_CELSIUS_IN_KELVIN = 273.15


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Convert a temperature from kelvin to degrees Celsius."""
    return kelvin - ZERO_CELSIUS_IN_KELVIN


def total_cloud_cover(low: Column, medium: Column, high: Column) -> Column:
    """Compute total cloud cover in percent, assuming random overlap between layers.

    The formula is nonlinear, so apply it per location before averaging.
    """
    low_medium_cover = low + medium * (1 - low / 100)
    return low_medium_cover + high * (1 - low_medium_cover / 100)
