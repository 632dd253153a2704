"""Market dataset definitions. A dataset only needs a definition to be fetched and loaded."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, get_args

FieldType = Literal["string", "double", "float"]


@dataclass(frozen=True)
class Field:
    """Mapping from a source JSON field to its target column and storage type."""

    source: str
    column: str
    stored_as: FieldType = "string"
    required: bool = True


@dataclass(frozen=True)
class Dataset:
    """A dataset's schema, key columns and row filter (``keep``, the allowed values per column).

    An invalid definition raises ``ValueError`` on construction, before any data is loaded.
    """

    name: str
    fields: Sequence[Field]
    key: Sequence[str]
    keep: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        required_strings = {
            f.column for f in self.fields if f.required and f.stored_as == "string"
        }
        source_names = {f.source.lower() for f in self.fields}
        checks = {
            "its name is no plain word": not self.name.isidentifier(),
            "a field is declared twice": len(source_names) < len(self.fields),
            "a column is declared twice": len(set(self.columns)) < len(self.fields),
            "a type is unknown": any(
                f.stored_as not in get_args(FieldType) for f in self.fields
            ),
            "its key must be required text columns": not self.key
            or not set(self.key) <= required_strings,
            "its filter names an unknown column": not set(self.keep)
            <= set(self.columns),
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise ValueError(f"dataset {self.name!r}: {'; '.join(errors)}")

    @property
    def columns(self) -> list[str]:
        """The column names, in field order."""
        return [f.column for f in self.fields]


# The price areas of western and eastern Denmark, and the time zone that defines delivery days.
MAIN_AREAS = ("DK1", "DK2")
MARKET_TIME_ZONE = "Europe/Copenhagen"

PRICE_AMOUNTS = ("spot_price_dkk", "spot_price_eur")

PRICES = Dataset(
    name="prices",
    fields=(
        Field("HourUTC", "hour_utc"),
        Field("HourDK", "hour_dk"),
        Field("PriceArea", "price_area"),
        Field("SpotPriceDKK", "spot_price_dkk", "float"),
        Field("SpotPriceEUR", "spot_price_eur", "float"),
    ),
    # The local hour repeats when daylight saving time ends, so it cannot be part of the key.
    key=("hour_utc", "price_area"),
    keep={"price_area": MAIN_AREAS},
)

PRODUCTION = Dataset(
    name="production",
    fields=(
        Field("Minutes5UTC", "minutes5_utc"),
        Field("Minutes5DK", "minutes5_dk"),
        Field("PriceArea", "price_area"),
        Field("ForecastType", "forecast_type"),
        Field("ForecastDayAhead", "forecast_day_ahead", "double", required=False),
        Field("Forecast5Hour", "forecast_5_hour", "double", required=False),
        Field("Forecast1Hour", "forecast_1_hour", "double", required=False),
        Field("ForecastCurrent", "forecast_current", "double", required=False),
        Field("TimestampUTC", "timestamp_utc", required=False),
        Field("TimestampDK", "timestamp_dk", required=False),
    ),
    key=("minutes5_utc", "price_area", "forecast_type"),
)

DATASETS = (PRICES, PRODUCTION)
