"""The registered Avro formats of the topics that jobs both write and read."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattvane.functions.avro import from_framed_avro, to_framed_avro
from wattvane.options import JobOptions


@dataclass(frozen=True)
class FramedFormat:
    """Framed Avro format of a topic's message values. ``fields`` is the schema in Spark DDL."""

    topic: str
    schema_id: int
    fields: str

    def as_registered(self, options: JobOptions) -> "FramedFormat":
        """Return a copy using the topic's schema ID from ``options``, if one is configured."""
        return replace(
            self, schema_id=options.schema_ids.get(self.topic, self.schema_id)
        )

    def encode(self, record: Column) -> Column:
        """Encode a struct in schema field order as framed Avro, or null if any field is null."""
        return to_framed_avro(
            record.cast(StructType.fromDDL(self.fields)), self.schema_id
        )

    def decode(self, value_col: str) -> Column:
        """Decode a binary column, returning null unless the value is exactly one valid record.

        Raises ``TypeError`` before reading any data if ``fields`` is not a valid record schema.
        """
        return from_framed_avro(
            F.col(value_col), self.schema_id, StructType.fromDDL(self.fields)
        )


PRICE_RECORDS = FramedFormat(
    topic="price_records",
    schema_id=1,
    fields="""HourUTC STRING, HourDK STRING, PriceArea STRING,
        SpotPriceDKK FLOAT, SpotPriceEUR FLOAT""",
)

FORECAST_URLS = FramedFormat(
    topic="forecast_urls",
    schema_id=2,
    fields="""url STRING, bbox ARRAY<DOUBLE>,
        properties STRUCT<created STRING, datetime STRING, modelRun STRING>""",
)
