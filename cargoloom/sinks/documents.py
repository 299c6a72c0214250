"""Document database sink that replicates the raw archive, shipment detail and both aggregate collections."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cargoloom.functions.json_text import row_json
from cargoloom.schemas import MESSAGE_ID

# Key columns that uniquely identify a document in each collection.
DOCUMENT_KEYS = {
    "raw_events": MESSAGE_ID,
    "shipments": MESSAGE_ID,
    "carrier_aggregations": ("updated_at", "shipping_mode"),
    "category_aggregations": ("updated_at", "category_name"),
}


@dataclass(frozen=True)
class DocumentDatabase:
    """A document sink backed by a Spark connector that upserts by _id, such as the MongoDB connector."""

    options: Mapping[str, str] = field(repr=False)
    format: str = "mongodb"

    def load(self, collection: str, df: DataFrame) -> None:
        """Upsert rows as documents. Each _id is derived from the row's key, so loads are idempotent."""
        documents = df.withColumn("_id", row_json(*DOCUMENT_KEYS[collection]))
        documents.write.format(self.format).options(
            **self.options, collection=collection
        ).mode("append").save()
