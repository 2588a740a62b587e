"""Raw file schemas and code labels for the yellow and green taxi services."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

UNKNOWN = "Unknown"

# Labels for the meters' numeric codes, keyed by raw column name.
CODE_LABELS = {
    "ratecodeid": {
        1: "Standard Rate",
        2: "JFK",
        3: "Newark",
        4: "Nassau or Westchester",
        5: "Negotiated Fare",
        6: "Group Ride",
    },
    "payment_type": {
        1: "Credit Card",
        2: "Cash",
        3: "No Charge",
        4: "Dispute",
        5: "Unknown",
        6: "Voided Trip",
    },
    "trip_type": {1: "Street-hail", 2: "Dispatch"},
}


class RawField(NamedTuple):
    """A raw column with its usual source type and the target type it is always cast to."""

    name: str
    usual_type: str
    target_type: str


@dataclass(frozen=True)
class Service:
    """The file schema of a taxi service. ``implied`` holds defaults for columns its meters do not record."""

    name: str
    pickup: str
    dropoff: str
    fields: tuple[RawField, ...] = field(repr=False)
    implied: Mapping[str, str | float] = field(repr=False, compare=False)

    @property
    def slug(self) -> str:
        """The lowercase service name used in table and directory names."""
        return self.name.lower()

    @property
    def dataset(self) -> str:
        """The name of the directory containing the service's monthly partitions."""
        return f"{self.slug}_tripdata"

    @property
    def raw_schema(self) -> str:
        """The usual schema of a source file, as a DDL string."""
        return ", ".join(
            [
                "file_date date",
                *(f"{column.name} {column.usual_type}" for column in self.fields),
            ]
        )


YELLOW = Service(
    name="Yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    fields=(
        RawField("vendorid", "bigint", "int"),
        RawField("tpep_pickup_datetime", "timestamp_ntz", "timestamp_ntz"),
        RawField("tpep_dropoff_datetime", "timestamp_ntz", "timestamp_ntz"),
        RawField("passenger_count", "double", "int"),
        RawField("trip_distance", "double", "float"),
        RawField("ratecodeid", "double", "int"),
        RawField("store_and_fwd_flag", "string", "string"),
        RawField("pulocationid", "bigint", "int"),
        RawField("dolocationid", "bigint", "int"),
        RawField("payment_type", "bigint", "int"),
        RawField("fare_amount", "double", "float"),
        RawField("extra", "double", "float"),
        RawField("mta_tax", "double", "float"),
        RawField("tip_amount", "double", "float"),
        RawField("tolls_amount", "double", "float"),
        RawField("improvement_surcharge", "double", "float"),
        RawField("total_amount", "double", "float"),
        RawField("congestion_surcharge", "double", "float"),
        RawField("airport_fee", "double", "float"),
    ),
    implied={"trip_type": "Street-hail", "ehail_fee": 0.0},
)

GREEN = Service(
    name="Green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    fields=(
        RawField("vendorid", "bigint", "int"),
        RawField("lpep_pickup_datetime", "timestamp_ntz", "timestamp_ntz"),
        RawField("lpep_dropoff_datetime", "timestamp_ntz", "timestamp_ntz"),
        RawField("store_and_fwd_flag", "string", "string"),
        RawField("ratecodeid", "double", "int"),
        RawField("pulocationid", "bigint", "int"),
        RawField("dolocationid", "bigint", "int"),
        RawField("passenger_count", "double", "int"),
        RawField("trip_distance", "double", "float"),
        RawField("fare_amount", "double", "float"),
        RawField("extra", "double", "float"),
        RawField("mta_tax", "double", "float"),
        RawField("tip_amount", "double", "float"),
        RawField("tolls_amount", "double", "float"),
        RawField("ehail_fee", "double", "float"),
        RawField("improvement_surcharge", "double", "float"),
        RawField("total_amount", "double", "float"),
        RawField("payment_type", "double", "int"),
        RawField("trip_type", "double", "int"),
        RawField("congestion_surcharge", "double", "float"),
    ),
    implied={"airport_fee": 0.0},
)

SERVICES = (YELLOW, GREEN)
