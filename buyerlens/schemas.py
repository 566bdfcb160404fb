"""Declared schemas and data contracts of the lake's tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Bronze customers: the register under its declared schema, all text.
BRONZE_CUSTOMERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("signup_date", StringType()),
        StructField("region", StringType()),
    ]
)

# Bronze transactions: the feed under its declared schema, in this order.
BRONZE_TRANSACTIONS = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("date", StringType()),
    ]
)

CUSTOMER_COLUMNS = [f.name for f in BRONZE_CUSTOMERS.fields]
TRANSACTION_COLUMNS = [f.name for f in BRONZE_TRANSACTIONS.fields]

GOLD_COLUMNS = CUSTOMER_COLUMNS + ["last_purchase_date", "frequency", "monetary_value", "recency"]


@dataclass(frozen=True)
class TableContract:
    """Minimal contract of a raw table: its name and the columns it must have."""

    table_name: str
    source: str
    required: tuple[str, ...]


CUSTOMERS_CONTRACT = TableContract("customers", "raw_customers", ("customer_id",))
TRANSACTIONS_CONTRACT = TableContract(
    "transactions", "raw_transactions", ("transaction_id", "customer_id", "amount")
)

# The standard spellings of a customer's region.
STANDARD_REGIONS = ["North", "South", "East", "West"]
