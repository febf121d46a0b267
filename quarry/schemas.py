"""Record schemas and conformance to them.

Ids of dictionary rows and publications are text even when they look numeric.
Dates are zone-less timestamps. Money is ``DECIMAL(18,2)`` so that sums do not
depend on how rows are split between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(18, 2)

DRUG = StructType([StructField("id", StringType()), StructField("name", StringType())])

PUBLICATION = StructType([
    StructField("id", StringType()),
    StructField("title", StringType()),
    StructField("date", TimestampNTZType()),
    StructField("journal", StringType()),
])

FILE_PUBLICATION = StructType([StructField("file_id", LongType()), *PUBLICATION.fields])

MENTION = StructType([
    StructField("drug_id", StringType()),
    StructField("drug_name", StringType()),
    StructField("publication_type", StringType()),
    StructField("publication_id", StringType()),
    StructField("publication_title", StringType()),
    StructField("publication_date", TimestampNTZType()),
    StructField("publication_journal", StringType()),
])

TRANSACTION = StructType([
    StructField("order_id", LongType()),
    StructField("client_id", LongType()),
    StructField("product_id", LongType()),
    StructField("product_price", PRICE),
    StructField("product_quantity", LongType()),
    StructField("date", TimestampNTZType()),
])

VALIDATED_TRANSACTION = StructType([
    *TRANSACTION.fields,
    StructField("failed", ArrayType(StringType())),
    StructField("valid", BooleanType()),
])

PRODUCT = StructType([
    StructField("product_id", LongType()),
    StructField("product_type", StringType()),
    StructField("product_name", StringType()),
])

# Publication type tags carried by mention rows.
CLINICAL_TRIAL = "CLINICAL_TRIAL"
PUBMED = "PUBMED"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's fields by name, in schema order, cast to their types.

    Other columns are dropped. A field missing from ``df`` raises, rather than
    appearing as a null column.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing fields {missing}; columns are {df.columns}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
