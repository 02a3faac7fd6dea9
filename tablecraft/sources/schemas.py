"""Fixed schemas shared by batch and stream readers."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 18 taxi trip columns, in file order.
TRIP_SCHEMA = StructType(
    [
        StructField("vendor_id", StringType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecode_id", IntegerType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pulocation_id", IntegerType()),
        StructField("dolocation_id", IntegerType()),
        StructField("payment_type", IntegerType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]
