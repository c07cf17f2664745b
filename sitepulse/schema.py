"""Declared schemas of the inputs: the event export, the site registry and run requests."""

from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

EVENT_PARAM = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)])

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("table_suffix", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
        T.StructField(
            "traffic_source",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("medium", T.StringType()),
                    T.StructField("source", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("operating_system", T.StringType()),
                    T.StructField("language", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geo",
            T.StructType(
                [
                    T.StructField("country", T.StringType()),
                    T.StructField("region", T.StringType()),
                    T.StructField("city", T.StringType()),
                ]
            ),
        ),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("list_position", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("table_prefix", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("fired_at", T.TimestampType()),
        T.StructField("origin", T.StringType()),
        T.StructField("command", T.StringType()),
        T.StructField("months", T.IntegerType()),
    ]
)

ENTRY_COLUMNS = ["list_position", "dataset_name", "dataset_description"]

# A landed store: event columns plus origin, partitioned by dataset and shard_date.
# Partition values are read with these types, never inferred from folder names.
LANDED_SCHEMA = T.StructType(
    [f for f in EVENT_SCHEMA.fields if f.name != "dataset"]
    + [
        T.StructField("origin", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("shard_date", T.DateType()),
    ]
)
