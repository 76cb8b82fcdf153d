"""Declared schemas; nothing in the library infers a schema from data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_BARS = StructType(
    [
        StructField("contract", StringType()),
        StructField("line_no", LongType()),
        StructField("ts_local", TimestampNTZType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
    ]
)

BAR_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

BARS = StructType(
    RAW_BARS.fields
    + [
        StructField("ts", TimestampNTZType()),
        StructField("trade_date", DateType()),
        StructField("time_of_day", StringType()),
        StructField("weekday", StringType()),
        StructField("day", IntegerType()),
        StructField("month", IntegerType()),
        StructField("year", IntegerType()),
        StructField("bar_range", DoubleType()),
        StructField("session", StringType()),
    ]
)

BAR_COLUMNS = [f.name for f in BARS.fields]

FORECAST_REQUESTS = StructType(
    [
        StructField("context_id", LongType()),
        StructField("contract", StringType()),
        StructField("as_of_date", DateType()),
        StructField("as_of_time", StringType()),
        StructField("asia_range", DoubleType()),
        StructField("europe_range", DoubleType()),
    ]
)

CONTRACT_PAIRS = StructType(
    [
        StructField("pair_id", LongType()),
        StructField("contract_a", StringType()),
        StructField("contract_b", StringType()),
    ]
)

TICK_SIZES = StructType(
    [
        StructField("entry_id", LongType()),
        StructField("contract", StringType()),
        StructField("tick_size", DoubleType()),
    ]
)

DAYS = StructType(
    [
        StructField("contract", StringType()),
        StructField("trade_date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("bar_range_sum", DoubleType()),
        StructField("n_bars", LongType()),
        StructField("day_range", DoubleType()),
        StructField("change", DoubleType()),
        StructField("change_pct", DoubleType()),
        StructField("direction", StringType()),
        StructField("volatility", DoubleType()),
        StructField("weekday", StringType()),
        StructField("day_class", StringType()),
        StructField("is_outlier", BooleanType()),
    ]
)

PREDICTION = StructType(
    [
        StructField("kind", StringType()),
        StructField("prediction", StringType()),
        StructField("probability", DoubleType()),
        StructField("confidence", StringType()),
        StructField("tactic", StringType()),
    ]
)

PREDICTIONS = ArrayType(PREDICTION)

ACCEPTANCE = StructType(
    [
        StructField("contract", StringType()),
        StructField("accepted", BooleanType()),
        StructField("errors", ArrayType(StringType())),
        StructField("warnings", ArrayType(StringType())),
        StructField("n_rows", LongType()),
    ]
)
