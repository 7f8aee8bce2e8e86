"""Declared schemas of the tables tickwise reads and writes."""

from pyspark.sql import types as T

PRICE = T.DecimalType(24, 6)

#: Price columns of a daily bar, in file order after the date.
BAR_VALUES = ["open", "high", "low", "close", "volume", "adj_close"]

BARS = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("dt", T.DateType())]
    + [T.StructField(c, PRICE) for c in BAR_VALUES]
)

SYMBOLS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("fund", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

QUOTE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

RUN_SPECS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("lookback", T.IntegerType()),
        T.StructField("lstm_units", T.ArrayType(T.IntegerType())),
        T.StructField("dense_units", T.ArrayType(T.IntegerType())),
        T.StructField("dense_activations", T.ArrayType(T.StringType())),
        T.StructField("dropout", T.DoubleType()),
        T.StructField("dense_init", T.StringType()),
        T.StructField("validation_fraction", T.DoubleType()),
        T.StructField("metrics", T.ArrayType(T.StringType())),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("epochs", T.IntegerType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("train_fraction", T.DoubleType()),
        T.StructField("profit_rules", T.ArrayType(T.StringType())),
        T.StructField("feature_set", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("idx", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("ret", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)

RETURNS = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("ret", T.DoubleType()),
    ]
)

#: Schema of each table by name, as read from a table folder.
TABLES = {
    "bars": BARS,
    "symbols": SYMBOLS,
    "quote_lines": QUOTE_LINES,
    "run_specs": RUN_SPECS,
    "predictions": PREDICTIONS,
}
