"""Column lists and schemas of the tables the jobs produce."""

from pyspark.sql import types as T

# Fields of one kline CSV line, by position.
KLINE_FIELDS = [
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base",
    "taker_buy_quote",
    "ignore",
]

PRICE_FIELDS = ["open", "high", "low", "close", "volume", "taker_buy_base"]

BAR_COLUMNS = [
    "symbol",
    "timestamp",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "number_of_trades",
    "taker_buy_base",
]

BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("open", T.FloatType()),
        T.StructField("high", T.FloatType()),
        T.StructField("low", T.FloatType()),
        T.StructField("close", T.FloatType()),
        T.StructField("volume", T.FloatType()),
        T.StructField("number_of_trades", T.IntegerType()),
        T.StructField("taker_buy_base", T.FloatType()),
    ]
)

# One row per requested month. With the file's length and modification time, it also tells what has been loaded.
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
    ]
)

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("n_bars", T.LongType()),
        T.StructField("first_bar", T.TimestampNTZType()),
        T.StructField("last_bar", T.TimestampNTZType()),
    ]
)

INDICATOR_COLUMNS = [
    "volume_delta",
    "feature_cvd",
    "ema_200",
    "feature_dist_ema_200",
    "diff",
    "gain",
    "loss",
    "avg_gain",
    "avg_loss",
    "feature_rsi",
    "atr",
]

FEATURE_COLUMNS = BAR_COLUMNS + INDICATOR_COLUMNS

LABELLED_COLUMNS = FEATURE_COLUMNS + ["target"]

# Model inputs are the columns whose names start with this prefix, in schema order.
FEATURE_PREFIX = "feature_"

MODEL_FEATURES = [c for c in FEATURE_COLUMNS if c.startswith(FEATURE_PREFIX)]

LIVE_FIELDS = ["close", "high", "low", "open", "vol", "tbb"]


def with_types(schema: T.StructType, names: list[str]) -> T.StructType:
    """The fields of ``schema`` named in ``names``, in that order."""
    by_name = {f.name: f for f in schema.fields}
    return T.StructType([by_name[n] for n in names])


def feature_schema() -> T.StructType:
    fields = list(BAR_SCHEMA.fields) + [T.StructField(c, T.DoubleType()) for c in INDICATOR_COLUMNS]
    return T.StructType(fields)


def labelled_schema() -> T.StructType:
    return T.StructType(list(feature_schema().fields) + [T.StructField("target", T.LongType())])
