"""Column names and types of the factor-panel tables."""

from __future__ import annotations

from pyspark.sql import types as T

DATE = "datetime"
INSTRUMENT = "instrument"
INDUSTRY = "industry_name"
MARKET_VALUE = "market_value"
LOADED_AT = "loaded_at"
KEY = [DATE, INSTRUMENT]

# Forward returns, one per horizon label.
HORIZONS = {"1M": "ret_1m", "3M": "ret_3m", "5M": "ret_5m", "10M": "ret_10m"}
TARGETS = list(HORIZONS.values())
DEFAULT_TARGET = "ret_1m"

# The 18 declared factors, in declared order; market value is both the last
# factor and the weight column.
FACTORS = [
    "turnover_vol_ratio",
    "pb",
    "pcf",
    "pe",
    "ps",
    "price_change_pct",
    "net_profit_growth",
    "roe",
    "op_profit_growth",
    "revenue_growth",
    "asi",
    "equity_ratio",
    "cash_recovery",
    "volume_volatility",
    "volume",
    "amplitude",
    "turnover",
    "market_value",
]

DOUBLE_COLUMNS = TARGETS + FACTORS

PANEL_SCHEMA = T.StructType(
    [
        T.StructField(DATE, T.DateType()),
        T.StructField(INSTRUMENT, T.StringType()),
        T.StructField(INDUSTRY, T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in DOUBLE_COLUMNS],
        T.StructField(LOADED_AT, T.TimestampType()),
    ]
)
PANEL_COLUMNS = PANEL_SCHEMA.fieldNames()

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField(DATE, T.DateType()),
        T.StructField(INSTRUMENT, T.StringType()),
        T.StructField("y_pred", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("horizon", T.StringType()),
        T.StructField("train_year_span", T.IntegerType()),
        T.StructField("valid_year_span", T.IntegerType()),
        T.StructField("test_start_year", T.IntegerType()),
        T.StructField("test_year_span", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("params", T.StringType()),
    ]
)

PHRASE_SCHEMA = T.StructType(
    [
        T.StructField("phrase_id", T.LongType()),
        T.StructField("agreement", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SENTIMENT_LABELS = ["negative", "neutral", "positive"]
