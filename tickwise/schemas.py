"""Declared schemas of the landed feeds and their JSON envelopes.

Feeds are never read with schema inference: fields are picked by name, so
unknown keys are dropped and missing keys become NULL.
"""

from pyspark.sql import types as T

# Raw quote columns in feed order; every value lands as text.
QUOTE_TEXT_COLUMNS = [
    "stock_symbol",
    "company_name",
    "no_of_transactions",
    "max_price",
    "min_price",
    "opening_price",
    "closing_price",
    "amount",
    "previous_closing",
    "difference_rs",
    "percent_change",
    "volume",
    "ltv",
    "as_of_date",
    "as_of_date_string",
    "trade_date",
    "data_type",
]
# The staged columns: the raw text columns without the unused data_type.
QUOTE_STAGED_COLUMNS = [c for c in QUOTE_TEXT_COLUMNS if c != "data_type"]

# camelCase keys of one stock in a quote response, in the order of QUOTE_TEXT_COLUMNS.
QUOTE_JSON_KEYS = [
    "stockSymbol",
    "companyName",
    "noOfTransactions",
    "maxPrice",
    "minPrice",
    "openingPrice",
    "closingPrice",
    "amount",
    "previousClosing",
    "differenceRs",
    "percentChange",
    "volume",
    "ltv",
    "asOfDate",
    "asOfDateString",
    "tradeDate",
    "dataType",
]
QUOTE_NUMERIC_COLUMNS = [
    "no_of_transactions",
    "max_price",
    "min_price",
    "opening_price",
    "closing_price",
    "amount",
    "previous_closing",
    "difference_rs",
    "percent_change",
    "volume",
    "ltv",
]
QUOTE_INTEGER_COLUMNS = ["no_of_transactions", "volume"]

RAW_QUOTE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in QUOTE_TEXT_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampType())]
)

QUOTE_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "result",
            T.StructType(
                [
                    T.StructField(
                        "stocks",
                        T.ArrayType(T.StructType([T.StructField(k, T.StringType()) for k in QUOTE_JSON_KEYS])),
                    )
                ]
            ),
        )
    ]
)

# camelCase keys of one company in a company-list response, with their column names.
COMPANY_JSON_KEYS = [
    ("companyId", "company_id"),
    ("companyName", "company_name"),
    ("stockSymbol", "stock_symbol"),
    ("sectorId", "sector_id"),
    ("sectorName", "sector_name"),
]
COMPANY_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "result",
            T.ArrayType(T.StructType([T.StructField(k, T.StringType()) for k, _ in COMPANY_JSON_KEYS])),
        )
    ]
)

RAW_COMPANY_SCHEMA = T.StructType(
    [
        T.StructField("company_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("sector_id", T.LongType()),
        T.StructField("sector_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

RAW_BROKER_COLUMNS = ["broker", "quantity", "type", "symbol", "period_range", "scraped_at"]
RAW_BROKER_SCHEMA = T.StructType(
    [
        T.StructField("broker", T.StringType()),
        T.StructField("quantity", T.DecimalType(18, 4)),
        T.StructField("type", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("period_range", T.StringType()),
        T.StructField("scraped_at", T.StringType()),
    ]
)

# Column names each landed source table is expected to carry.
EXPECTED_SOURCE_COLUMNS = {
    "company_feed": ["company_id", "company_name", "stock_symbol", "sector_id", "sector_name"],
    "quote_feed": QUOTE_TEXT_COLUMNS + ["loaded_at"],
    "broker_feed": RAW_BROKER_COLUMNS,
}
