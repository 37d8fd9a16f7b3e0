"""Column names, roles and declared schemas of the transaction workload."""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTION_COLUMNS = [
    "TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId",
    "CurrencyCode", "CountryCode", "ProviderId", "ProductId", "ProductCategory",
    "ChannelId", "Amount", "Value", "TransactionStartTime", "PricingStrategy",
    "FraudResult",
]

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("TransactionId", T.StringType()),
    T.StructField("BatchId", T.StringType()),
    T.StructField("AccountId", T.StringType()),
    T.StructField("SubscriptionId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("CurrencyCode", T.StringType()),
    T.StructField("CountryCode", T.LongType()),
    T.StructField("ProviderId", T.StringType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("ProductCategory", T.StringType()),
    T.StructField("ChannelId", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Value", T.DoubleType()),
    T.StructField("TransactionStartTime", T.StringType()),
    T.StructField("PricingStrategy", T.LongType()),
    T.StructField("FraudResult", T.IntegerType()),
])

# Landed feed: every transaction field arrives as raw text.
FEED_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()),
     T.StructField("line_no", T.LongType()),
     T.StructField("arrived_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in TRANSACTION_COLUMNS])

ROW_KEY = "TransactionId"
CUSTOMER_KEY = "CustomerId"
AMOUNT = "Amount"
EVENT_TIME = "TransactionStartTime"
FRAUD_TARGET = "FraudResult"

# Numeric columns as stored (integer or floating types).
NUMERIC_COLUMNS = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]
# String columns as stored.
STRING_COLUMNS = [
    "TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId",
    "CurrencyCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId",
    "TransactionStartTime",
]
# Categorical model inputs; the two coded columns are used as decimal text.
WOE_VARIABLES = ["ProductCategory", "ProviderId", "ProductId", "ChannelId",
                 "CurrencyCode", "CountryCode", "PricingStrategy"]
# Categorical columns that get the constant 'missing' for nulls.
FILL_CATEGORICALS = ["ProviderId", "ProductId", "ProductCategory", "ChannelId", "CurrencyCode"]
# Identifier columns that are label-encoded in the encoded export.
ID_COLUMNS = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId",
              "ProviderId", "ProductId", "ChannelId"]
# Date parts added by the feature stages.
DATE_PARTS = ["transaction_hour", "transaction_day", "transaction_month", "transaction_year"]
# Per-customer aggregates added by the feature stages.
AGGREGATE_COLUMNS = ["total_amount", "avg_amount", "trans_count", "std_amount"]
# Columns that would leak the proxy label into a model.
LEAKAGE_COLUMNS = ["Recency", "Frequency", "Monetary", "Cluster"]

# A scoring request, as sent by a client.
REQUEST_FIELDS = ["TransactionId", "BatchId", "CustomerId", "Amount", "ProductCategory",
                  "TransactionHour"]
