"""Declared schemas of the input tables.

Reading with a declared schema instead of inference keeps types stable from
one delivery to the next and fails fast when a file does not match.
"""

from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("TransactionId", T.LongType()),
    T.StructField("BatchId", T.LongType()),
    T.StructField("AccountId", T.LongType()),
    T.StructField("SubscriptionId", T.LongType()),
    T.StructField("CustomerId", T.LongType()),
    T.StructField("CurrencyCode", T.StringType()),
    T.StructField("CountryCode", T.IntegerType()),
    T.StructField("ProviderId", T.StringType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("ProductCategory", T.StringType()),
    T.StructField("ChannelId", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Value", T.DoubleType()),
    T.StructField("TransactionStartTime", T.TimestampType()),
    T.StructField("PricingStrategy", T.IntegerType()),
    T.StructField("FraudResult", T.IntegerType()),
    T.StructField("ReceivedAt", T.TimestampType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("RequestId", T.LongType()),
    T.StructField("ReceivedAt", T.TimestampType()),
    T.StructField("CustomerId", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

RISK_LABEL_RUNS = T.StructType([
    T.StructField("RunId", T.LongType()),
    T.StructField("CustomerId", T.LongType()),
    T.StructField("is_high_risk", T.IntegerType()),
    T.StructField("SnapshotDate", T.DateType()),
    T.StructField("LabelledAt", T.TimestampType()),
])

MODEL_REGISTRY = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("model_kind", T.StringType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
])

TABLES = {
    "transactions": TRANSACTIONS,
    "score_requests": SCORE_REQUESTS,
    "risk_label_runs": RISK_LABEL_RUNS,
    "model_registry": MODEL_REGISTRY,
}

#: Identifier and code columns of the transactions table; never model inputs.
IDENTIFIER_COLUMNS = [
    "CustomerId", "TransactionId", "BatchId", "AccountId", "SubscriptionId",
    "CurrencyCode", "CountryCode", "ProviderId", "ProductId", "ChannelId",
]
