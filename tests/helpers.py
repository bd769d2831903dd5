import datetime as dt
import math

from riskweave import schemas


def canon(v, digits=9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1e6))
    return v


def rows_of(df, digits=9):
    return sorted((tuple(canon(x, digits) for x in r) for r in df.collect()), key=repr)


def txn(**values):
    """A transactions row with defaults for every column not given."""
    base = {f.name: None for f in schemas.TRANSACTIONS.fields}
    base.update({"TransactionId": 1, "BatchId": 1, "AccountId": 1, "SubscriptionId": 1, "CountryCode": 254,
                 "ProviderId": "prov_01", "ProductId": "prod_001", "ChannelId": "ch_web", "PricingStrategy": 2,
                 "FraudResult": 0, "ReceivedAt": dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)})
    base.update(values)
    return tuple(base[f.name] for f in schemas.TRANSACTIONS.fields)


def txns_df(spark, rows):
    return spark.createDataFrame([txn(**r) for r in rows], schemas.TRANSACTIONS)


def ts(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)
