"""Declared schemas of the eight input tables.

Reading with a declared schema (instead of inferring it from the files) pins the types
every analysis relies on and makes a drifted file fail loudly at scan time.
"""

from __future__ import annotations

from pyspark.sql import types as T

_D = T.DateType()
_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "menu": T.StructType([
        T.StructField("product_id", _L),
        T.StructField("product_name", _S),
        T.StructField("price", T.IntegerType()),
    ]),
    "members": T.StructType([
        T.StructField("customer_id", _S),
        T.StructField("join_date", _D),
    ]),
    "purchases": T.StructType([
        T.StructField("customer_id", _S),
        T.StructField("order_date", _D),
        T.StructField("product_id", _L),
        T.StructField("loaded_at", _TS),
    ]),
    "regions": T.StructType([
        T.StructField("region_id", _L),
        T.StructField("region_name", _S),
    ]),
    "customer_nodes": T.StructType([
        T.StructField("customer_id", _L),
        T.StructField("region_id", _L),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("start_date", _D),
        T.StructField("end_date", _D),
    ]),
    "customer_transactions": T.StructType([
        T.StructField("customer_id", _L),
        T.StructField("txn_date", _D),
        T.StructField("txn_type", _S),
        T.StructField("txn_amount", _L),
        T.StructField("loaded_at", _TS),
    ]),
    "plans": T.StructType([
        T.StructField("plan_id", _L),
        T.StructField("plan_name", _S),
        T.StructField("price", T.DecimalType(10, 2)),
    ]),
    "subscriptions": T.StructType([
        T.StructField("customer_id", _L),
        T.StructField("plan_id", _L),
        T.StructField("start_date", _D),
        T.StructField("loaded_at", _TS),
    ]),
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of input table ``name``."""
    try:
        return SCHEMAS[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}") from None
