"""Declared schemas of the market tables and the change log.

Every table is read with its declared schema, never an inferred one, and a file
whose columns are missing or of another type is refused (see ``check_schema``).
Share counts are ``decimal(20,6)``, money ``decimal(18,2)``, rates and factors
``decimal(12,6)``; times carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

QTY = T.DecimalType(20, 6)
MONEY = T.DecimalType(18, 2)
RATIO = T.DecimalType(12, 6)
TS = T.TimestampNTZType()
LONG = T.LongType()
STR = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHAREHOLDER = _struct(("shareholder_id", LONG), ("type", STR))
DIRECT_HOLDER = _struct(("direct_holder_id", LONG), ("first_name", STR), ("last_name", STR))
COMPANY = _struct(
    ("company_id", LONG), ("name", STR), ("place_id", LONG), ("stock_id", LONG),
    ("starting_price", MONEY), ("currency_id", LONG),
)
PLACE = _struct(("place_id", LONG), ("city", STR), ("country", STR))
CURRENCY = _struct(("currency_id", LONG), ("name", STR), ("symbol", STR))
CONVERSION = _struct(("from_currency_id", LONG), ("to_currency_id", LONG), ("exchange_rate", RATIO))
STOCK_EXCHANGE = _struct(("stock_ex_id", LONG), ("name", STR), ("symbol", STR), ("currency_id", LONG))
STOCK_LISTING = _struct(("stock_id", LONG), ("stock_ex_id", LONG), ("stock_symbol", STR))
STOCK_PRICE = _struct(
    ("stock_id", LONG), ("stock_ex_id", LONG), ("price", MONEY), ("time_start", TS), ("time_end", TS),
)
SHARES_AUTHORIZED = _struct(("stock_id", LONG), ("time_start", TS), ("time_end", TS), ("authorized", QTY))
TRADE = _struct(
    ("trade_id", LONG), ("stock_id", LONG), ("transaction_time", TS), ("shares", QTY),
    ("stock_ex_id", LONG), ("price_total", MONEY), ("buyer_id", LONG), ("seller_id", LONG),
)
CHANGE_REQUESTS = _struct(
    ("request_id", LONG), ("kind", STR), ("requested_at", TS),
    ("first_name", STR), ("last_name", STR),
    ("name", STR), ("city", STR), ("country", STR),
    ("company_name", STR), ("authorized", QTY), ("starting_price", MONEY), ("currency_name", STR),
    ("stock_id", LONG), ("stock_ex_id", LONG), ("exchange_name", STR), ("stock_symbol", STR),
    ("price", MONEY), ("factor", RATIO),
)

#: The eleven market tables, in dependency order.
MARKET_TABLES: dict[str, T.StructType] = {
    "shareholder": SHAREHOLDER,
    "direct_holder": DIRECT_HOLDER,
    "company": COMPANY,
    "place": PLACE,
    "currency": CURRENCY,
    "conversion": CONVERSION,
    "stock_exchange": STOCK_EXCHANGE,
    "stock_listing": STOCK_LISTING,
    "stock_price": STOCK_PRICE,
    "shares_authorized": SHARES_AUTHORIZED,
    "trade": TRADE,
}

#: Persons and companies whose holdings are under watch.
WATCHED_HOLDER = _struct(("watch_id", LONG), ("shareholder_id", LONG))

ALL_TABLES: dict[str, T.StructType] = {
    **MARKET_TABLES, "change_requests": CHANGE_REQUESTS, "watched_holder": WATCHED_HOLDER,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present with its type."""
    have = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        t = have.get(f.name)
        if t is None:
            problems.append(f"missing column {f.name}")
        elif t != f.dataType:
            problems.append(f"column {f.name} is {t.simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
