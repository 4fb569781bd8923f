"""The change log applied in order: each request sees what the earlier ones left.

Requests are not run one by one. What a request can see of earlier ones is of four kinds,
and each kind depends only on those before it:

1. new shareholders, whose ids follow from counting accepted requests;
2. declared stocks, which need the companies of that moment by name;
3. listings, which need the stocks of that moment;
4. splits, which need the positions that earlier splits of the same stock left.

Whatever exists only from some request on carries that request's id as ``since``; a request
sees rows with a smaller one. Splits go in rounds: a rejected one changes nothing, so one
round judges, for every stock at once, all requests up to the next accepted one. There are
as many rounds as one stock has accepted splits, whatever the length of the log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import allocate_ids, highest
from ..functions.numeric import round_to
from ..functions.rules import Rule, blank_to_null, first_failure, resolve_keys
from ..functions.text import midnight
from ..session import Scratch
from ..sources.market import Market
from .actions import append_trades, number_trades
from .changes import KINDS
from .ledger import flows
from .positions import net_positions, open_authorizations
from .registry import Change, _added, _conform, _place_lookup, _rate, requests_of

#: ``since`` of rows that were there before the log
ALWAYS = -(1 << 63)


def _always() -> Column:
    return F.lit(ALWAYS).cast("long").alias("since")


def _seen(since: str = "since") -> Column:
    """Whether a row was there when the request came; false for a row that was not found."""
    return F.coalesce(F.col(since) < F.col("request_id"), F.lit(False))


def new_parties(m: Market, log: DataFrame) -> DataFrame:
    """Persons and companies to add, with ``reason`` and, if accepted, their ``shareholder_id``."""
    persons = requests_of(log, "add_direct_holder").select(
        "request_id", F.lit("Direct_Holder").alias("type"),
        blank_to_null(F.col("first_name")).alias("first_name"), blank_to_null(F.col("last_name")).alias("last_name"),
    )
    companies = _place_lookup(m, requests_of(log, "add_company")).select(
        "request_id", F.lit("Company").alias("type"), "name", "place_id",
        first_failure([("ambiguous_place", F.col("place_matches") <= 1)]).alias("reason"),
    )
    rows = persons.unionByName(companies, allowMissingColumns=True)
    ids = allocate_ids(
        rows.filter("reason is null").select("request_id"), highest(m.shareholder, "shareholder_id"), "shareholder_id", ["request_id"]
    )
    return rows.join(ids, "request_id", "left")


def _companies_by_name(m: Market, parties: DataFrame, requests: DataFrame) -> DataFrame:
    """Per requested ``company_name``: the first company of that name, ``since`` when, and ``until`` a second came."""
    added = parties.filter("type = 'Company' and reason is null")
    companies = m.company.select(F.col("name").alias("company_name"), "company_id", _always()).unionByName(
        added.select(F.col("name").alias("company_name"), F.col("shareholder_id").alias("company_id"), F.col("request_id").alias("since"))
    )
    place = F.row_number().over(Window.partitionBy("company_name").orderBy("since", "company_id"))
    first_two = (
        companies.join(requests.select("company_name").distinct(), "company_name", "left_semi")
        .withColumn("place", place).filter("place <= 2")
    )
    return first_two.groupBy("company_name").agg(
        F.max(F.when(F.col("place") == 1, F.col("company_id"))).alias("company_id"),
        F.max(F.when(F.col("place") == 1, F.col("since"))).alias("since"),
        F.max(F.when(F.col("place") == 2, F.col("since"))).alias("until"),
    )


def _one_company() -> list[Rule]:
    """A request must name exactly one company of its moment."""
    return [("unknown_company", _seen()), ("ambiguous_company", F.coalesce(F.col("until") > F.col("request_id"), F.lit(True)))]


def declarations(m: Market, log: DataFrame, names: DataFrame) -> DataFrame:
    """Declaration requests with ``reason``, ``company_id`` and the new ``stock_id``, NULL if they change nothing."""
    wanted = requests_of(log, "declare_stock").select(
        "request_id", "requested_at", "company_name", "authorized", "starting_price", "currency_name"
    )
    req = resolve_keys(wanted, m.currency, ["currency_name"], ["name"], "currency_id", "currency")
    req = req.join(names, "company_name", "left").withColumn("reason", first_failure(_one_company()))
    with_stock = m.company.filter("stock_id is not null").select("company_id")
    firsts = (
        req.filter("reason is null").join(with_stock, "company_id", "left_anti")
        .groupBy("company_id").agg(F.min("request_id").alias("request_id")).select("request_id")
    )
    ids = allocate_ids(firsts, highest(m.company, "stock_id"), "stock_id", ["request_id"])
    return req.drop("since", "until").join(ids, "request_id", "left")


def listings(m: Market, log: DataFrame, names: DataFrame, stocks: DataFrame) -> DataFrame:
    """Listing requests of both kinds with ``reason``, stock, exchange, symbol, price and ``time_start``.

    ``stocks`` holds every company's stock with ``since``.
    """
    exchanges = m.stock_exchange.select("stock_ex_id", F.col("currency_id").alias("_to"), F.lit(True).alias("_known"))
    by_id = (
        requests_of(log, "list_stock").select("request_id", "requested_at", "stock_id", "stock_ex_id", "stock_symbol")
        .join(stocks.withColumnRenamed("currency_id", "_from"), "stock_id", "left")
        .join(F.broadcast(exchanges), "stock_ex_id", "left")
        .join(F.broadcast(_rate(m)), ["_from", "_to"], "left")
    )
    by_id = by_id.select(
        "request_id", "stock_id", "stock_ex_id", "stock_symbol", F.col("requested_at").alias("time_start"),
        round_to(F.col("starting_price") * F.col("_rate"), 2, 18).alias("price"),
        first_failure([("unknown_stock", _seen()), ("unknown_exchange", F.col("_known").isNotNull())]).alias("before"),
        first_failure([
            ("no_price", F.col("starting_price").isNotNull() & F.col("_from").isNotNull()), ("no_rate", F.col("_rate").isNotNull()),
        ]).alias("after"),
    )
    req = requests_of(log, "list_stock_at_price").select(
        "request_id", "requested_at", "company_name", "exchange_name", "stock_symbol", "price"
    )
    req = resolve_keys(req, m.stock_exchange, ["exchange_name"], ["name"], "stock_ex_id", "exchange")
    of_company = stocks.select("company_id", "stock_id", F.col("since").alias("stock_since"))
    by_name = req.join(names, "company_name", "left").join(of_company, "company_id", "left").select(
        "request_id", "stock_id", F.col("exchange_id").alias("stock_ex_id"), "stock_symbol",
        midnight(F.col("requested_at")).alias("time_start"), "price",
        first_failure(_one_company() + [
            ("no_stock", _seen("stock_since")),
            ("unknown_exchange", F.col("exchange_matches") >= 1), ("ambiguous_exchange", F.col("exchange_matches") <= 1),
        ]).alias("before"),
        first_failure([("no_price", F.col("price").isNotNull())]).alias("after"),
    )
    pair = ["stock_id", "stock_ex_id"]
    listed = m.stock_listing.select(*pair, F.lit(True).alias("_listed")).distinct()
    rows = by_id.unionByName(by_name).join(listed, pair, "left")
    able = F.col("before").isNull() & F.col("after").isNull() & F.col("_listed").isNull()
    firsts = rows.filter(able).groupBy(*pair).agg(F.min("request_id").alias("first"))
    taken = F.col("_listed").isNotNull() | F.coalesce(F.col("first") < F.col("request_id"), F.lit(False))
    reason = F.coalesce(F.col("before"), F.when(taken, F.lit("already_listed")), F.col("after"))
    return rows.join(firsts, pair, "left").withColumn("reason", reason).drop("before", "after", "first", "_listed")


def _split_state(m: Market, stocks: DataFrame, parties: DataFrame, asked: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """For the stocks in ``asked``: holders' positions, and shares outstanding per stock.

    Both leave out what the ledger says of stocks and holders that never exist.
    """
    fl = scratch.settle(flows(m.trade.join(asked, "stock_id", "left_semi")))
    issuer = stocks.select("stock_id", F.col("company_id").alias("issuer_id"))
    holders = m.shareholder.select("shareholder_id", _always()).unionByName(
        parties.filter("reason is null").select("shareholder_id", F.col("request_id").alias("since"))
    )
    held = (
        net_positions(fl).join(issuer, "stock_id").filter("shareholder_id <> issuer_id").join(holders, "shareholder_id")
        .select("stock_id", "issuer_id", F.col("shareholder_id").alias("_holder"), "since", F.col("net").alias("_pos"))
    )
    sold = fl.join(issuer, (fl["stock_id"] == issuer["stock_id"]) & (fl["holder_id"] == issuer["issuer_id"]), "left_semi")
    outstanding = (F.col("sold") - F.coalesce(F.col("bought"), F.lit(0))).cast("decimal(20,6)")
    return held, sold.select("stock_id", outstanding.alias("_out"))


def splits(m: Market, log: DataFrame, declared: DataFrame, stocks: DataFrame, parties: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Every split and reverse split with ``reason``, and the trades to book, not yet numbered."""
    up, f = F.col("kind") == "split_stock", F.col("factor")
    req = log.filter(F.col("kind").isin("split_stock", "reverse_split")).select("request_id", "kind", "requested_at", "stock_id", "factor")
    asked = req.select("stock_id").distinct()
    authorized = (
        open_authorizations(m.shares_authorized).select("stock_id", "authorized")
        .unionByName(declared.filter("stock_id is not null").select("stock_id", "authorized"))
        .join(asked, "stock_id", "left_semi").distinct()
        .groupBy("stock_id").agg(F.count(F.lit(1)).alias("_rows"), F.max("authorized").alias("_auth"))
    )
    known = stocks.select("stock_id", "since").join(asked, "stock_id", "left_semi")
    req = scratch.settle(req.join(known, "stock_id", "left").join(authorized, "stock_id", "left").withColumn("fixed", first_failure([
        ("bad_factor", F.when(up, f > 1).otherwise((f > 0) & (f < 1))),
        ("unknown_stock", _seen() & F.col("_rows").isNotNull()),
        ("ambiguous_authorization", F.col("_rows") <= 1),
    ])).drop("since"))
    fates = [req.filter("fixed is not null").select("request_id", F.col("fixed").alias("reason"))]
    waiting = req.filter("fixed is null").drop("fixed")
    held, out = (scratch.settle(t) for t in _split_state(m, stocks, parties, waiting.select("stock_id").distinct(), scratch))
    booked: list[DataFrame] = []
    while not waiting.isEmpty():
        reason = first_failure([
            ("no_outstanding", ~up | F.col("_out").isNotNull()),
            ("not_below_authorized", ~up | (F.col("_out") < F.col("_auth"))),
            ("exceeds_authorized", ~up | (F.col("_out") * f <= F.col("_auth"))),
        ])
        judged = waiting.join(out, "stock_id", "left").withColumn("reason", reason)
        firsts = judged.filter("reason is null").groupBy("stock_id").agg(F.min("request_id").alias("first"))
        judged = scratch.settle(judged.join(firsts, "stock_id", "left"))
        fates.append(judged.filter("first is null or request_id <= first").select("request_id", "reason"))
        quantity = F.when(up, F.col("_pos") * (f - 1)).otherwise(F.col("_pos") * (1 - f))
        trades = scratch.settle(
            judged.filter("request_id = first").join(held, "stock_id").filter(_seen())
            .withColumn("shares", round_to(quantity, 6))
            .select(
                "request_id", "stock_id", F.col("requested_at").alias("transaction_time"), "shares",
                F.when(up, F.col("_holder")).otherwise(F.col("issuer_id")).alias("buyer_id"),
                F.when(up, F.col("issuer_id")).otherwise(F.col("_holder")).alias("seller_id"), "_holder",
                F.when(up, F.col("shares")).otherwise(-F.col("shares")).alias("_more"),
            )
        )
        booked.append(trades.drop("_more"))
        waiting = scratch.settle(judged.filter("request_id > first").drop("_out", "reason", "first"))
        # only stocks that have more requests go on
        left = waiting.select("stock_id").distinct()
        more = trades.select("stock_id", "_holder", "_more").join(left, "stock_id", "left_semi")
        held = scratch.settle(
            held.join(left, "stock_id", "left_semi").join(more, ["stock_id", "_holder"], "left")
            .withColumn("_pos", (F.col("_pos") + F.coalesce("_more", F.lit(0))).cast("decimal(20,6)")).filter("_pos <> 0").drop("_more")
        )
        sums = more.groupBy("stock_id").agg(F.sum("_more").alias("_more"))
        out = scratch.settle(
            out.join(left, "stock_id", "left_semi").join(sums, "stock_id", "left")
            .select("stock_id", (F.col("_out") + F.coalesce("_more", F.lit(0))).cast("decimal(20,6)").alias("_out"))
        )
    empty = m.spark.createDataFrame(
        [], "request_id long, stock_id long, transaction_time timestamp_ntz, shares decimal(20,6), buyer_id long, seller_id long, _holder long"
    )
    return reduce(DataFrame.unionByName, fates), reduce(DataFrame.unionByName, booked, empty)


def _left_persons(m: Market, log: DataFrame, parties: DataFrame) -> DataFrame:
    """Persons after all additions and deletions; a deletion leaves alone who came after it."""
    deletions = requests_of(log, "delete_direct_holder").select(
        blank_to_null(F.col("first_name")).alias("first_name"), blank_to_null(F.col("last_name")).alias("last_name"), "request_id"
    )
    last = deletions.groupBy("first_name", "last_name").agg(F.max("request_id").alias("deleted"))
    persons = m.direct_holder.withColumn("since", _always()).unionByName(
        parties.filter("type = 'Direct_Holder'").select(
            F.col("shareholder_id").alias("direct_holder_id"), "first_name", "last_name", F.col("request_id").alias("since")
        )
    )
    return persons.join(last, ["first_name", "last_name"], "left").filter("deleted is null or deleted < since")


def apply_in_order(m: Market, log: DataFrame) -> Change:
    """Apply the log one request after the other, in ``request_id`` order.

    The outcome has one row per request: ``accepted``, ``reason``, and the ids that it created
    (``shareholder_id``, ``stock_id``, ``first_trade_id`` and the number of ``trades``). Rejected
    requests use up no id and add no row. Declaring a stock for a company that has one is
    accepted and changes nothing.
    """
    scratch = Scratch(m.spark, "change-log")
    parties = scratch.settle(new_parties(m, log))
    naming = log.filter(F.col("kind").isin("declare_stock", "list_stock_at_price"))
    names = scratch.settle(_companies_by_name(m, parties, naming))
    declared = scratch.settle(declarations(m, log, names))
    new_stocks = declared.filter("stock_id is not null")
    terms = ["stock_id", "company_id", "starting_price", "currency_id"]
    stocks = m.company.filter("stock_id is not null").select(*terms, _always()).unionByName(
        new_stocks.select(*terms, F.col("request_id").alias("since"))
    )
    listed = scratch.settle(listings(m, log, names, stocks))
    split, rows = splits(m, log, declared, stocks, parties, scratch)
    booked = scratch.settle(number_trades(m, rows))

    accepted = parties.filter("reason is null")
    companies = m.company.drop("stock_id", "starting_price", "currency_id").unionByName(
        accepted.filter("type = 'Company'").select(F.col("shareholder_id").alias("company_id"), "name", "place_id")
    )
    all_terms = m.company.select(*terms).join(new_stocks, "company_id", "left_anti").unionByName(new_stocks.select(*terms))
    new_listings = listed.filter("reason is null")
    market = m.replace(
        shareholder=_added("shareholder", accepted),
        direct_holder=_conform(_left_persons(m, log, parties), "direct_holder"),
        company=_conform(companies.join(all_terms, "company_id", "left"), "company"),
        shares_authorized=_added(
            "shares_authorized", new_stocks.select("stock_id", F.col("requested_at").alias("time_start"), F.lit(None).alias("time_end"), "authorized")
        ),
        stock_listing=_added("stock_listing", new_listings),
        stock_price=_added("stock_price", new_listings.withColumn("time_end", F.lit(None))),
    )
    fates = [
        parties.select("request_id", "reason", "shareholder_id"), declared.select("request_id", "reason", "stock_id"),
        listed.select("request_id", "reason"), split,
    ]
    fate = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), fates)
    trades = booked.groupBy("request_id").agg(F.min("trade_id").alias("first_trade_id"), F.count(F.lit(1)).alias("trades"))
    known = F.col("kind").isin(*KINDS)
    outcome = log.select("request_id", "kind").join(fate, "request_id", "left").join(trades, "request_id", "left").select(
        "request_id", "kind", (known & F.col("reason").isNull()).alias("accepted"),
        F.when(known, F.col("reason")).otherwise("unknown_kind").alias("reason"),
        "shareholder_id", "stock_id", "first_trade_id", F.coalesce("trades", F.lit(0).cast("long")).alias("trades"),
    )
    return Change(outcome, append_trades(market, booked))
