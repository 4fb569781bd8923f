"""The change log applied in order, against a plain loop over the requests; and closed books."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shareledger.operators import close, quality
from shareledger.operators.change_log import apply_in_order
from shareledger.operators.positions import shareholder_positions
from shareledger.sources.market import IncompleteChange, load_market, market_from_rows
from shareledger.sources.schema import MARKET_TABLES

from .conftest import data_dir
from .hand_ledger import ROWS, money, q, rate

D = Decimal


def rounded(x, places):
    return x.quantize(D(1).scaleb(-places), ROUND_HALF_UP)


class PlainMarket:
    """The tables as Python lists; requests change them one at a time."""

    def __init__(self, m):
        self.t = {name: [r.asDict() for r in m.table(name).collect()] for name in MARKET_TABLES}
        self.t["trade"] = list({r["trade_id"]: r for r in self.t["trade"]}.values())
        self.conversion = {(r["from_currency_id"], r["to_currency_id"]): r["exchange_rate"] for r in self.t["conversion"]}

    def next_id(self, table, column):
        return max((r[column] for r in self.t[table] if r[column] is not None), default=0) + 1

    def named(self, table, name):
        return [r for r in self.t[table] if name is not None and r["name"] == name]

    def apply(self, r):
        out = {"shareholder_id": None, "stock_id": None, "first_trade_id": None, "trades": 0}
        reason = getattr(self, r["kind"], lambda *_: "unknown_kind")(r, out)
        return r["request_id"], r["kind"], reason is None, reason, *out.values()

    def add_party(self, kind, out):
        out["shareholder_id"] = self.next_id("shareholder", "shareholder_id")
        self.t["shareholder"].append({"shareholder_id": out["shareholder_id"], "type": kind})

    def add_direct_holder(self, r, out):
        self.add_party("Direct_Holder", out)
        self.t["direct_holder"].append({"direct_holder_id": out["shareholder_id"], "first_name": r["first_name"] or None, "last_name": r["last_name"] or None})

    def delete_direct_holder(self, r, out):
        gone = lambda p: p["first_name"] and p["last_name"] and (p["first_name"], p["last_name"]) == (r["first_name"], r["last_name"])
        self.t["direct_holder"] = [p for p in self.t["direct_holder"] if not gone(p)]

    def add_company(self, r, out):
        places = [p["place_id"] for p in self.t["place"] if r["city"] and r["country"] and (p["city"], p["country"]) == (r["city"], r["country"])]
        if len(places) > 1:
            return "ambiguous_place"
        self.add_party("Company", out)
        self.t["company"].append({"company_id": out["shareholder_id"], "name": r["name"], "place_id": places[0] if places else None,
                                  "stock_id": None, "starting_price": None, "currency_id": None})

    def declare_stock(self, r, out):
        companies = self.named("company", r["company_name"])
        if len(companies) != 1:
            return "ambiguous_company" if companies else "unknown_company"
        if companies[0]["stock_id"] is None:
            out["stock_id"] = self.next_id("company", "stock_id")
            currency = self.named("currency", r["currency_name"])
            companies[0].update(stock_id=out["stock_id"], starting_price=r["starting_price"], currency_id=currency[0]["currency_id"] if currency else None)
            self.t["shares_authorized"].append({"stock_id": out["stock_id"], "time_start": r["requested_at"], "time_end": None, "authorized": r["authorized"]})

    def add_listing(self, r, stock, exchange, price, start):
        self.t["stock_listing"].append({"stock_id": stock, "stock_ex_id": exchange, "stock_symbol": r["stock_symbol"]})
        self.t["stock_price"].append({"stock_id": stock, "stock_ex_id": exchange, "price": price, "time_start": start, "time_end": None})

    def is_listed(self, stock, exchange):
        return any((s["stock_id"], s["stock_ex_id"]) == (stock, exchange) for s in self.t["stock_listing"])

    def list_stock(self, r, out):
        company = next((c for c in self.t["company"] if c["stock_id"] is not None and c["stock_id"] == r["stock_id"]), None)
        exchange = next((e for e in self.t["stock_exchange"] if e["stock_ex_id"] == r["stock_ex_id"]), None)
        if not company or not exchange:
            return "unknown_exchange" if company else "unknown_stock"
        if self.is_listed(r["stock_id"], r["stock_ex_id"]):
            return "already_listed"
        if company["starting_price"] is None or company["currency_id"] is None:
            return "no_price"
        if (company["currency_id"], exchange["currency_id"]) not in self.conversion:
            return "no_rate"
        price = rounded(company["starting_price"] * self.conversion[company["currency_id"], exchange["currency_id"]], 2)
        self.add_listing(r, r["stock_id"], r["stock_ex_id"], price, r["requested_at"])

    def list_stock_at_price(self, r, out):
        companies, exchanges = self.named("company", r["company_name"]), self.named("stock_exchange", r["exchange_name"])
        if len(companies) != 1:
            return "ambiguous_company" if companies else "unknown_company"
        if companies[0]["stock_id"] is None:
            return "no_stock"
        if len(exchanges) != 1:
            return "ambiguous_exchange" if exchanges else "unknown_exchange"
        if self.is_listed(companies[0]["stock_id"], exchanges[0]["stock_ex_id"]):
            return "already_listed"
        if r["price"] is None:
            return "no_price"
        start = datetime.combine(r["requested_at"].date(), datetime.min.time())
        self.add_listing(r, companies[0]["stock_id"], exchanges[0]["stock_ex_id"], r["price"], start)

    def change_shares(self, r, out, up):
        factor = r["factor"]
        if factor is None or not (factor > 1 if up else 0 < factor < 1):
            return "bad_factor"
        company = next((c for c in self.t["company"] if c["stock_id"] is not None and c["stock_id"] == r["stock_id"]), None)
        authorized = {a["authorized"] for a in self.t["shares_authorized"] if a["stock_id"] == r["stock_id"] and a["time_end"] is None}
        if not company or len(authorized) != 1:
            return "ambiguous_authorization" if company and authorized else "unknown_stock"
        issuer, authorized, trades = company["company_id"], authorized.pop(), [t for t in self.t["trade"] if t["stock_id"] == r["stock_id"]]
        sold = [t["shares"] for t in trades if t["seller_id"] == issuer]
        outstanding = sum(sold) - sum(t["shares"] for t in trades if t["buyer_id"] == issuer)
        if up and not sold:
            return "no_outstanding"
        if up and not outstanding < authorized:
            return "not_below_authorized"
        if up and outstanding * factor > authorized:
            return "exceeds_authorized"
        held, known = defaultdict(D), {s["shareholder_id"] for s in self.t["shareholder"]} - {issuer}
        for t in trades:
            held[t["buyer_id"]] += t["shares"]
            held[t["seller_id"]] -= t["shares"]
        for holder in sorted(h for h, n in held.items() if n and h in known):
            id_ = self.next_id("trade", "trade_id") if not out["trades"] else out["first_trade_id"] + out["trades"]
            shares = rounded(held[holder] * (factor - 1 if up else 1 - factor), 6)
            self.t["trade"].append({"trade_id": id_, "stock_id": r["stock_id"], "transaction_time": r["requested_at"], "shares": shares, "stock_ex_id": None,
                                    "price_total": None, "buyer_id": holder if up else issuer, "seller_id": issuer if up else holder})
            out["first_trade_id"], out["trades"] = out["first_trade_id"] or id_, out["trades"] + 1

    def split_stock(self, r, out):
        return self.change_shares(r, out, True)

    def reverse_split(self, r, out):
        return self.change_shares(r, out, False)


def made_up_log():
    """A company that is added, declared, listed and split within one log, among requests that fail before or after."""
    at = datetime(2024, 5, 1, 10)
    split = lambda stock, factor, kind="split_stock": dict(kind=kind, stock_id=stock, factor=factor and rate(factor))
    declare = lambda name, **more: dict(kind="declare_stock", company_name=name, authorized=q(9000), starting_price=money(7), currency_name="Dollar") | more
    list_at = lambda name, price: dict(kind="list_stock_at_price", company_name=name, exchange_name="Tokyo Stock Exchange", stock_symbol="ELM", price=price and money(price))
    by_id = lambda stock, exchange: dict(kind="list_stock", stock_id=stock, stock_ex_id=exchange, stock_symbol="X")
    company = dict(kind="add_company", name="Elm", city="Tokyo", country="Japan")
    person = dict(kind="add_direct_holder", first_name="Di", last_name="Moss")
    gone = dict(kind="delete_direct_holder", first_name="Di", last_name="Moss")
    steps = [
        declare("Elm"), split(104, "1.5"), by_id(104, 1), gone, company, person, list_at("Elm", 5), declare("Elm"), declare("Elm"), gone, person,
        split(104, "1.5"), list_at("Elm", None), by_id(104, 2), list_at("Elm", 6), by_id(104, 1), by_id(104, 1), split(104, "1.333333"),
        split(104, "40"), split(104, "0.3", "reverse_split"), split(104, "2"), split(104, None), company, declare("Elm"), list_at("Elm", 9),
        split(101, "1.1"), split(101, "1.1"), split(101, "0.000001", "reverse_split"), split(101, "0.000001", "reverse_split"), split(103, "2"),
        split(103, "0.5", "reverse_split"), declare("Dogwood", currency_name="Shell"), by_id(105, 1), dict(kind="merge"), dict(person, first_name=""),
    ]
    names = ["request_id", "kind", "requested_at", "first_name", "last_name", "name", "city", "country", "company_name", "authorized", "starting_price",
             "currency_name", "stock_id", "stock_ex_id", "exchange_name", "stock_symbol", "price", "factor"]
    return [tuple((s | dict(request_id=3 * i + 1, requested_at=at + timedelta(hours=i))).get(n) for n in names) for i, s in enumerate(steps)]


def check(m, log, folder, root=None):
    plain = PlainMarket(m)
    change = apply_in_order(m, log)
    expected = [plain.apply(r.asDict()) for r in log.orderBy("request_id").collect()]
    assert [tuple(r) for r in change.write(folder).orderBy("request_id").collect()] == expected
    after = load_market(m.spark, root, folder) if root else change.market
    for name in MARKET_TABLES:
        rows = after.trade.dropDuplicates(["trade_id"]) if name == "trade" else after.table(name)
        columns = MARKET_TABLES[name].names
        assert sorted((tuple(r) for r in rows.collect()), key=repr) == sorted((tuple(r[c] for c in columns) for r in plain.t[name]), key=repr), name
    return expected


def test_made_up_log_matches_a_plain_loop(spark, tmp_path):
    # the ledger already names a stock, a company and a person that only come with the log
    early = [(20, 104, datetime(2024, 1, 1), q(3000), None, None, 11, 14), (21, 104, datetime(2024, 1, 2), q("0.5"), None, None, 12, 11),
             (22, 104, datetime(2024, 1, 2), q(7), None, None, 16, 12), (23, 104, datetime(2024, 1, 3), q(4), None, None, 14, 11)]
    m = market_from_rows(spark, **{**ROWS, "trade": ROWS["trade"] + early, "change_requests": made_up_log()})
    outcome = check(m, m.change_requests, str(tmp_path / "changes"))
    accepted = [r for r in outcome if r[1] in ("split_stock", "reverse_split") and r[2]]
    assert len(accepted) >= 7 and {r[3] for r in outcome} >= {"unknown_company", "ambiguous_company", "no_stock", "already_listed", "exceeds_authorized"}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_log_matches_a_plain_loop(spark, tmp_path, dataset):
    root = data_dir(dataset)
    m = load_market(spark, root)
    check(m, m.change_requests, str(tmp_path / "changes"), root)


def test_empty_log(spark):
    m = market_from_rows(spark, **ROWS)
    change = apply_in_order(m, m.change_requests)
    assert change.outcome.count() == 0 and change.market.trade.count() == len(ROWS["trade"])


def test_a_stopped_close_goes_on_and_books_nothing_twice(spark, tmp_path, monkeypatch):
    root, folder = data_dir("sf0.001"), str(tmp_path / "close")
    m = load_market(spark, root)
    loaded = m.replace(trade=quality.trade_ingest(m))
    plain = PlainMarket(loaded)
    for r in m.change_requests.orderBy("request_id").collect():
        plain.apply(r.asDict())

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    for name in ("mark_complete", "apply_in_order", "stats_from_flows"):
        original = getattr(close, name)
        if name == "mark_complete":  # let the step begin, then stop before its end
            calls = iter([original, stop])
            monkeypatch.setattr(close, name, lambda *a: next(calls)(*a))
        else:
            monkeypatch.setattr(close, name, stop)
        with pytest.raises(Stopped):
            close.close_books(spark, root, folder)
        monkeypatch.setattr(close, name, original)
    first = {tuple(r) for r in close.close_books(spark, root, folder).collect()}
    monkeypatch.setattr(close, "apply_in_order", stop)  # a complete close is only read
    assert {tuple(r) for r in close.close_books(spark, root, folder).collect()} == first

    after = market_from_rows(spark, **{n: [tuple(r[c] for c in MARKET_TABLES[n].names) for r in plain.t[n]] for n in ("trade", "shareholder", "company")})
    held = {(r.shareholder_id, r.stock_id): r.shares for r in shareholder_positions(after).collect() if r.shares is not None}
    assert {(r[0], r[2]): r[3] for r in first} == held
    issuers = {c["stock_id"]: c["company_id"] for c in plain.t["company"] if c["stock_id"]}
    for _, _, stock, shares, outstanding, share in first:
        sold = [t["shares"] for t in plain.t["trade"] if (t["stock_id"], t["seller_id"]) == (stock, issuers[stock])]
        bought = [t["shares"] for t in plain.t["trade"] if (t["stock_id"], t["buyer_id"]) == (stock, issuers[stock])]
        assert outstanding == (sum(sold) - sum(bought) if sold else None)
        assert share == (rounded(shares / outstanding * 100, 2) if outstanding else None)


def test_half_written_changes_are_refused(spark, tmp_path):
    root = data_dir("sf0.001")
    spark.createDataFrame([(1, "Company")], "shareholder_id long, type string").write.parquet(str(tmp_path / "shareholder.parquet"))
    with pytest.raises(IncompleteChange):
        load_market(spark, root, str(tmp_path))
