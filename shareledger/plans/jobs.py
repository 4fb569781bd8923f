"""Runnable jobs: each reads a market snapshot folder and returns its result DataFrame.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet file per table,
reads the tables with their declared schemas and returns the result, which the caller
collects or writes. Reports are planned lazily; jobs that iterate, stream or write a new
snapshot do that work first.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import actions as AC
from ..operators import approx as AP
from ..operators import change_log as CL
from ..operators import changes as CH
from ..operators import close as CB
from ..operators import holdings as H
from ..operators import look_through as LT
from ..operators import models as MD
from ..operators import ownership as OW
from ..operators import positions as P
from ..operators import prices as PR
from ..operators import quality as Q
from ..operators import registry as RG
from ..operators import reports as R
from ..operators import risk as RK
from ..operators import statements as SM
from ..operators import tax_lots as TX
from ..operators import trading as TR
from ..session import Scratch, checkpoint_root, folder_for, run_folder
from ..sources.positions_table import PositionsTable
from ..streaming import streams as ST
from ..streaming.sinks import SnapshotTable
from ..sources.market import load_market, table_path
from ..sources.schema import MARKET_TABLES


def _publish(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """Replace the published table ``name`` under the shared folder; returns it as written."""
    return SnapshotTable(spark, os.path.join(checkpoint_root(spark), "published", name), table.schema).replace(table)


def shareholder_positions(spark: SparkSession, root: str) -> DataFrame:
    """Net shares per holder and stock, written as the current positions table."""
    return _publish(spark, "shareholder_positions", P.shareholder_positions(load_market(spark, root)))


def stock_stats(spark: SparkSession, root: str) -> DataFrame:
    """Authorized and outstanding shares, written as the current statistics table."""
    return _publish(spark, "stock_stats", P.stock_stats(load_market(spark, root)))


def authorized_utilization(spark: SparkSession, root: str) -> DataFrame:
    return R.authorized_utilization(load_market(spark, root))


def direct_holder_stakes(spark: SparkSession, root: str) -> DataFrame:
    return R.direct_holder_stakes(load_market(spark, root))


def institutional_stakes(spark: SparkSession, root: str) -> DataFrame:
    return R.institutional_stakes(load_market(spark, root))


def large_trades(spark: SparkSession, root: str) -> DataFrame:
    return R.large_trades(load_market(spark, root), min_shares=50000)


def last_trade_per_listing(spark: SparkSession, root: str) -> DataFrame:
    return R.last_trade_per_listing(load_market(spark, root))


def last_trade_per_listing_literal(spark: SparkSession, root: str) -> DataFrame:
    return R.last_trade_per_listing(load_market(spark, root), literal=True)


def last_trade_per_exchange_listing(spark: SparkSession, root: str) -> DataFrame:
    return R.last_trade_per_listing(load_market(spark, root), per_exchange=True)


def largest_trades(spark: SparkSession, root: str) -> DataFrame:
    return R.largest_trades(load_market(spark, root))


def top_trades_by_value(spark: SparkSession, root: str) -> DataFrame:
    return R.top_trades_by_value(load_market(spark, root))


def most_traded_stocks(spark: SparkSession, root: str) -> DataFrame:
    return R.most_traded_stocks(load_market(spark, root))


def top_stocks_per_exchange(spark: SparkSession, root: str) -> DataFrame:
    return R.top_stocks_per_exchange(load_market(spark, root))


def exchange_trade_companies(spark: SparkSession, root: str) -> DataFrame:
    """Trades on the exchange whose id is 1, found again by its name."""
    m = load_market(spark, root)
    first = m.stock_exchange.filter("stock_ex_id = 1").select("name").limit(1).collect()
    return R.exchange_trade_companies(m, first[0][0] if first else "")


def companies_with_trades(spark: SparkSession, root: str) -> DataFrame:
    return R.companies_with_trades(load_market(spark, root))


def short_positions(spark: SparkSession, root: str) -> DataFrame:
    return R.short_positions(load_market(spark, root))


# -- positions at a past moment ------------------------------------------------------------

AS_OF = dt.datetime(2020, 1, 1)


def positions_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Holdings from the trades executed before 2020-01-01."""
    return P.shareholder_positions(load_market(spark, root), as_of=AS_OF)


def stock_stats_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Stock statistics at 2020-01-01, with the authorization valid then."""
    return P.stock_stats(load_market(spark, root), as_of=AS_OF)


# -- trading activity ----------------------------------------------------------------------


def daily_stock_volume(spark: SparkSession, root: str) -> DataFrame:
    return TR.daily_stock_volume(load_market(spark, root).trade)


def daily_vwap(spark: SparkSession, root: str) -> DataFrame:
    return TR.daily_vwap(load_market(spark, root).trade)


def listing_volatility(spark: SparkSession, root: str) -> DataFrame:
    return TR.listing_volatility(load_market(spark, root).trade)


def trade_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return TR.trade_price_outliers(load_market(spark, root).trade)


def self_trades(spark: SparkSession, root: str) -> DataFrame:
    return TR.self_trades(load_market(spark, root).trade)


def round_trip_trades(spark: SparkSession, root: str) -> DataFrame:
    return TR.round_trip_trades(load_market(spark, root).trade)


def late_bookings(spark: SparkSession, root: str) -> DataFrame:
    return TR.late_bookings(load_market(spark, root).trade)


def stale_listings(spark: SparkSession, root: str) -> DataFrame:
    m = load_market(spark, root)
    return TR.stale_listings(m.trade, m.stock_listing)


def holder_activity(spark: SparkSession, root: str) -> DataFrame:
    m = load_market(spark, root)
    return TR.holder_activity(m.trade, m.shareholder)


def trade_kinds(spark: SparkSession, root: str) -> DataFrame:
    m = load_market(spark, root)
    return TR.trade_kinds(m.trade, m.company)


def outstanding_history(spark: SparkSession, root: str) -> DataFrame:
    m = load_market(spark, root)
    return TR.outstanding_history(m.trade, m.company)


def annual_turnover(spark: SparkSession, root: str) -> DataFrame:
    m = load_market(spark, root)
    return TR.annual_turnover(m.trade, m.company)


def authorization_breaches(spark: SparkSession, root: str) -> DataFrame:
    return TR.authorization_breaches(load_market(spark, root))


# -- prices and valuation ------------------------------------------------------------------


def current_listing_prices(spark: SparkSession, root: str) -> DataFrame:
    return PR.current_listing_prices(load_market(spark, root))


def listing_price_gaps(spark: SparkSession, root: str) -> DataFrame:
    return PR.listing_price_gaps(load_market(spark, root))


def price_at_trade_time(spark: SparkSession, root: str) -> DataFrame:
    return PR.price_at_trade_time(load_market(spark, root))


def trade_value_base_currency(spark: SparkSession, root: str) -> DataFrame:
    return PR.trade_value_base_currency(load_market(spark, root))


def position_values(spark: SparkSession, root: str) -> DataFrame:
    return PR.position_values(load_market(spark, root))


def holder_portfolio_value(spark: SparkSession, root: str) -> DataFrame:
    return PR.holder_portfolio_value(load_market(spark, root))


def exchange_monthly_turnover(spark: SparkSession, root: str) -> DataFrame:
    return PR.exchange_monthly_turnover(load_market(spark, root))


def market_value_history(spark: SparkSession, root: str) -> DataFrame:
    return PR.market_value_history(load_market(spark, root))


def sale_cost_basis(spark: SparkSession, root: str) -> DataFrame:
    return TX.sale_cost_basis(load_market(spark, root))


def missing_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    return PR.missing_conversion_rates(load_market(spark, root))


# -- holdings ------------------------------------------------------------------------------


def top_holders_per_stock(spark: SparkSession, root: str) -> DataFrame:
    return H.top_holders_per_stock(load_market(spark, root))


def holder_count_per_stock(spark: SparkSession, root: str) -> DataFrame:
    return H.holder_count_per_stock(load_market(spark, root))


def ownership_concentration(spark: SparkSession, root: str) -> DataFrame:
    return H.ownership_concentration(load_market(spark, root))


def common_ownership(spark: SparkSession, root: str) -> DataFrame:
    return H.common_ownership(load_market(spark, root))


def reconcile_outstanding(spark: SparkSession, root: str) -> DataFrame:
    return H.reconcile_outstanding(load_market(spark, root))


def cross_holdings(spark: SparkSession, root: str) -> DataFrame:
    return H.cross_holdings(load_market(spark, root))


def major_holding_crossings(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a holder rises to or falls below 5% of a stock's outstanding shares."""
    return H.major_holding_crossings(load_market(spark, root))


# -- registry changes and corporate actions ------------------------------------------------
# Each job writes what it changes, its outcome and the rejected requests to a fresh folder, which
# ``load_market`` can lay over the snapshot, and returns the outcome.


def _market_and_log(spark: SparkSession, root: str):
    m = load_market(spark, root)
    return m, m.change_requests


def add_direct_holders(spark: SparkSession, root: str) -> DataFrame:
    m, log = _market_and_log(spark, root)
    return RG.add_direct_holders(m, RG.requests_of(log, "add_direct_holder")).write(run_folder(spark, "add_direct_holders"))


def add_companies(spark: SparkSession, root: str) -> DataFrame:
    m, log = _market_and_log(spark, root)
    return RG.add_companies(m, RG.requests_of(log, "add_company")).write(run_folder(spark, "add_companies"))


def allocate_shareholder_ids(spark: SparkSession, root: str) -> DataFrame:
    m, log = _market_and_log(spark, root)
    return RG.allocate_shareholder_ids(m, log)


def delete_direct_holders(spark: SparkSession, root: str) -> DataFrame:
    m, log = _market_and_log(spark, root)
    return RG.delete_direct_holders(m, RG.requests_of(log, "delete_direct_holder")).write(run_folder(spark, "delete_direct_holders"))


def resolve_company_names(spark: SparkSession, root: str) -> DataFrame:
    m, log = _market_and_log(spark, root)
    return RG.resolve_company_names(m, log)


def declare_stocks(spark: SparkSession, root: str) -> DataFrame:
    m, log = _market_and_log(spark, root)
    return RG.declare_stocks(m, RG.requests_of(log, "declare_stock")).write(run_folder(spark, "declare_stocks"))


def declare_stocks_unchecked(spark: SparkSession, root: str) -> DataFrame:
    m, log = _market_and_log(spark, root)
    return RG.declare_stocks(m, RG.requests_of(log, "declare_stock"), check_existing=False).write(run_folder(spark, "declare_stocks_unchecked"))


def list_stocks(spark: SparkSession, root: str) -> DataFrame:
    m, log = _market_and_log(spark, root)
    return RG.list_stocks(m, RG.requests_of(log, "list_stock")).write(run_folder(spark, "list_stocks"))


def list_stocks_literal(spark: SparkSession, root: str) -> DataFrame:
    m, log = _market_and_log(spark, root)
    return RG.list_stocks(m, RG.requests_of(log, "list_stock"), literal=True).write(run_folder(spark, "list_stocks_literal"))


def list_stocks_at_price(spark: SparkSession, root: str) -> DataFrame:
    m, log = _market_and_log(spark, root)
    return RG.list_stocks_at_price(m, RG.requests_of(log, "list_stock_at_price")).write(run_folder(spark, "list_stocks_at_price"))


def split_stocks(spark: SparkSession, root: str) -> DataFrame:
    m, log = _market_and_log(spark, root)
    return AC.split_stocks(m, RG.requests_of(log, "split_stock")).write(run_folder(spark, "split_stocks"))


def split_stocks_literal(spark: SparkSession, root: str) -> DataFrame:
    m, log = _market_and_log(spark, root)
    return AC.split_stocks(m, RG.requests_of(log, "split_stock"), literal=True).write(run_folder(spark, "split_stocks_literal"))


def reverse_split_stocks(spark: SparkSession, root: str) -> DataFrame:
    m, log = _market_and_log(spark, root)
    return AC.reverse_split_stocks(m, RG.requests_of(log, "reverse_split")).write(run_folder(spark, "reverse_split_stocks"))


# -- periodic holder reports ----------------------------------------------------------------


def holder_statements(spark: SparkSession, root: str) -> DataFrame:
    """Yearly statements of every shareholder, written as a published table."""
    return _publish(spark, "holder_statements", SM.holder_statements(load_market(spark, root)))


def month_end_restatements(spark: SparkSession, root: str) -> DataFrame:
    return SM.month_end_restatements(load_market(spark, root))


def holder_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    return RK.holder_value_at_risk(load_market(spark, root))


# -- the whole change log ------------------------------------------------------------------


def change_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every request's fate; the rejected ones are also set aside in a table of their own."""
    m, log = _market_and_log(spark, root)
    checked = Scratch(spark, "change_request_validation").settle(CH.change_request_validation(m, log))
    _publish(spark, "rejected_requests", checked.filter("not accepted"))
    return checked


def apply_change_requests(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change log and write what it changes; returns the new row count of each table."""
    m, log = _market_and_log(spark, root)
    folder = run_folder(spark, "apply_change_requests")
    CH.apply_change_requests(m, log).write(folder)
    written = load_market(spark, root, folder)
    counts = None
    for name in MARKET_TABLES:
        c = written.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def apply_change_requests_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change log in order and write what it changes; returns what became of each request."""
    m, log = _market_and_log(spark, root)
    return CL.apply_in_order(m, log).write(run_folder(spark, "apply_change_requests_outcome"))


def _input_folder(spark: SparkSession, job: str, root: str) -> str:
    return folder_for(spark, job, *[table_path(root, name) for name in (*MARKET_TABLES, "change_requests")])


def ledger_close(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw trades, apply the change log and publish who holds what; repeated, it books nothing twice."""
    return CB.close_books(spark, root, _input_folder(spark, "ledger_close", root))


# -- data quality ---------------------------------------------------------------------------


def trade_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw trades into the ledger of these files, with the invalid ones set aside; repeated, it adds nothing."""
    return Q.ingest_trades(load_market(spark, root), _input_folder(spark, "trade_ingest", root))


def trade_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return Q.trade_quarantine(load_market(spark, root))


def snapshot_validation(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "snapshot_validation", Q.snapshot_validation(load_market(spark, root)))


def company_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return Q.company_name_collisions(load_market(spark, root).company)


def direct_holder_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return Q.direct_holder_duplicates(load_market(spark, root).direct_holder)


# -- streams over the ledger --------------------------------------------------------------
# Each job streams the snapshot's trade files to completion (available-now trigger) with
# its checkpoint and output in a fresh folder under the session's checkpoint folder, and
# returns the table the stream maintains.


def _stream_run(spark: SparkSession, name: str) -> ST.StreamRun:
    return ST.StreamRun.under(run_folder(spark, name))


def positions_stream(spark: SparkSession, root: str) -> DataFrame:
    run = _stream_run(spark, "positions_stream")
    ST.positions_stream(spark, root, run)
    return ST.read_positions(load_market(spark, root), run)


def daily_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    run = _stream_run(spark, "daily_volume_stream")
    ST.daily_volume_stream(spark, root, run)
    return ST.read_snapshot(spark, run, ST.DAILY)


def exchange_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    run = _stream_run(spark, "exchange_hourly_stream")
    ST.exchange_hourly_stream(spark, root, run)
    return ST.read_snapshot(spark, run, ST.HOURLY)


def large_trade_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    run = _stream_run(spark, "large_trade_alerts_stream")
    ST.large_trade_alerts_stream(load_market(spark, root), root, run)
    return ST.read_alerts(spark, run)


def holder_trading_sessions(spark: SparkSession, root: str) -> DataFrame:
    run = _stream_run(spark, "holder_trading_sessions")
    ST.holder_sessions_stream(spark, root, run)
    return ST.read_snapshot(spark, run, ST.SESSIONS)


# -- incremental positions ------------------------------------------------------------------

MERGE_FROM = dt.datetime(2024, 1, 1)


def positions_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Build the positions table from trades before 2024-01-01, then merge in the later ones."""
    m = load_market(spark, root)
    table = PositionsTable(spark, run_folder(spark, "positions_incremental_merge"))
    before = F.col("transaction_time") < F.lit(MERGE_FROM).cast("timestamp_ntz")
    table.merge(m.trade.filter(before))
    table.merge(m.trade.filter(~before))
    return table.positions(m.shareholder, m.company)


# -- sketches and samples -------------------------------------------------------------------


def approx_distinct_holders_per_stock(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_distinct_holders_per_stock(load_market(spark, root).trade)


def approx_trade_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_trade_size_quantiles(load_market(spark, root).trade)


def approx_heavy_hitter_holders(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_heavy_hitter_holders(load_market(spark, root).trade)


def approx_daily_distinct_traders(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_daily_distinct_traders(load_market(spark, root).trade)


def trade_sample_per_stock(spark: SparkSession, root: str) -> DataFrame:
    return AP.trade_sample_per_stock(load_market(spark, root).trade)


# -- ownership graph ------------------------------------------------------------------------


def control_chains(spark: SparkSession, root: str) -> DataFrame:
    return OW.control_chains(load_market(spark, root))


def cross_holding_cycles(spark: SparkSession, root: str) -> DataFrame:
    return OW.cross_holding_cycles(load_market(spark, root))


def holder_look_through(spark: SparkSession, root: str) -> DataFrame:
    """What the holders on the watch list own of each company, through all chains."""
    m = load_market(spark, root)
    return LT.holder_look_through(m, m.watched_holder)


def ultimate_ownership(spark: SparkSession, root: str) -> DataFrame:
    return OW.ultimate_ownership(load_market(spark, root))


# -- models -------------------------------------------------------------------------------


def fat_finger_trade_scores(spark: SparkSession, root: str) -> DataFrame:
    return MD.fat_finger_trade_scores(load_market(spark, root))


def holder_segments(spark: SparkSession, root: str) -> DataFrame:
    return MD.holder_segments(load_market(spark, root))
