"""Stock, portfolio and market report tests with hand-computed results for ties and boundaries."""

from datetime import date, timedelta
from itertools import accumulate
from hearthledger.plans.bootstrap import high_water_marks
from hearthledger.portfolio import jobs as portfolio
from hearthledger.securities import jobs as securities
from tests.support import make_ledger_rows, collect_as_lines, write_inputs


def june_date(day):
    return date(2016, 5, 31) + timedelta(day)


def make_stock(stock_id, currency="CZK", market=1, splits=None):
    return stock_id, f"S{stock_id}", 100, currency, None, market, splits


def quotes(stock_id, prices):
    """Build one quote row per day starting on June 1, skipping days whose price is None."""
    return [
        (stock_id, price, june_date(day))
        for day, price in enumerate(prices, 1)
        if price is not None
    ]


def make_lot(stock_id, quantity, buy_date, sell_date=None, household=1):
    return household, stock_id, quantity, buy_date, 10, 1, sell_date, None, None


def make_fundamentals(stock_ids, days):
    """Build inputs that give P/E 10, P/B 1 and a 10% dividend yield at a price of 10."""
    years = {str(day)[:4] for day in days}
    return {
        "st_report": [
            (n, "2014-01-01", 2013, 1, 1, 2000, 1000, 400, 100) for n in stock_ids
        ],
        "st_dividends": [
            (n, f"{y}-01-02", 1, None, 0, 1) for n in stock_ids for y in years
        ],
        "exchange_rate": [(day, "CZK", 1) for day in days],
    }


def test_report_coverage_distinguishes_gaps_restatements_and_overlaps(spark, input_dir):
    periods = [
        (2014, 4, 2),
        (2014, 4, 4),
        (2014, 4, 4),
        (2015, 2, 1),
        (2015, 4, 2),
        (2016, 4, 5),
    ]
    reports = [
        (1, "2016-01-01", *period, 0, 0, 0, 0) for period in [*periods, (2014, 3, 3)]
    ]
    assert collect_as_lines(
        securities.report_coverage(spark, write_inputs(input_dir, st_report=reports))
    ) == [
        "1 2014-07-01 0 0 gap",
        "1 2014-10-01 2 1 overlap",
        "1 2015-04-01 2 2 overlap",
    ]


def test_stock_screener_ranks_top_ten_by_score_then_id_on_latest_date(spark, input_dir):
    prices = [(n, 10, june_date(2)) for n in (*range(1, 12), 13)] + [
        (12, 5, june_date(2)),
        (1, 20, june_date(2)),
    ]
    write_inputs(
        input_dir,
        stock=[make_stock(n, market=None if n == 13 else 1) for n in range(1, 16)],
        st_price=[*prices, (14, 1, june_date(1)), (15, 1, june_date(2))],
        **make_fundamentals(range(1, 15), [june_date(1), june_date(2)]),
    )
    assert collect_as_lines(securities.stock_screener(spark, input_dir)) == [
        "1 1 12 S12 5.00 0.50 0.2000 -2.525729 12",
        *(f"1 {n} {n} S{n} 10.00 1.00 0.1000 -4.60517 12" for n in range(2, 11)),
    ]


def test_forward_returns_use_same_month_end_one_year_later(spark, input_dir):
    scored_quotes = [
        (5, "2015-01-05"),
        (9, "2015-01-30"),
        (10, "2015-01-30"),
        (0, "2015-01-31"),
    ]
    scored_quotes += [(10, "2015-02-27"), (20, "2015-03-31"), (10, "2015-04-30")]
    later_quotes = [
        (15, "2016-01-04"),
        (10, "2016-02-29"),
        (15, "2016-03-01"),
        (99, "2016-05-02"),
    ]
    write_inputs(
        input_dir,
        stock=[make_stock(1)],
        st_price=[(1, *quote) for quote in scored_quotes + later_quotes],
        **make_fundamentals([1], {day for _, day in scored_quotes}),
    )
    result_df = securities.score_forward_returns(spark, input_dir)
    assert collect_as_lines(result_df) == ["2015 -7 1 0 -0.25", "2015 -5 2 1 0.25"]


def test_flags_net_dividends_outside_rounding_tolerance(spark, input_dir):
    rate_net_pairs = [
        (None, "8.52"),
        (None, "8.53"),
        (None, 10),
        (27, "229.22"),
        (27, "229.21"),
    ]
    dividends = [
        (n, june_date(1), 10, rate, "0.15", net)
        for n, (rate, net) in enumerate(rate_net_pairs)
    ]
    result_df = securities.doubtful_dividends(
        spark, write_inputs(input_dir, st_dividends=dividends)
    )
    assert collect_as_lines(
        result_df, "stock_id", "expected_netto_czk", "tax_ignored"
    ) == [
        "1 8.50 False",
        "2 8.50 True",
        "4 229.50 False",
    ]


def test_rate_gaps_count_all_dated_quotes_missing_an_exchange_rate(spark, input_dir):
    write_inputs(
        input_dir,
        stock=[make_stock(1, "EUR"), make_stock(2, "eur"), make_stock(3, None)],
        st_price=quotes(1, [5, 5]) * 2
        + [(n, 5, june_date(1)) for n in (2, 3, 9)]
        + [(1, 5, None)],
        exchange_rate=[(june_date(1), "EUR", 27)],
    )
    assert collect_as_lines(securities.rate_gaps(spark, input_dir)) == [
        "2016-06-01 eur 1",
        "2016-06-02 EUR 2",
    ]


def test_quote_gaps_count_trading_days_only(spark, input_dir):
    prices = quotes(1, [5, 0, None, None, 5]) + quotes(2, [None, 5, None, 5, 5, 5])
    prices += quotes(3, [0]) + [(1, 5, None), (1, 5, june_date(1))]
    assert collect_as_lines(
        securities.quote_gaps(spark, write_inputs(input_dir, st_price=prices))
    ) == [
        "1 2016-06-02 2016-06-04 2 False",
        "1 2016-06-06 2016-06-06 1 True",
    ]


def test_price_jumps_use_inclusive_thresholds_and_exclude_recorded_splits(
    spark, input_dir
):
    prices = quotes(1, [100, 140, 110]) + quotes(2, [100, 0, None, 70, "89.99"])
    prices += quotes(3, [100, "139.99", "98.00"]) + quotes(4, [100, 20, 40])
    write_inputs(
        input_dir, st_price=prices, stock=[make_stock(4, splits=[(june_date(1), 5)])]
    )
    assert collect_as_lines(securities.price_jumps(spark, input_dir)) == [
        "1 2016-06-02 140.00 2016-06-01 100.00 True",
        "2 2016-06-04 70.00 2016-06-01 100.00 False",
        "4 2016-06-03 40.00 2016-06-02 20.00 False",
    ]


def test_max_drawdown_spans_last_peak_to_first_trough(spark, input_dir):
    prices = (
        quotes(1, [10, 8, 10, 5, 5, 10, 20, 10])
        + quotes(2, [3, 4])
        + quotes(3, [8, 0, 6, 7])
    )
    assert collect_as_lines(
        securities.max_drawdown(spark, write_inputs(input_dir, st_price=prices))
    ) == [
        "1 0.5 2016-06-03 2016-06-04 2016-06-06",
        "2 0.0 2016-06-01 2016-06-01 2016-06-02",
        "3 0.25 2016-06-01 2016-06-03 None",
    ]


def test_beta_requires_sixty_observations_and_nonzero_index_variance(spark, input_dir):
    levels = [10 * (1 + day % 2) for day in range(61)]
    index_rows = [
        (1, june_date(day), level, "px") for day, level in enumerate(levels, 1)
    ]
    index_rows += [(2, day, 5, "px") for _, day, _, _ in index_rows]
    prices = quotes(1, [level**2 for level in levels])
    prices += quotes(2, [200 / level for level in levels])
    prices += quotes(3, [7] * 61) + quotes(4, levels[:60]) + quotes(5, levels)
    stocks = [make_stock(n, market=2 if n == 5 else 1) for n in range(1, 6)]
    write_inputs(input_dir, stock=stocks, st_price=prices, macro_series=index_rows)
    assert collect_as_lines(securities.stock_beta(spark, input_dir)) == [
        "1 1 60 2.0 1.0",
        "2 1 60 -1.0 -1.0",
        "3 1 60 0.0 None",
        "5 2 60 None None",
    ]


def test_holding_weights_include_stocks_without_signals(spark, input_dir):
    lots = [make_lot(1, 1, june_date(1))] * 2 + [
        make_lot(1, 9, june_date(1), june_date(2))
    ]
    lots += [make_lot(n, 1, june_date(1)) for n in (2, 3, 9)] + [
        make_lot(2, 0, june_date(1), household=2)
    ]
    prices = (
        quotes(1, [10, 20])
        + quotes(2, [1, "19.50"])
        + quotes(3, [5])
        + quotes(9, [5, 5])
    )
    write_inputs(
        input_dir,
        stock=[make_stock(1), make_stock(2), make_stock(3)],
        st_price=[*prices, (2, 3, june_date(2))],
        st_trades=lots,
        **make_fundamentals([1], [june_date(1), june_date(2)]),
    )
    assert collect_as_lines(portfolio.holdings_with_signals(spark, input_dir)) == [
        "1 1 S1 2 40 0.6667 1.00",
        "1 2 S2 1 20 0.3333 None",
        "2 2 S2 0 0 None None",
    ]


def test_repeat_buyer_counts_in_each_year_but_once_cumulatively(spark, input_dir):
    purchases = [(2013, 1), (2013, 1), (2013, 2), (2015, 2), (2015, 3)]
    lots = [
        make_lot(9, 1, f"{year}-12-31", june_date(1), household)
        for year, household in purchases
    ]
    result_df = portfolio.distinct_buyers(
        spark, write_inputs(input_dir, st_trades=lots)
    )
    assert collect_as_lines(result_df) == ["9 2013 3 2 2", "9 2015 2 2 3"]


def test_lot_valuation_includes_buy_date_and_excludes_sell_date(spark, input_dir):
    write_inputs(
        input_dir,
        stock=[make_stock(1, splits=[(june_date(1), 2)])],
        st_price=quotes(1, [10, 0, None, 7, 8]) + quotes(2, [None, None, None, 3]),
        st_trades=[
            make_lot(1, 2, june_date(1), june_date(5)),
            make_lot(2, 1, june_date(2)),
            make_lot(1, 9, june_date(4), june_date(2)),
        ],
    )
    assert collect_as_lines(portfolio.portfolio_daily_value(spark, input_dir)) == [
        "1 2016-06-01 1 0 21.00 10.00",
        "1 2016-06-02 2 1 32.00 10.00",
        "1 2016-06-04 2 0 32.00 17.00",
        "1 2016-06-05 1 0 11.00 3.00",
    ]


def test_net_worth_includes_empty_months_and_months_before_balance_snapshot(
    spark, input_dir
):
    entries = make_ledger_rows(
        ("2015-11-01", 1, 5), ("2015-12-01", 1, 30), ("2016-02-29", 1, -7)
    )
    write_inputs(
        input_dir,
        tr_transaction=entries + make_ledger_rows(("2016-03-01", 1, 9), version=2),
        tr_balance=[(1, "2016-01-01", 100), (2, "2016-01-01", 1)],
        st_trades=[
            make_lot(1, 2, "2015-12-31", "2016-02-29"),
            make_lot(2, 1, "2015-01-01"),
        ],
        st_price=[
            (1, 4, "2014-01-02"),
            (1, "5.25", "2016-01-31"),
            (2, 9, "2016-03-01"),
        ],
    )
    assert collect_as_lines(portfolio.net_worth_by_month(spark, input_dir)) == [
        "1 2015-11-30 70 0.00 70.00",
        "1 2015-12-31 100 8.00 108.00",
        "1 2016-01-31 100 10.50 110.50",
        "1 2016-02-29 93 0.00 93.00",
    ]


def test_dividend_income_includes_buy_date_and_excludes_sell_date(spark, input_dir):
    net_dividends = [(1, 100), (2, "0.25"), (2, "0.25"), (15, 1), (16, 3)]
    write_inputs(
        input_dir,
        st_trades=[
            make_lot(1, 10, june_date(2)),
            make_lot(1, 1, june_date(2), june_date(15)),
            make_lot(1, 5, june_date(17), None, 2),
        ],
        st_dividends=[
            (1, june_date(day), 1, None, 0, net) for day, net in net_dividends
        ],
    )
    assert collect_as_lines(portfolio.dividend_income(spark, input_dir)) == [
        "1 1 2016 3 15.50 30.00"
    ]


def test_rolling_stats_require_min_observations_and_use_52_week_lookback(
    spark, input_dir
):
    alternating_prices = quotes(1, [40] + [10, 20] * 100) + [
        (1, 0, june_date(300)),
        (1, 5, june_date(2)),
    ]
    write_inputs(
        input_dir,
        st_price=alternating_prices + [(1, 20, june_date(day)) for day in (365, 366)],
    )
    result_lines = collect_as_lines(
        securities.rolling_price_stats(spark, input_dir).drop("stock_id")
    )
    assert [result_lines[n].split(" ", 1)[1] for n in (19, 21, 48, 49, 199)] == [
        "10.00 None None 10.00 40.00 None",
        "10.00 None None 10.00 40.00 0.711154",
        "20.00 None None 10.00 40.00 0.711154",
        "10.00 15.4 None 10.00 40.00 0.711154",
        "10.00 15.0 15.1 10.00 40.00 0.711154",
    ]
    assert [line.split()[5] for line in result_lines[200:]] == [
        "40.00",
        "40.00",
        "20.00",
    ]


def test_correlated_pairs_meet_threshold_and_group_into_connected_components(
    spark, input_dir
):
    # Daily log2 returns: each day the price is multiplied by two to this power. The first two
    # series are uncorrelated, the third is their sum and the fourth is the negation of the first.
    returns_a = [1, -1, 1, -1]
    returns_b = [1, 1, -1, -1]
    log_returns = {
        1: returns_a,
        2: returns_b,
        3: [2, 0, 0, -2],
        4: [-1, 1, -1, 1],
        5: returns_a,
        6: returns_a,
    }
    prices = {
        n: [2**power for power in accumulate(log_returns[n] * 15, initial=4)]
        for n in log_returns
    }
    write_inputs(
        input_dir,
        stock=[make_stock(n, market=1 + (n == 6)) for n in log_returns],
        st_price=[
            quote
            for n in log_returns
            for quote in quotes(n, prices[n][: 61 - (n == 5)])
        ],
    )
    expected_pairs = ["1 3 1 60 0.707107", "2 3 1 60 0.707107"]
    assert (
        collect_as_lines(securities.correlated_pairs(spark, input_dir))
        == expected_pairs
    )
    assert securities.correlated_pairs(spark, input_dir, min_correlation=0.71).isEmpty()
    groups = collect_as_lines(securities.correlated_stock_groups(spark, input_dir))
    assert groups == ["1 1 3 1", "2 1 3 1", "3 1 3 2", "4 4 1 0", "5 5 1 0", "6 6 1 0"]
