"""Small end-to-end cases that check reported figures against hand-calculated values."""

from datetime import date

from hearthledger.cashflow import jobs as cashflow
from hearthledger.portfolio import jobs as portfolio
from hearthledger.securities import jobs as securities
from hearthledger.workbooks import jobs as workbooks
from tests.support import collect_as_lines, make_tab_cells, write_inputs


def test_workbook_load_produces_cashflow_statements_and_balances(
    spark, input_dir, store_dir
):
    metrics = {
        3: {1: "Salary", 2: "Job", 11: "2016"},
        18: ["Rent", "Needs"],
        19: {1: "Cinema", 2: "Wants", 10: "Balance BOY", 11: "5,000"},
    }
    tabs = {
        "Metrics": metrics,
        "JAN": {
            2: ["Salary", "1,200", "", "", "Rent", "400"],
            3: {5: "Cinema", 6: "50"},
        },
        "FEB": {
            2: {5: "Rent", 6: "300"},
            3: {5: "Cinema", 6: "30"},
            5: {5: "Rent", 6: "9"},
        },
        "Forecast": {
            8: ["Salary", "1000", "1200", "1200"],
            23: ["Rent", "450", "400"],
            24: ["Cinema", "0", "20"],
        },
        "Report": {8: ["", "1200"], 23: ["", "400", "300"], 24: ["", "50", "30"]},
    }
    write_inputs(
        input_dir,
        sheet_cells=[
            cell
            for name, rows in tabs.items()
            for cell in make_tab_cells(1, 1, name, rows)
        ],
        tr_account=[(1, 1, "Salary", 1), (2, 1, "Rent", 4)],
        tr_balance=[(1, "2015-01-01", 1)],
        tr_transaction=[
            (1, "2015_11_R_2", 1000, 1, "", "2015-11-01", 1),
            (1, "2015_12_C_2", -400, 2, "", "2015-12-01", 1),
            (1, "2016_1_C_23_F", -450, 2, "stale forecast", "2016-01-01", 2),
        ],
    )
    job_args = spark, input_dir, store_dir

    ledger_df = workbooks.load_cashflow(*job_args, date(2016, 2, 15))
    assert collect_as_lines(
        ledger_df.filter("version_code = 2"), "entry_id", "amount"
    ) == [
        "2016_2_C_23_F -100",
        "2016_2_R_8_F 1200",
        "2016_3_R_8_F 1200",
    ]
    assert collect_as_lines(cashflow.cashflow_by_month(*job_args)) == [
        "1 2015 11 1000 1000 None 1000 0 0 0 0 0",
        "1 2015 12 -400 None -400 0 0 0 -400 0 0",
        "1 2016 1 750 1200 -450 1200 0 0 -400 -50 0",
        "1 2016 2 770 1200 -430 1200 0 0 -400 -30 0",
        "1 2016 3 1200 1200 None 1200 0 0 0 0 0",
    ]
    assert collect_as_lines(
        cashflow.cashflow_by_year(*job_args), "year", "cashflow", "revenues", "costs"
    ) == [
        "2015 600 1000 -400",
        "2016 2720 3600 -880",
    ]
    assert collect_as_lines(
        cashflow.balance_by_month(*job_args), "t_date", "balance_bop", "balance_eop"
    ) == [
        "2015-11-01 4400 5400",
        "2015-12-01 5400 5000",
        "2016-01-01 5000 5750",
        "2016-02-01 5750 6520",
        "2016-03-01 6520 7720",
    ]
    assert collect_as_lines(cashflow.cash_position(*job_args)) == ["1 cash 5420"]


def test_quotes_and_reports_produce_analysis_mart_and_signals(spark, input_dir):
    quotes = {
        "2015-06-30": (450, "27.00"),
        "2015-07-01": (500, "27.00"),
        "2016-01-04": (550, "27.00"),
        "2016-05-11": (700, "27.00"),
        "2016-05-12": (121, None),
        "2016-05-31": (125, "27.50"),
    }
    dividends = {"2015-07-01": "4.25", "2016-04-20": "5.25", "2016-09-01": "1.00"}
    lots = [(1, 10, None), (1, 5, None), (1, 7, "2016-01-01"), (2, 3, None)]
    write_inputs(
        input_dir,
        stock=[
            (1, "AAA", 1000, "EUR", "A", 1, [("2016-05-11", 5)]),
            (2, "BBB", *[None] * 5),
        ],
        st_price=[(1, price, day) for day, (price, _) in quotes.items()]
        + [(2, 40, "2016-05-30")],
        exchange_rate=[(day, "EUR", rate) for day, (_, rate) in quotes.items() if rate],
        st_report=[
            (1, "2015-07-01", 2015, 2, 1, 9000, 4000, 2001, 201),
            (1, "2016-01-01", 2015, 2, 2, 9500, 4200, 2200, 220),
            (1, "2016-04-01", 2016, 4, 1, 9800, 4400, 1200, 150),
        ],
        st_dividends=[(1, day, net, None, 0, net) for day, net in dividends.items()],
        st_trades=[
            (1, stock_id, quantity, "2015-01-01", 1, 0, sell_date, None, None)
            for stock_id, quantity, sell_date in lots
        ],
    )
    as_of = date(2016, 6, 1)

    mart_df = securities.stock_analysis(spark, input_dir, as_of=as_of).filter(
        "ticker = 'AAA'"
    )
    metric_cols = (
        "price profit_last_4q revenue_last_4q debt_percent roe npm pe pb ps".split()
    )
    assert collect_as_lines(mart_df, "b_date", *metric_cols) == [
        "2015-06-30 90.00 None None None None None None None None",
        "2015-07-01 100.00 202 2002 1.25 0.0505 0.1009 18.34 0.93 1.85",
        "2016-01-04 110.00 422 4202 1.26 0.1005 0.1004 9.65 0.97 0.97",
        "2016-05-11 140.00 471 4401 1.23 0.1070 0.1070 11.01 1.18 1.18",
        "2016-05-12 121.00 471 4401 None 0.1070 0.1070 None None None",
        "2016-05-31 125.00 471 4401 1.23 0.1070 0.1070 9.65 1.03 1.03",
    ]
    return_cols = [
        "dividends_total_netto_czk",
        "change_percent",
        "change_percent_pa",
        "dy",
    ]
    assert collect_as_lines(mart_df, "b_date", *return_cols) == [
        "2015-06-30 10 0.50 0.25 0.0472",
        "2015-07-01 10 0.35 0.18 0.0425",
        "2016-01-04 5 0.18 0.18 0.0568",
        "2016-05-11 0 -0.11 -0.11 0.0446",
        "2016-05-12 0 0.03 0.03 0.0517",
        "2016-05-31 0 0.00 0.00 0.0500",
    ]
    signals_df = securities.stock_signals(spark, input_dir, as_of=as_of)
    assert collect_as_lines(signals_df) == ["AAA -5.99 -5.29 -5.10 -0.57"]
    assert collect_as_lines(portfolio.portfolio_value(spark, input_dir)) == [
        "1 AAA 1875"
    ]


def test_multiple_fractional_splits_round_price_only_once(spark, input_dir):
    splits = [("2016-01-01", "1.0001")] * 12
    write_inputs(
        input_dir,
        stock=[(1, "AAA", *[None] * 4, splits)],
        st_price=[(1, "1000000.00", "2016-01-01"), (1, "1000000.00", "2016-01-02")],
    )
    assert collect_as_lines(
        securities.adjust_splits(spark, input_dir), "b_date", "price"
    ) == [
        "2016-01-01 998800.78",
        "2016-01-02 1000000.00",
    ]


def test_equivalent_split_factors_round_half_away_from_zero(spark, input_dir):
    factors = [[6], ["0.0625", 16] * 5 + [6], ["0.0625"] * 40 + [16] * 40 + [6]]
    write_inputs(
        input_dir,
        stock=[
            (n, "A", *[None] * 4, [("2016-01-01", f) for f in factors[n]])
            for n in range(3)
        ],
        st_price=[
            (n, p, "2016-01-01")
            for n in range(3)
            for p in ("600.03", "600.02", "-600.03")
        ],
    )
    adjusted_prices = collect_as_lines(
        securities.adjust_splits(spark, input_dir), "price"
    )
    assert adjusted_prices == ["-100.01"] * 3 + ["100.00"] * 3 + ["100.01"] * 3
