"""Ledger and workbook report tests with hand-computed results for ties, nulls and boundaries."""

from hearthledger.cashflow import jobs as cashflow
from hearthledger.plans.constraints import check_constraints
from hearthledger.workbooks import jobs as workbooks
from tests.support import (
    make_ledger_rows,
    collect_as_lines,
    make_tab_cells,
    write_inputs,
)

ACCOUNTS = [(1, 1, "Pay", 1), (4, 1, "Rent", 4), (5, 1, "Fund", 5), (6, 1, "Fun", 6)]
ACCOUNTS += [(9, 1, "Unknown category", 7)]


def make_workbook(year, book_no=1, **tabs):
    tabs["Metrics"] = {3: {11: str(year)}}
    return [
        cell
        for name, rows in tabs.items()
        for cell in make_tab_cells(1, book_no, name, rows)
    ]


def test_check_constraints_counts_violations_per_constraint(spark, input_dir):
    day = "2016-01-01"
    report = (2015, 1, 1, 0, 0, 0, 0)
    entries = [("a", 1, day, 1), ("a", 1, day, 2), ("A", 7, None, 3), ("b", 1, day, 0)]
    write_inputs(
        input_dir,
        tr_transaction=[
            (1, key, 5, account, None, *rest) for key, account, *rest in entries
        ],
        tr_account=[
            (1, 1, "Rent", 1),
            (2, 1, "Rent", 0),
            (3, 1, "Rent ", 7),
            (4, 2, "Rent", 6),
        ],
        tr_balance=[(1, None, 1), (1, None, 2), (1, None, 2), (1, day, 2), (2, day, 2)],
        stock=[(n, ticker, *[None] * 5) for n, ticker in enumerate(["A", "a", "A"], 1)],
        st_price=[(1, 5, day), (1, 6, day), (9, 5, None), (9, 5, None), (9, 5, day)],
        st_trades=[
            (1, 9, 1, day, 1, 0, day, None, 1),
            (1, 1, 1, day, 1, 0, None, None, None),
        ]
        * 2,
        st_dividends=[(1, day, 1, None, 0, 1)] * 2,
        st_report=[(9, day, *report)] * 4,
        exchange_rate=[(day, "EUR", 1), (day, "eur", 1)],
        macro_series=[(1, day, None, "px"), (1, day, 1, "gdp"), (1, day, 1, "gdp")],
    )
    assert collect_as_lines(check_constraints(spark, input_dir)) == [
        "exchange_rate key 0",
        "macro_series key 1",
        "macro_series required 1",
        "st_dividends reference 0",
        "st_price key 2",
        "st_price reference 3",
        "st_price required 2",
        "st_report key 3",
        "st_report reference 4",
        "st_trades reference 2",
        "st_trades required 2",
        "stock key 1",
        "tr_account key 1",
        "tr_account reference 2",
        "tr_balance key 2",
        "tr_balance required 3",
        "tr_transaction key 1",
        "tr_transaction reference 2",
        "tr_transaction required 1",
    ]


def test_budget_variance_runs_through_may_and_uses_max_of_plan_and_actual_for_june(
    spark, input_dir
):
    plan = {1: "Pay", 2: "1,000", 6: "100", 7: "50", 13: "7"}
    actual = {2: "900", 6: "130", 7: "80", 13: "999"}
    cells = make_workbook(2016, Forecast={8: ["Superseded", "1"]})
    cells += make_workbook(
        2016,
        book_no=2,
        Forecast={7: plan, 8: plan, 9: {2: "5"}, 40: plan | {1: "Rent", 7: "90"}},
        Report={8: actual, 40: actual},
    )
    cells += make_workbook(2017, book_no=3, Forecast={19: plan}) * 2
    assert collect_as_lines(
        workbooks.budget_variance(spark, write_inputs(input_dir, sheet_cells=cells))
    ) == [
        "1 2016 8 R Pay 1100 1030 -70 1 1117",
        "1 2016 40 C Rent 1100 1030 70 1 1127",
        "1 2017 19 R Pay 0 0 0 0 1157",
    ]


def test_report_tab_reconciliation_matches_on_exact_name_and_side(spark, input_dir):
    january = {
        2: ["Pay", "60", "", "", "Rent", "30"],
        3: ["Pay", "40", "", "", "rent", "5"],
    }
    report = {
        8: ["Pay", "70", "9"],
        9: ["Pay", "30"],
        10: ["", "1"],
        23: ["Rent", "35"],
    }
    cells = make_workbook(2016, JAN=january, Report=report) + make_workbook(
        2015, book_no=2, JAN=january
    )
    result_df = workbooks.report_tab_reconciliation(
        spark, write_inputs(input_dir, sheet_cells=cells)
    )
    assert collect_as_lines(result_df) == [
        "1 2016 1 C Rent 35 30 5",
        "1 2016 1 C rent 0 5 -5",
        "1 2016 2 R Pay 9 0 9",
    ]


def test_ledger_reload_diff_lists_only_changed_rows_in_loaded_years(spark, input_dir):
    day = "2016-01-01"
    existing_entries = [
        (1, "2016_1_R_2", 10, 1, None, day, 1),
        (1, "2016_1_R_3", 10, 1, "note", day, 1),
        (1, "2016_1_R_4", 10, 77, "", day, 1),
        (1, "2016_1_R_5", 10, 1, "", None, 1),
        (1, "2016_1_R_6", 11, 1, "", day, 1),
        (1, "2016_1_R_7_F", 10, 1, "", day, 2),
        (1, "2015_1_R_2", 10, 1, "", "2015-01-01", 1),
    ]
    cells = make_workbook(2016, JAN=dict.fromkeys(range(2, 6), ["Pay", "10"]))
    write_inputs(
        input_dir,
        sheet_cells=cells,
        tr_transaction=existing_entries,
        tr_account=ACCOUNTS,
    )
    assert collect_as_lines(workbooks.ledger_reload_diff(spark, input_dir)) == [
        "1 2016_1_R_3 update Pay Pay 10 10",
        "1 2016_1_R_4 update None Pay 10 10",
        "1 2016_1_R_5 insert None Pay None 10",
        "1 2016_1_R_6 delete Pay None 11 None",
    ]


def test_misparsed_amounts_exclude_decimal_truncation(spark, input_dir):
    raw_amounts = ["Amount", "1 234", "(50)", "1,234.99", "-12 Kč", ""]
    january = {row_no: ["x 1", text] for row_no, text in enumerate(raw_amounts, 1)}
    cells = (
        make_workbook(2016, JAN=january, Forecast={7: {2: "?"}, 8: {13: "?", 14: "?"}})
        * 2
    )
    assert collect_as_lines(
        workbooks.misread_amounts(spark, write_inputs(input_dir, sheet_cells=cells))
    ) == [
        "1 1 Forecast 8 13 ? 0 unreadable",
        "1 1 JAN 2 2 1 234 1 cut short",
        "1 1 JAN 3 2 (50) 0 unreadable",
    ]


def test_cashflow_rollup_groups_by_account_name_with_subtotals(spark, input_dir):
    day = "2016-03-01"
    entries = make_ledger_rows(
        (day, 1, 100), (day, 4, -30), (day, 7, -5), (day, 9, 1), (None, 1, 1)
    )
    entries += make_ledger_rows((day, 6, -8), version=2) + make_ledger_rows(
        (day, 6, -8), version=3
    )
    write_inputs(
        input_dir, tr_transaction=entries, tr_account=[*ACCOUNTS, (7, 2, "Rent", 4)]
    )
    assert collect_as_lines(cashflow.cashflow_rollup(spark, input_dir)) == [
        "1 2016 0    4 65 -8",
        "1 2016 1 Cost   3 -35 -8",
        "1 2016 1 Revenue   1 100 0",
        "1 2016 2 Cost Needs  2 -35 0",
        "1 2016 2 Cost Wants  1 0 -8",
        "1 2016 2 Revenue Job  1 100 0",
        "1 2016 3 Cost Needs Rent 2 -35 0",
        "1 2016 3 Cost Wants Fun 1 0 -8",
        "1 2016 3 Revenue Job Pay 1 100 0",
    ]


def test_spending_mix_uses_rolling_window_of_twelve_calendar_months(spark, input_dir):
    entries = make_ledger_rows(
        ("2015-01-15", 1, 32), ("2015-01-01", 4, -1), ("2015-12-01", 5, 1)
    )
    entries += make_ledger_rows(("2015-12-01", 6, -64), ("2016-01-01", 4, -3))
    write_inputs(input_dir, tr_transaction=entries, tr_account=ACCOUNTS)
    assert collect_as_lines(cashflow.spending_mix(spark, input_dir)) == [
        *(f"1 2015-{month:02}-01 1 32 0.0313 0.0000 0.0000" for month in range(1, 12)),
        "1 2015-12-01 2 32 0.0313 -0.0313 2.0000",
        "1 2016-01-01 2 0 None None None",
    ]


def test_top_cost_accounts_break_ties_by_id_and_report_share_of_positive_spending(
    spark, input_dir
):
    spending = {11: 10, 12: 50, 13: 10, 14: 10, 15: 10, 16: 10, 17: -40}
    entries = make_ledger_rows(
        *(("2016-01-01", account, -amount) for account, amount in spending.items())
    )
    entries += make_ledger_rows(
        ("2015-01-01", 12, 3), ("2015-01-01", 13, 0), ("2014-01-01", 11, -1)
    )
    write_inputs(
        input_dir, tr_transaction=entries, tr_account=[(n, 1, "A", 4) for n in spending]
    )
    assert collect_as_lines(cashflow.top_cost_accounts(spark, input_dir)) == [
        "1 2014 1 11 A 1 1.0000 None",
        "1 2016 1 12 A 50 0.5000 -3",
        "1 2016 2 11 A 10 0.1000 None",
        "1 2016 3 13 A 10 0.1000 0",
        "1 2016 4 14 A 10 0.1000 None",
        "1 2016 5 15 A 10 0.1000 None",
    ]


def test_cash_shortfall_reports_first_negative_balance_and_earliest_minimum(
    spark, input_dir
):
    flows = {5: -200, 6: 100, 7: -1, 8: -9, 9: 5, 10: -5, 11: 30}
    entries = make_ledger_rows(
        ("2015-12-01", 1, 999), *((f"2016-{m:02}-01", 77, flows[m]) for m in flows)
    )
    entries += make_ledger_rows(("2016-06-01", 1, 4), household=2, version=2)
    entries += make_ledger_rows(("2016-05-01", 1, -4), household=3)
    entries += make_ledger_rows(("2016-07-01", 1, -4), household=4)
    balances = [
        (1, "2016-01-01", 100),
        (1, "2016-01-01", 7),
        (1, "2015-01-01", 500),
        (1, None, 900),
    ]
    balances += [(2, "2017-01-01", 10), (3, "2016-01-01", 0)]
    write_inputs(input_dir, tr_transaction=entries, tr_balance=balances)
    assert collect_as_lines(cashflow.cash_shortfall(spark, input_dir)) == [
        "1 -10 2016-08-01 20 2016-07-01",
        "2 10 2016-06-01 10 None",
    ]


def test_balance_drift_sums_entries_in_half_open_interval_between_balances(
    spark, input_dir
):
    entries = make_ledger_rows(
        ("2014-12-01", 1, 1), ("2015-01-01", 1, 20), ("2016-01-01", 1, 300)
    )
    entries += make_ledger_rows(("2015-06-01", 1, 4000), version=2)
    balances = [("2015-01-01", 100), ("2016-01-01", 90), ("2016-01-01", 125), (None, 1)]
    write_inputs(
        input_dir, tr_transaction=entries, tr_balance=[(1, *row) for row in balances]
    )
    assert collect_as_lines(cashflow.balance_drift(spark, input_dir)) == [
        "1 2016-01-01 125 2015-01-01 120 5"
    ]


def test_duplicate_entries_require_date_nonzero_amount_and_identical_note(
    spark, input_dir
):
    day = "2016-01-01"
    ignored_rows = [
        (day, 4, -5, ""),
        (day, 4, -5),
        (day, 4, 0, "Shop"),
        (None, 4, -5, "Shop"),
    ] * 2
    entries = make_ledger_rows(
        *[(day, 4, -5, "Shop")] * 3, (day, 4, -5, "shop"), *ignored_rows
    )
    entries += make_ledger_rows((day, 4, -5, "Shop"), version=2)
    result_df = cashflow.duplicate_entries(
        spark, write_inputs(input_dir, tr_transaction=entries)
    )
    assert collect_as_lines(result_df) == ["1 4 2016-01-01 -5 Shop 3 -10"]


def test_recurring_payments_require_six_consecutive_months(spark, input_dir):
    months = [f"2015-{m}-01" for m in (10, 11, 12)] + [
        f"2016-0{m}-01" for m in (1, 2, 3, 5)
    ]
    entries = make_ledger_rows(*((day, 77, -9) for day in [*months, "2016-01-20"]))
    entries += make_ledger_rows(
        *((day, 4, -9) for day in months[1:]), *((day, 5, 0) for day in months)
    )
    entries += make_ledger_rows(("2016-04-01", 77, -9), version=2)
    result_df = cashflow.recurring_payments(
        spark, write_inputs(input_dir, tr_transaction=entries)
    )
    assert collect_as_lines(result_df) == ["1 77 -9 2015-10-01 2016-03-01 6 7 -63"]


def test_frequent_notes_normalize_case_and_whitespace_but_preserve_accents(
    spark, input_dir
):
    notes = ["Šnek  bar", " šNEK\t\nbar ", "snek bar", "", " \t", None]
    entries = make_ledger_rows(
        *((None, 6, -1, note) for note in notes), (None, 9, -1, "odd")
    )
    entries += make_ledger_rows(*((None, 4, -1, f"shop {n % 21}") for n in range(41)))
    write_inputs(input_dir, tr_transaction=entries, tr_account=ACCOUNTS)
    result_df = cashflow.frequent_notes(spark, input_dir)
    assert collect_as_lines(result_df.filter("category_code = 6")) == [
        "6 1 3 šnek bar 2",
        "6 2 3 snek bar 1",
    ]
    needs_category_lines = collect_as_lines(
        result_df.filter("category_code = 4"), "place", "n", "estimate"
    )
    assert needs_category_lines == [f"{rank} 41 2" for rank in range(1, 21)]


def test_ledger_view_joins_account_labels_and_drops_only_unknown_codes(
    spark, input_dir
):
    entries = [
        (2, "refund", 5, 4, "", "2016-03-15", 1),
        (1, "undated", -5, 1, None, None, 2),
        (1, "no version", 5, 1, None, "2016-03-01", 3),
        (1, "no category", 5, 9, None, "2016-03-01", 1),
        (1, "no account", 5, 8, None, "2016-03-01", 1),
    ]
    write_inputs(input_dir, tr_transaction=entries, tr_account=ACCOUNTS)
    assert collect_as_lines(cashflow.ledger_view(spark, input_dir)) == [
        "1 undated None None Revenue Job Pay -5 None Forecast",
        "2 refund 2016 3 Cost Needs Rent 5  Reality",
    ]


def test_outlier_deviation_must_exceed_both_ten_times_mad_and_median(spark, input_dir):
    amounts = {
        1: [100] * 9 + [200, 201, -1],
        4: [-2] * 5 + [0, 2, 2, 2, 2, 20, 21],
        5: [1] * 10 + [999],
    }
    entries = make_ledger_rows(
        *((None, account, amount) for account in amounts for amount in amounts[account])
    )
    write_inputs(
        input_dir, tr_transaction=entries + make_ledger_rows((None, 5, 1), version=2)
    )
    result_df = cashflow.unusual_entries(spark, input_dir).drop(
        "household_id", "entry_id"
    )
    assert collect_as_lines(result_df) == ["1 -1 100 0", "1 201 100 0", "4 21 0 2"]
