"""Boundary, null and tie tests for reports and checks, with hand-computed results. All personal data is synthetic."""

from collections.abc import Callable

import pytest

from fraudmart.analytics.alerts import (
    alert_cases,
    passport_risk_ranking,
    terminal_fraud_ranking,
)
from fraudmart.analytics.clients import blacklist_exposure, expiry_watchlist
from fraudmart.analytics.verdicts import compromise_points, rule_precision
from fraudmart.analytics.volumes import approx_heavy_hitters, turnover_rollup
from fraudmart.history.changes import (
    client_attribute_changes,
    client_blacklist_periods,
    snapshot_change_counts,
)
from fraudmart.history.point_in_time import (
    active_terminals_by_day,
    enrich_terminal_as_of,
)
from fraudmart.plans.legacy import daily_replay_compat
from fraudmart.quality.coverage import unmatched_transactions
from fraudmart.quality.deliveries import (
    batch_control_totals,
    feed_delivery_check,
    validate_snapshot_keys,
)
from fraudmart.rules.city_hop import city_hop_routes, rule_city_hop_by_client
from fraudmart.rules.rulebook import BUILT_IN_RULES
from fraudmart.rules.validity import rule_bad_passport_as_of
from fraudmart.schemas import SOURCE_TABLES
from tests.support import (
    at,
    day,
    make_df,
    make_landed_file,
    rows,
    make_transaction,
    write_tables,
)

CARD = {"card_num": "00000001", "account_num": "A1"}
ACCOUNT = {"account_num": "A1", "client": "K"}


def client(snapshot_day: int, client_id: str | None = "K", **overrides: object) -> dict:
    return {
        "client_id": client_id,
        "passport_num": "P",
        "snapshot_date": day(snapshot_day),
    } | overrides


def terminal(terminal_id: str | None, city: str | None, snapshot_day: int = 1) -> dict:
    return {
        "terminal_id": terminal_id,
        "terminal_city": city,
        "snapshot_date": day(snapshot_day),
    }


def make_blacklist_row(
    snapshot_day: int, passport: str | None = "P", entered: int | None = None
) -> dict:
    return {
        "passport_num": passport,
        "entry_dt": entered and day(entered),
        "snapshot_date": day(snapshot_day),
    }


def version(
    terminal_id: str | None,
    city: str | None,
    start: object,
    end: object,
    deleted: int | None = 0,
) -> dict:
    return terminal(terminal_id, city) | {
        "effective_from": start,
        "effective_to": end,
        "deleted_flg": deleted,
    }


def make_verdict_row(
    trans_id: int | None, is_fraud: int | None, decision_day: int | None = 1
) -> dict:
    return {
        "trans_id": trans_id,
        "is_fraud": is_fraud,
        "decided_dt": decision_day and day(decision_day),
    }


def make_alert_row(
    trans_id: int | None,
    rule_id: int,
    event_time: object = None,
    passport: str | None = "P",
) -> dict:
    event_type = BUILT_IN_RULES[rule_id - 1].event_type
    return {
        "trans_id": trans_id,
        "rule_id": rule_id,
        "event_dt": event_time,
        "passport": passport,
        "event_type": event_type,
    }


@pytest.fixture
def run(spark, tmp_path, warehouse) -> Callable[..., list[tuple]]:
    """Return a job runner over minimal source data, with optional table overrides and a stored fraud report."""
    default_tables = dict.fromkeys(SOURCE_TABLES, []) | {
        "cards": [CARD],
        "accounts": [ACCOUNT],
        "client_snapshots": [client(1)],
    }
    default_tables["terminal_snapshots"] = [
        terminal("A", "a"),
        terminal("B", "b"),
        terminal("N", None),
    ]

    def run_job(
        job: Callable, report: list[dict] | None = None, **overrides: list[dict]
    ) -> list[tuple]:
        folder = write_tables(tmp_path, **default_tables | overrides)
        report_table = warehouse.table("fraud_report")
        if report is None:
            return rows(job(spark, folder))
        report_table.append(make_df(spark, report_table.schema, report))
        return rows(job(spark, folder, warehouse.root))

    return run_job


def test_passport_rule_uses_snapshots_as_of_transaction_time(run):
    timestamps = [
        at(0),
        at(1, "12:00"),
        at(2, "21:59:59"),
        at(2, "22:00"),
        at(3),
        at(3, "00:00:01"),
        None,
    ]
    assert run(
        rule_bad_passport_as_of,
        card_transactions=[
            make_transaction(trans_id, ts) for trans_id, ts in enumerate(timestamps)
        ],
        client_snapshots=[
            client(1),
            client(2, passport_num="Q", passport_valid_to=at(3)),
        ],
        blacklist_snapshots=[make_blacklist_row(1, entered=1)],
    ) == [
        *((n, timestamps[n], "K", "P", False, True) for n in (1, 2)),
        (5, timestamps[5], "K", "Q", True, False),
    ]


def test_terminal_lookup_falls_back_to_history_before_first_snapshot(run):
    transactions = [
        make_transaction(1, at(1, "21:59")),
        make_transaction(2, at(1, "22:00")),
        make_transaction(2, at(1, "22:00")),
    ]
    transactions += [
        make_transaction(3, at(2), terminal="GONE"),
        make_transaction(4, None),
    ]
    history = [version("A", city, at(0), at(1, "21:59")) for city in ("old", None)]
    history += [
        version("A", "unflagged", at(0), at(9), None),
        version("GONE", "x", at(0), at(9)),
    ]
    actual = run(
        enrich_terminal_as_of, card_transactions=transactions, terminal_history=history
    )
    assert [row[4:] for row in actual] == [
        ("old", "history"),
        *[("a", "snapshot")] * 2,
        *[(None, None)] * 2,
    ]


def test_client_city_hop_spans_cards_and_excludes_full_hour_gaps_and_null_cities(run):
    transactions = [
        make_transaction(1, at(1)),
        make_transaction(2, at(1, "00:59:59"), card_num="2", terminal="B"),
    ]
    transactions += [
        make_transaction(3, at(1, "01:59:59")),
        make_transaction(4, at(1, "02:00"), terminal="N"),
    ]
    actual = run(
        rule_city_hop_by_client,
        card_transactions=transactions,
        cards=[CARD, CARD | {"card_num": "2"}],
    )
    assert [row[:2] for row in actual] == [("K", 1), ("K", 2)]


def test_routes_break_timestamp_ties_by_id_with_nulls_first(run):
    transactions = [
        make_transaction(1, at(1), terminal="B"),
        make_transaction(None, at(1)),
        make_transaction(2, at(1, "01:00")),
    ]
    transactions += [
        make_transaction(3, at(1), card_num="9"),
        make_transaction(4, at(1, "00:01"), card_num="9", terminal="B"),
    ]
    assert run(city_hop_routes, card_transactions=transactions * 2) == [
        ("a", "b", 2, 2, 0.0, 30.0)
    ]


def test_active_terminals_are_counted_as_of_end_of_day(run):
    history = [version("A", "a", at(1), at(1, "23:59:59"))] * 2 + [
        version("A", None, at(1), at(9))
    ]
    history += [
        version("B", "a", at(1), at(1, "23:59:58")),
        version("C", "a", at(2), at(9), 1),
    ]
    history += [version(None, "a", at(1), at(9)), version("D", "a", at(1), None)]
    actual = run(active_terminals_by_day, terminal_history=history)
    assert actual == [(day(1), None, 1), (day(1), "a", 1), (day(2), None, 1)]


def test_alert_case_closes_after_gap_of_exactly_one_hour(run):
    first_ts = at(1, "23:30")
    second_ts = at(2, "00:29:59")
    third_ts = at(2, "01:29:59")
    report = [
        make_alert_row(1, 3, first_ts),
        make_alert_row(1, 1, first_ts),
        make_alert_row(None, 1, second_ts),
        make_alert_row(2, 2, third_ts),
    ]
    report += [make_alert_row(3, 1), make_alert_row(4, 1, first_ts, None)]
    assert run(alert_cases, report) == [
        ("P", first_ts, second_ts, 3, 1, "1,3"),
        ("P", third_ts, third_ts, 1, 1, "2"),
    ]


def test_passports_rank_by_rule_count_then_alert_count_and_ties_share_rank(run):
    report = [
        make_alert_row(1, 1, at(1), "A"),
        make_alert_row(1, 4, None, "A"),
        make_alert_row(1, 1, None, "D"),
        make_alert_row(1, 1, None, None),
    ]
    report += [
        make_alert_row(n, 2, at(n), passport) for passport in "BC" for n in (1, 2, 4)
    ]
    assert run(passport_risk_ranking, report) == [
        ("A", 2, 1, 0, 0, 1, 2, at(1), at(1), 1),
        *((passport, 3, 0, 3, 0, 0, 1, at(1), at(4), 2) for passport in "BC"),
        ("D", 1, 1, 0, 0, 0, 1, None, None, 4),
    ]


def test_top_ten_terminals_per_city_break_ties_by_fewest_transactions_then_id(run):
    terminal_ids = "ABCDEFGHIJK"
    transactions = [
        make_transaction(1, None, terminal=terminal_id)
        for terminal_id in terminal_ids * 2
    ] + [make_transaction(2, None), make_transaction(None, None)]
    report = [make_alert_row(1, 1), make_alert_row(1, 2)]
    terminals = [terminal(terminal_id, None) for terminal_id in terminal_ids]
    actual = run(
        terminal_fraud_ranking,
        report,
        card_transactions=transactions,
        terminal_snapshots=terminals,
    )
    assert actual == [
        (None, rank, terminal_id, 1, 1, 1.0)
        for rank, terminal_id in enumerate(terminal_ids[1:], 1)
    ]


def test_precision_uses_latest_verdict_and_resolves_ties_as_fraud(run):
    labels = [
        make_verdict_row(1, 0),
        make_verdict_row(1, 1),
        make_verdict_row(2, 1, None),
        make_verdict_row(2, 0),
        make_verdict_row(2, None, 5),
        make_verdict_row(3, 1),
    ]
    assert run(
        rule_precision,
        [
            make_alert_row(1, 1),
            make_alert_row(2, 1),
            make_alert_row(2, 2),
            make_alert_row(None, 3),
            make_alert_row(4, 4),
        ],
        card_transactions=[
            make_transaction(trans_id, None) for trans_id in (1, 2, 3, 3, 4)
        ],
        fraud_labels=[*labels, make_verdict_row(9, 1)],
    ) == [
        (1, 2, 1, 2, 1, 0.5, 0.5),
        (2, 1, 0, 1, 0, 0.0, 0.0),
        (3, 0, 0, 0, 0, None, 0.0),
        (4, 1, 1, 0, 0, None, 0.0),
    ]


def test_compromise_point_requires_three_cards_used_strictly_before_fraud(run):
    transactions = [
        make_transaction(1, at(2), card_num=card, terminal="SCENE") for card in "1234"
    ]
    transactions += [make_transaction(None, at(1), card_num=card) for card in "123"] + [
        make_transaction(None, at(2), card_num="4")
    ]
    transactions += [
        make_transaction(None, at(1), card_num=card, terminal="B") for card in "112"
    ]
    actual = run(
        compromise_points,
        card_transactions=transactions,
        fraud_labels=[make_verdict_row(1, 1), make_verdict_row(None, 1)],
    )
    assert actual == [("A", 4, 3, 0.75)]


def test_exposure_starts_on_latest_blacklist_entry_date(run):
    transactions = [
        make_transaction(1, at(1, "23:59:59")),
        *[make_transaction(2, at(2), 7)] * 2,
        make_transaction(3, None),
    ]
    transactions += [
        make_transaction(4, at(4), oper_result="REJECT"),
        make_transaction(5, at(4), None),
    ]
    assert run(
        blacklist_exposure,
        card_transactions=transactions,
        client_snapshots=[
            client(1),
            client(1, "L", passport_num="Q"),
            client(1, "M", passport_num=None),
        ],
        blacklist_snapshots=[
            make_blacklist_row(1),
            make_blacklist_row(1, entered=2),
            make_blacklist_row(1, "Q"),
            make_blacklist_row(1, None),
        ],
    ) == [("K", "P", day(2), 1, 3, 7), ("L", "Q", None, 0, 0, 0)]


def test_watchlist_thirty_day_window_includes_both_bounds(run):
    window_start = at(1, "22:00")
    window_end = at(31, "22:00")
    expiry_by_account = {
        "A1": window_end,
        "EARLY": at(1, "21:59:59"),
        "LATE": at(31, "22:00:01"),
        None: window_start,
    }
    assert run(
        expiry_watchlist,
        cards=[
            CARD,
            CARD | {"card_num": "0000 0001"},
            {"card_num": "2", "account_num": "LATE"},
        ],
        accounts=[
            ACCOUNT | {"account_num": account_num, "valid_to": expiry}
            for account_num, expiry in expiry_by_account.items()
        ]
        * 2,
        client_snapshots=[client(1, passport_valid_to=window_start)],
    ) == [
        ("K", "account", None, window_start, None, 0),
        ("K", "account", "A1", window_end, None, 1),
        ("K", "passport", "P", window_start, None, 2),
    ]


def test_blacklist_period_ends_on_client_absence_but_not_on_missing_blacklist_snapshot(
    run,
):
    clients = [client(snapshot_day) for snapshot_day in (1, 2, 4, 6)] + [
        client(5, None)
    ]
    actual = run(
        client_blacklist_periods,
        client_snapshots=clients,
        blacklist_snapshots=[make_blacklist_row(2, entered=99)],
    )
    assert actual == [
        ("K", "P", day(2), day(4), 2, False),
        ("K", "P", day(6), day(6), 1, True),
    ]


def test_attribute_changes_span_snapshot_gaps_and_treat_empty_strings_as_null(run):
    clients = [client(1, phone=""), client(2), client(5, phone="1")]
    clients += [client(5, phone="2", passport_valid_to=at(3, "02:30"))]
    assert run(
        client_attribute_changes, client_snapshots=[*clients, client(3, "OTHER")]
    ) == [
        ("K", day(5), "passport_valid_to", day(2), None, "2024-03-10 02:30:00"),
        ("K", day(5), "phone", day(2), None, "2"),
    ]


def test_mass_deletion_is_flagged_above_ten_percent(run):
    snapshots = [
        make_blacklist_row(n, passport)
        for n, passports in enumerate(["0123456789", "012345678", "1234567"], 1)
        for passport in passports
    ]
    snapshots += [
        make_blacklist_row(3, "0", entered=1),
        make_blacklist_row(3, "9"),
        make_blacklist_row(3, None),
    ]
    assert run(
        snapshot_change_counts,
        blacklist_snapshots=snapshots,
        client_snapshots=[],
        terminal_snapshots=[],
    ) == [
        ("blacklist", day(1), 10, 10, 0, 0, False),
        ("blacklist", day(2), 9, 0, 0, 1, False),
        ("blacklist", day(3), 9, 1, 1, 1, True),
    ]


def test_batch_covers_24_hours_before_cutoff(run):
    timestamps = [
        at(1, "21:59:59"),
        at(1, "22:00"),
        at(2, "21:59:59"),
        at(2, "22:00"),
        None,
    ]
    transactions = [
        make_transaction(trans_id, ts, 2, file_date=day(2))
        for trans_id, ts in zip([1, 1, 2, None, 3], timestamps)
    ]
    transactions += [
        make_transaction(1, at(1), None),
        make_transaction(None, at(1), None),
    ]
    actual = run(batch_control_totals, card_transactions=transactions)
    assert actual == [(day(1), 2, 1, 0, 0, 0, 0, 0), (day(2), 5, 3, 10, 1, 1, 1, 2)]


def test_unmatched_transaction_reports_first_failed_lookup(run):
    transactions = [
        make_transaction(trans_id, None, card_num=card, terminal=None)
        for trans_id, card in enumerate(" 1234")
    ]
    cards = [
        {"card_num": card, "account_num": account_num}
        for card, account_num in ["2x", "3y", "4x", "4z"]
    ]
    accounts = [{"account_num": "y"}, ACCOUNT | {"account_num": "z"}]
    actual = run(
        unmatched_transactions,
        card_transactions=transactions,
        cards=cards * 2,
        accounts=accounts * 2,
    )
    expected_reasons = [
        "no_card_number",
        "unknown_card",
        "unknown_account",
        "unknown_client",
        "unknown_terminal",
    ]
    assert [row[-1] for row in actual] == expected_reasons


def test_snapshot_key_validation_treats_empty_strings_as_null(run):
    snapshots = [
        terminal("A", ""),
        terminal("A", None),
        terminal("B", "b"),
        terminal("B", "B"),
        terminal("", "x"),
    ]
    assert run(
        validate_snapshot_keys, terminal_snapshots=[*snapshots, terminal("B", "b", 2)]
    ) == [
        ("terminals", day(1), None, "null_key", 1, 1),
        ("terminals", day(1), "A", "repeat", 2, 1),
        ("terminals", day(1), "B", "conflict", 2, 2),
    ]


def test_delivery_check_is_case_sensitive_and_reports_duplicate_files(run):
    paths = [
        "transactions_08032024.txt",
        "old/transactions_08032024.txt",
        "terminals_08032024.xlsx",
    ]
    paths += ["Passport_blacklist_08032024.xlsx", "terminals_31022024.xlsx"]
    assert run(
        feed_delivery_check,
        landing_files=[make_landed_file(f"data/a/{path}", b"") for path in paths],
    ) == [
        ("a", day(1), "passport_blacklist", "missing", 0, None),
        ("a", day(1), "transactions", "repeated", 2, at(1)),
    ]


def test_turnover_rollup_distinguishes_null_groups_from_totals(run):
    transactions = [
        make_transaction(1, at(1), -3),
        make_transaction(1, at(1), oper_result="REJECT"),
    ]
    transactions += [make_transaction(2, None, 10, terminal="UNKNOWN", oper_type="")]
    assert run(turnover_rollup, card_transactions=transactions) == [
        ("day", None, None, None, 1, 0, 10),
        ("day", day(1), None, None, 2, 1, -3),
        ("day_city", None, None, None, 1, 0, 10),
        ("day_city", day(1), "a", None, 2, 1, -3),
        ("day_city_type", None, None, None, 1, 0, 10),
        ("day_city_type", day(1), "a", "PURCHASE", 2, 1, -3),
        ("total", None, None, None, 3, 1, 7),
    ]


def test_detects_heavy_hitter_at_five_rows_in_ten_thousand(run):
    cards = ["heavy"] * 5 + ["light"] * 3 + [" "] * 50 + [str(n) for n in range(9_992)]
    transactions = [
        make_transaction(None, None, card_num=card, terminal=None) for card in cards
    ]
    assert run(approx_heavy_hitters, card_transactions=transactions) == [
        ("card", "heavy", 5, 10_000)
    ]


def test_legacy_report_grows_quadratically_with_run_number(run):
    transactions = [make_transaction(1, at(1)), make_transaction(2, at(2))]
    assert run(
        daily_replay_compat,
        card_transactions=transactions,
        cards=[CARD] * 2,
        blacklist_snapshots=[make_blacklist_row(1)] * 2,
    ) == [
        (day(1), 1, 1, 2, 2),
        (day(1), 1, 2, 0, 0),
        (day(2), 2, 1, 16, 18),
        (day(2), 2, 2, 0, 0),
    ]
