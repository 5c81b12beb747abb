"""Tests for the fraud rules, checked against hand-computed expected results."""

from datetime import timedelta

import pytest

from fraudmart.operators.skew import HOT_KEY_ROWS_SETTING
from fraudmart.rules.double_charge import DOUBLE_CHARGE
from fraudmart.rules.evidence import (
    Evidence,
    to_operations,
    get_card_holders,
    with_blacklist_flag,
)
from fraudmart.rules.probing import find_decline_chains
from fraudmart.rules.rulebook import AMOUNT_PROBING, CITY_HOP, Rule, find_alerts
from fraudmart.schemas import (
    ACCOUNT,
    CARD,
    CLIENT,
    BLACKLIST_ENTRY,
    TERMINAL,
    TRANSACTION,
)
from tests.support import at, day, make_df, rows, make_transaction, values

CITY_BY_TERMINAL = {"A": "Alpha", "A2": "Alpha", "B": "Beta", "NOWHERE": None}


def evidence(
    spark, transactions, valid_to=None, passport_valid_to=None, listed=()
) -> Evidence:
    """Build rule inputs in which every card in ``transactions`` belongs to one test client and account."""
    cards_df = make_df(
        spark,
        CARD,
        [{"card_num": row["card_num"], "account_num": "A1"} for row in transactions],
    )
    accounts_df = make_df(spark, ACCOUNT, [("A1", valid_to, "K1")])
    client = {
        "client_id": "K1",
        "last_name": "Doe",
        "passport_num": "P1",
        "passport_valid_to": passport_valid_to,
    }
    holders_df = get_card_holders(
        cards_df, accounts_df, make_df(spark, CLIENT, [client])
    )
    return Evidence(
        to_operations(make_df(spark, TRANSACTION, transactions)),
        with_blacklist_flag(
            holders_df,
            make_df(
                spark, BLACKLIST_ENTRY, [(day(99), passport) for passport in listed]
            ),
        ),
        make_df(
            spark,
            TERMINAL,
            [(key, None, city) for key, city in CITY_BY_TERMINAL.items()],
        ),
    )


def assert_rule_cases(
    spark, rule: Rule, cases: dict[str, list[tuple[dict, bool]]]
) -> None:
    """Run each case on a separate card and assert that the rule flags exactly the expected transactions."""
    case_rows = [
        (name, row, flagged) for name, case in cases.items() for row, flagged in case
    ]
    transactions = [
        row | {"trans_id": trans_id, "card_num": name}
        for trans_id, (name, row, _) in enumerate(case_rows)
    ]
    flagged_ids = values(find_alerts(evidence(spark, transactions), [rule]), "trans_id")
    assert [(n, case_rows[n][0]) for n in flagged_ids] == [
        (n, name) for n, (name, _, flagged) in enumerate(case_rows) if flagged
    ]


@pytest.fixture(params=[1_000, 1], ids=["ordinary cards", "hot cards"])
def any_card(request, configure) -> None:
    configure({HOT_KEY_ROWS_SETTING: request.param})


def test_passport_and_account_expire_strictly_after_valid_to(spark):
    declined = make_transaction(2, at(2, "00:00:01"), oper_result="REJECT")
    transactions = [make_transaction(1, at(2)), declined, make_transaction(3, None)]
    alerts_df = find_alerts(
        evidence(spark, transactions, valid_to=at(2), passport_valid_to=at(2))
    )
    assert rows(alerts_df) == [
        (2, 1, at(2, "00:00:01"), "P1", "Doe  ", None, "bad_passport"),
        (2, 2, at(2, "00:00:01"), "P1", "Doe  ", None, "expired_account"),
    ]


def test_blacklisted_passport_flags_each_transaction_once(spark):
    transactions = [
        make_transaction(1, at(1)),
        make_transaction(2, at(3)),
        make_transaction(2, at(3)),
        make_transaction(None, None),
    ]
    transactions.append(make_transaction(9, at(1), card_num=" "))
    alerts_df = find_alerts(
        evidence(spark, transactions, passport_valid_to=at(2), listed=["P1", "P1"])
    )
    assert values(alerts_df, "trans_id") == [None, 1, 2]


def test_city_hops(spark, any_card):
    def make_visit(
        terminal: str, time: str, flagged: bool = False
    ) -> tuple[dict, bool]:
        return make_transaction(None, at(3, time), terminal=terminal), flagged

    cases = {
        "just under an hour": [
            make_visit("A", "10:00", True),
            make_visit("B", "10:59:59.999999", True),
        ],
        "exactly an hour": [make_visit("A", "10:00"), make_visit("B", "11:00")],
        "across the change of clocks": [
            make_visit("A", "01:45"),
            make_visit("B", "03:15"),
        ],
        "only neighbours": [
            make_visit("A", "10:00"),
            make_visit("A2", "10:10", True),
            make_visit("B", "10:20", True),
        ],
        "no city in between": [
            make_visit("A", "10:00"),
            make_visit("NOWHERE", "10:10"),
            make_visit("B", "10:20"),
        ],
        "unknown terminal in between": [
            make_visit("A", "10:00", True),
            make_visit("?", "10:10"),
            make_visit("B", "10:20", True),
        ],
        "one second, by id": [
            make_visit("B", "10:00"),
            make_visit("B", "10:00", True),
            make_visit("A", "10:00", True),
        ],
    }
    assert_rule_cases(spark, CITY_HOP, cases)


def test_amount_probing(spark, any_card):
    def make_decline(amount: int | None, time: str) -> tuple[dict, bool]:
        return make_transaction(None, at(1, time), amount, oper_result="REJECT"), False

    def make_approval(
        amount: int, time: str, flagged: bool = False
    ) -> tuple[dict, bool]:
        return make_transaction(None, at(1, time), amount), flagged

    declines = [
        make_decline(400, "10:19"),
        make_decline(300, "10:19:30"),
        make_decline(200, "10:19:59"),
    ]
    cases = {
        "exactly twenty minutes": [*declines, make_approval(100, "10:39", True)],
        "a moment too slow": [*declines, make_approval(100, "10:39:00.000001")],
        "only the first success": [
            make_decline(500, "10:18"),
            *declines,
            make_approval(100, "10:21", True),
            make_approval(50, "10:22"),
        ],
        "two declines": [*declines[1:], make_approval(100, "10:21")],
        "not falling": [*declines, make_approval(200, "10:21")],
        "interrupted": [
            *declines,
            make_decline(None, "10:20"),
            make_approval(100, "10:21"),
        ],
        "spread out": [
            declines[0],
            make_decline(300, "10:25"),
            make_decline(200, "10:30"),
            make_approval(100, "10:35", True),
        ],
    }
    assert_rule_cases(spark, AMOUNT_PROBING, cases)


def test_double_charges(spark, any_card):
    def make_payment(
        time: str, flagged: bool = False, **overrides
    ) -> tuple[dict, bool]:
        return make_transaction(None, at(1, time), **overrides), flagged

    cases = {
        "a minute apart": [
            make_payment("10:00"),
            make_payment("10:00:30", amt=5),
            make_payment("10:01", True),
            make_payment("10:02:01"),
        ],
        "another terminal": [
            make_payment("10:00"),
            make_payment("10:00:10", terminal="A2"),
        ],
        "after a decline": [
            make_payment("10:00", oper_result="REJECT"),
            make_payment("10:00:10"),
        ],
    }
    assert_rule_cases(spark, DOUBLE_CHARGE, cases)


def test_decline_chain_has_no_length_limit(spark, any_card):
    attempts = [
        make_transaction(
            n, at(1) + timedelta(minutes=20 * n), 900 - n, oper_result="REJECT"
        )
        for n in range(300)
    ]
    chains_df = find_decline_chains(
        to_operations(make_df(spark, TRANSACTION, attempts + attempts[:5]))
    )
    assert rows(chains_df) == [
        ("00000001", at(1), attempts[-1]["trans_date"], 300, 900, 601, 299, False)
    ]
