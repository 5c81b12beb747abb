"""Generate a small synthetic banking dataset made up mostly of edge cases.

Values are sampled from small pools, so nulls, empty strings, duplicates, ties and times on rule boundaries are common.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from fraudmart.functions.times import END_OF_TIME
from tests.support import (
    HEADER,
    at,
    day,
    make_landed_file,
    make_transaction_file,
    make_workbook,
)

CARDS = [f"0000 {i:04d}" for i in range(12)]
ACCOUNTS = [f"A{i}" for i in range(10)]
CLIENTS = [f"K{i}" for i in range(12)]
PASSPORTS = [f"00 {i}" for i in range(24)]
TERMINALS = [f"T{i}" for i in range(9)]

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
CITIES = ["Альфа", "Альфа", "Бета", "АЛЬФА", "Бета ", "Ａ", "\U0001d400"]
GAP_SECONDS = [
    0,
    0,
    0.000001,
    1,
    30,
    60,
    60.000001,
    300,
    400,
    400,
    1200,
    1200.000001,
    3599.999999,
    3600,
]


class DirtyDataGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        transactions = self._with_repeats(self._transactions())
        return {
            "card_transactions": transactions,
            "cards": self._with_repeats(
                map(self._card, CARDS[:-1] + CARDS[:4] + [None, " "])
            ),
            "accounts": self._with_repeats(
                map(self._account, ACCOUNTS[:-1] + ACCOUNTS[:4] + [None, ""])
            ),
            "client_snapshots": self._snapshots(CLIENTS, self._client, [1, 2, 4]),
            "terminal_snapshots": self._snapshots(
                TERMINALS[:-1], self._terminal, [2, 3, 4]
            ),
            "blacklist_snapshots": self._snapshots(
                PASSPORTS[::4], self._listing, [2, 3]
            ),
            "terminal_history": self._with_repeats(self._history()),
            "landing_files": self._landing_files(transactions),
            "fraud_labels": self._with_repeats(
                map(self._label, self._random.choices(transactions, k=400))
            ),
        }

    def _pick(self, *choices):
        return self._random.choice(choices)

    def _mostly(self, default, *edge_cases):
        return self._pick(*edge_cases) if self._random.random() < 0.08 else default

    def _with_repeats(self, rows) -> list[dict]:
        rows = list(rows)
        rows += self._random.choices(rows, k=len(rows) // 8 + 1)
        self._random.shuffle(rows)
        return rows

    def _transactions(self):
        """Yield short single-card transaction bursts, half of them mostly declined with decreasing amounts."""
        for burst in range(150):
            card = self._pick(CARDS[0], self._pick(*CARDS), self._pick(*CARDS))
            event_time = at(
                self._mostly(self._pick(1, 2, 3, 4), -9, 0),
                self._pick("01:50", "12:00", "21:40", "23:40"),
            )
            event_time += timedelta(
                minutes=self._pick(0, 20, self._random.randrange(600))
            )
            is_probing = burst % 2
            terminal = self._pick(*TERMINALS)
            amount = self._pick(900, 950, 1000)
            for step in range(5):
                event_time += timedelta(
                    seconds=self._pick(*GAP_SECONDS[: 10 if burst % 4 == 1 else None])
                )
                amount -= self._mostly(100, 0) * is_probing
                result = "REJECT" if is_probing and step < 4 else "SUCCESS"
                file_date = event_time.date() + timedelta(
                    days=self._mostly(0, -1, 1, 3)
                )
                yield {
                    "trans_id": self._mostly(10 * burst + step, None, 7, 2**40),
                    "trans_date": self._mostly(event_time, event_time, None),
                    "amt": self._mostly(
                        Decimal(amount),
                        None,
                        Decimal("-0.50"),
                        Decimal("9999999999999999.99"),
                    ),
                    "card_num": self._mostly(
                        card, card.replace(" ", ""), f" {card} ", f"{card}\t", " ", None
                    ),
                    "oper_type": self._mostly(
                        self._pick("PURCHASE", "CASH_OUT"), "", None
                    ),
                    "oper_result": self._mostly(result, "reject", "SUCCESS ", "", None),
                    "terminal": self._mostly(
                        self._pick(terminal, terminal, self._pick(*TERMINALS)), "", None
                    ),
                    "file_date": min(max(file_date, day(1)), day(4)),
                }

    def _end_date(self) -> datetime | None:
        return self._pick(
            None,
            at(900),
            at(900),
            at(3),
            at(2, "12:00"),
            at(4, "22:00"),
            at(34, "22:00"),
            at(35),
        )

    def _audit_times(self) -> dict:
        return {
            "create_dt": self._pick(None, at(-99), at(-15)),
            "update_dt": self._pick(None, None, at(-15), at(1)),
        }

    def _card(self, card_num: str | None) -> dict:
        account = self._mostly(self._pick(*ACCOUNTS), "", None)
        return {
            "card_num": card_num and card_num + self._pick("", " "),
            "account_num": account,
        } | self._audit_times()

    def _account(self, account_num: str | None) -> dict:
        client_id = self._mostly(self._pick(*CLIENTS), "", None, "unknown")
        return {
            "account_num": account_num,
            "valid_to": self._end_date(),
            "client": client_id,
        } | self._audit_times()

    def _client(self, client_id: str | None) -> dict:
        return {
            "client_id": client_id,
            "last_name": self._mostly(
                self._pick("Тестов", "ТЕСТОВ", "Тестова", "Тостов", "Етстов"),
                None,
                "я" * 129,
            ),
            "first_name": self._pick("Ян", "Я н"),
            "patronymic": self._pick(None, None, "", "\U0001d400"),
            "date_of_birth": self._mostly(
                datetime(1980, 1, 1), None, datetime(1950, 6, 1)
            ),
            "passport_num": self._mostly(self._pick(*PASSPORTS), "", None),
            "passport_valid_to": self._end_date(),
            "phone": self._pick(None, "", "+0 000 000 0000", self._pick(*PASSPORTS)),
            "create_dt": self._pick(None, at(-99)),
        }

    def _terminal(self, terminal_id: str | None) -> dict:
        return {
            "terminal_id": terminal_id,
            "terminal_type": self._mostly("POS", "ATM", "", None),
            "terminal_city": self._mostly(self._pick(*CITIES), "", None),
            "terminal_address": self._pick("ул. Первая, д. 1", "", None),
        }

    def _listing(self, passport_num: str | None) -> dict:
        return {
            "passport_num": passport_num,
            "entry_dt": self._pick(None, day(-1), day(2), day(3), day(6)),
        }

    def _snapshots(self, keys, make_row, day_numbers) -> list[dict]:
        """Build daily snapshots where each key is unchanged, updated in one column, missing or has conflicting rows."""
        states = {key: make_row(key) for key in [*keys, None, ""]}
        rows = []
        for day_number in day_numbers:
            for key, state in states.items():
                state.update([self._pick(*make_row(key).items())])
                snapshot_rows = self._pick(*[[state]] * 5, [], [state, make_row(key)])
                rows += [
                    row | {"snapshot_date": day(day_number)} for row in snapshot_rows
                ]
        return self._with_repeats(rows)

    def _history(self):
        """Yield SCD Type 2 terminal versions reaching back into the previous year, with assorted data quality errors."""
        for terminal_id in [*TERMINALS[2:], None, ""]:
            day_numbers = sorted(
                self._random.choices(
                    [-80, -67, -36, -35, -20, -9, 0, 1], k=self._pick(2, 4, 12)
                )
            )
            starts = [
                at(n, self._mostly("22:00", "22:00:30", "00:00", "23:59:59.5"))
                for n in day_numbers
            ]
            ends = [start - timedelta(minutes=1) for start in starts[1:]] + [
                END_OF_TIME
            ]
            for start, end in zip(starts, ends):
                yield self._terminal(terminal_id) | {
                    "effective_from": self._mostly(start, None),
                    "effective_to": self._mostly(
                        end, None, END_OF_TIME, end - timedelta(hours=22, seconds=1)
                    ),
                    "deleted_flg": self._mostly(0, 1, 1, None, 2),
                }

    def _label(self, transaction: dict) -> dict:
        is_fraud = self._pick(0, 0, 0, 0, 1, None)
        decision_date = self._pick(None, day(5), day(6))
        return {
            "trans_id": transaction["trans_id"],
            "is_fraud": is_fraud,
            "decided_dt": decision_date,
        }

    def _landing_files(self, transactions: list[dict]) -> list[dict]:
        """Build landing files. Rows with fractional seconds are already malformed; other bad lines are hard-coded."""
        corrupt_lines = [
            HEADER,
            "",
            HEADER,
            "1;2",
            "+1;;;;;;",
            "1;2023-02-29 00:00:00;;;;;",
            "1;;1.5;;;;",
            ";;-7,5;;;;\r",
        ]
        files = {
            "data/north/transactions_08032024.txt": make_transaction_file(
                transactions[:60]
            ),
            "data/north/again/transactions_08032024.txt": make_transaction_file(
                transactions[:5]
            ),
            "data/south/transactions_29022024.txt": "\ufeff".encode()
            + "\r\n".join(corrupt_lines).encode(),
            "data/south/terminals_29022024.xlsx": make_workbook(
                [["T1", "POS", "Альфа", None]]
            ),
            "transactions_09032024.txt": b"",
            "data/south/transactions_30022024.txt": make_transaction_file(
                transactions[:5]
            ),
            "data/south/Transactions_08032024.txt": make_transaction_file(
                transactions[:5]
            ),
            "data/south/transactions_08032024.txt.backup": make_transaction_file(
                transactions[:5]
            ),
            "data/south/passport_blacklist.xlsx": b"",
        }
        return [make_landed_file(path, content) for path, content in files.items()]
