"""Generate random synthetic source tables with frequent invalid values, key collisions and ties."""

from __future__ import annotations

import random
from datetime import timedelta

from tests.drops import (
    parse_timestamp,
    make_company,
    make_company_page,
    make_document_rows,
    group,
    make_group_page,
    ms,
    make_rate_document,
)

WEEK_MS = 7 * 86_400_000
GROUP_IDS = ["G1", "G2", "G3", "g1", "Ｇ", "😀", ""]
COMPANIES = [f"C{index}" for index in range(24)]
COUNTERPARTIES = [f"P{index}" for index in range(40)]
DAYS = [
    f"2025-{month:02}-{day}"
    for month in range(7, 13)
    for day in ("01", "08", "15 13:30:00", "29")
]
ATTRIBUTE_VALUES = [
    "low",
    "",
    12,
    1.5,
    True,
    None,
    [],
    ["x"],
    {},
    {"band": "high"},
    {"band": None, "score": 3},
]


class MessyDataGenerator(random.Random):
    def mostly(self, common_values: list, edge_cases: list = ()):
        """Return a common value 94% of the time, otherwise an edge case or None."""
        return (
            self.choice(common_values)
            if self.random() < 0.94
            else self.choice([*edge_cases, None])
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10)

    def fact_id(self):
        return self.mostly([str(self.randrange(2500))], ["", " 1", "01"])

    def day(self):
        return parse_timestamp(
            self.mostly(
                DAYS,
                [
                    "2025-06-30 23:59:59.999999",
                    "2026-01-01",
                    "1969-12-31 23:59:59.9995",
                ],
            )
        )

    def currency(self):
        return self.mostly(["GBP", "GBP", "EUR", "USD"], ["", "eur", "EUR ", "CHF"])

    def amount(self):
        return self.mostly([0.0, 1.0, 2.5, 100.0, 100.0, -100.0], [-0.0, 1e9])

    def company_id(self):
        return self.mostly(COMPANIES, ["", "C99", "G1"])

    def counterparty_id(self):
        return self.mostly(COUNTERPARTIES, ["", "p1", "G1", "C1"])

    def fee_type(self):
        return self.mostly(["Deposit", "Withdrawal"], ["deposit", "fee", ""])

    def transaction(self) -> dict:
        return {
            "transaction_id": self.fact_id(),
            "dc_id": self.company_id(),
            "tx_date": self.day(),
            "tx_time": self.mostly(
                ["00:00:00", "23:59:59.999999"], ["24:00:00", "", "1:00:00"]
            ),
            "tx_currency": self.currency(),
            "tx_value_ccy": self.amount(),
            "counterparty_id": self.counterparty_id(),
            "tx_month": self.mostly(["2025-07"], ["", "July"]),
            "scheme": self.mostly(["WIRE", "CARD"], ["", "wire"]),
        }

    def fee(self) -> dict:
        return {
            "fee_id": self.fact_id(),
            "fee_type": self.fee_type(),
            "fee_date": self.day(),
            "fee_amount_ccy": self.amount(),
            "fee_currency": self.currency(),
            "link_id": self.fact_id(),
        }

    def counterparty(self, cp_id: str | None) -> dict:
        foreign_keys = {
            "group_id": self.mostly(GROUP_IDS, ["G9"]),
            "dc_id": self.company_id(),
        }
        return {"cp_id": cp_id, "cp_name": self.name()} | {
            column: value
            for column, value in foreign_keys.items()
            if self.random() < 0.25
        }

    def name(self):
        return self.choice(["Twin", "Twin", "Other", "", None])

    def attributes(self) -> list[dict]:
        names = self.choices(
            ["risk_level", "risk_level_band", None], k=self.randrange(4)
        )
        return [
            {"name": name, "value": self.choice(ATTRIBUTE_VALUES)} for name in names
        ]

    def point(self) -> list:
        start_ms = ms("2025-07-01") + self.randrange(1, 26) * WEEK_MS
        end_ms = self.mostly([start_ms + weeks * WEEK_MS for weeks in (-1, 0, 1, 2, 9)])
        return [
            self.mostly([1, 2, 3]),
            start_ms,
            end_ms,
            self.mostly(["0.5", ' "0.25" ', "2"], ["0", "junk"]),
        ]

    def payment(self, message_id: int) -> dict:
        occurred_at = self.day()
        return {
            "message_id": message_id,
            "received_at": (occurred_at or parse_timestamp(DAYS[0]))
            + timedelta(days=self.choice([-40, 0, 2, 3, 9, 10, 40])),
            "fact_kind": self.mostly(
                ["deposit", "withdrawal", "fee", "fee"], ["Deposit", ""]
            ),
            "fact_id": self.fact_id(),
            "occurred_at": occurred_at,
            "currency": self.currency(),
            "amount_ccy": self.amount(),
            "dc_id": self.company_id(),
            "counterparty_id": self.counterparty_id(),
            "fee_type": self.fee_type(),
            "link_id": self.fact_id(),
            "corrects_id": self.choice([None, None, "1", ""]),
        }

    def rate_message(self, message_id: int) -> dict:
        point = dict(
            zip(("rate_id", "valid_from_ms", "valid_till_ms", "rate_str"), self.point())
        )
        return {
            "message_id": message_id,
            "received_at": parse_timestamp(DAYS[-1]),
            "currency": self.currency(),
            **point,
        }

    def tables(self) -> dict[str, list[dict]]:
        def generate_rows(row_factory, count: int) -> list[dict]:
            return self.with_copies([row_factory() for _ in range(count)])

        def generate_companies() -> str:
            id_pairs = (
                (dc_id, self.mostly([*GROUP_IDS, *["G1"] * 4], ["G9"]))
                for dc_id in [*COMPANIES, None, "G1"]
            )
            records = [
                make_company(
                    dc_id, parent_id, self.name(), attributes=self.attributes()
                )
                for dc_id, parent_id in id_pairs
            ]
            return make_company_page(*self.choices(records, k=35))

        def generate_groups() -> str:
            group_ids = self.choices([*GROUP_IDS, None], k=12)
            return make_group_page(
                *(
                    group(group_id, self.name(), attributes=self.attributes())
                    for group_id in group_ids
                )
            )

        def generate_rates() -> str:
            series = {
                currency: [self.point() for _ in range(14)]
                for currency in ("EUR", "USD", "GBP")
            }
            return make_rate_document(
                series, coverage=(ms(self.choice(DAYS[:2])), ms(self.choice(DAYS[-2:])))
            )

        return {
            "deposits": generate_rows(self.transaction, 600),
            "withdrawals": generate_rows(self.transaction, 600),
            "restated_deposits": generate_rows(self.transaction, 300),
            "fees": generate_rows(self.fee, 900),
            "counterparties": self.with_copies(
                list(map(self.counterparty, [*COUNTERPARTIES, "P1", "G1", "C1", None]))
            ),
            "company_exports": make_document_rows(
                generate_companies(), generate_companies(), generate_companies()[:-1]
            ),
            "group_exports": make_document_rows(
                generate_groups(), generate_groups(), '{"export": {}}'
            ),
            "rate_exports": make_document_rows(
                generate_rates(), generate_rates(), generate_rates()[:-1]
            ),
            "payment_feed": self.with_copies(
                [self.payment(message_id) for message_id in range(-5, 1500)]
            ),
            "rate_feed": self.with_copies(
                [self.rate_message(message_id) for message_id in range(90)]
            ),
        }
