"""Small source tables built by hand. All names, ids and amounts are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flowledger.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
FIELD_ORDER = ("rateId", "validFromEpochMs", "validTillEpochMs", "rateStr")


def parse_timestamp(iso_string: str | None) -> datetime | None:
    return iso_string and datetime.fromisoformat(iso_string)


def ms(iso_string: str) -> int:
    return round(
        parse_timestamp(iso_string).replace(tzinfo=timezone.utc).timestamp() * 1000
    )


def transaction(
    key,
    amount=100.0,
    currency="GBP",
    day="2025-07-10",
    company="C1",
    party="P1",
    **others,
) -> dict:
    return {
        "transaction_id": key,
        "tx_value_ccy": amount,
        "tx_currency": currency,
        "tx_date": parse_timestamp(day),
        "tx_time": "12:00:00",
        "dc_id": company,
        "counterparty_id": party,
        **others,
    }


def fee(
    key,
    transaction_key,
    amount=1.0,
    kind="Deposit",
    currency="GBP",
    day="2025-07-11",
    **others,
) -> dict:
    return {
        "fee_id": key,
        "link_id": transaction_key,
        "fee_amount_ccy": amount,
        "fee_type": kind,
        "fee_currency": currency,
        "fee_date": parse_timestamp(day),
        **others,
    }


def make_company(key, parent_group_id, name="A company", **others) -> dict:
    relationships = {"parentGroup": {"value": parent_group_id}}
    return {
        "dcId": key,
        "registration": {"legalName": name},
        "relationships": relationships,
    } | others


def group(key, name="A group", **others) -> dict:
    return {"groupId": key, "profile": {"displayName": name}} | others


def make_company_page(*records: dict) -> str:
    return json.dumps({"metadata": {"total": len(records)}, "records": records})


def make_group_page(*records: dict) -> str:
    return json.dumps(
        {"export": {"recordCount": len(records)}, "result": {"groups": records}}
    )


def make_rate_document(
    series: dict, coverage=(None, None), field_order=FIELD_ORDER
) -> str:
    meta = {
        "tuple": {"fieldOrder": field_order},
        "coverage": dict(zip(("fromEpochMs", "tillEpochMs"), coverage)),
    }
    series_by_currency = {
        currency: {"points": points} for currency, points in series.items()
    }
    return json.dumps({"meta": meta, "rates": {"series": series_by_currency}})


def make_document_rows(*texts: str) -> list[dict]:
    return [
        {"doc_id": doc_id, "doc_text": text} for doc_id, text in enumerate(texts, 1)
    ]


def payment(
    msg_id,
    kind,
    key,
    amount=100.0,
    currency="GBP",
    occurred="2025-07-10",
    received=None,
    **others,
) -> dict:
    kind_fields = (
        {"fee_type": "Deposit"}
        if kind == "fee"
        else {"dc_id": "C1", "counterparty_id": "P1"}
    )
    return {
        "message_id": msg_id,
        "received_at": parse_timestamp(received or occurred or "2025-07-10"),
        "fact_kind": kind,
        "fact_id": key,
        "occurred_at": parse_timestamp(occurred),
        "currency": currency,
        "amount_ccy": amount,
        **kind_fields,
        **others,
    }


def rate_message(msg_id, valid_from, valid_till, rate, currency="EUR") -> dict:
    return {
        "message_id": msg_id,
        "received_at": parse_timestamp("2025-12-31"),
        "currency": currency,
        "rate_id": 900 + msg_id,
        "valid_from_ms": ms(valid_from),
        "valid_till_ms": ms(valid_till),
        "rate_str": rate,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
        ),
    )


def write_source_tables(source_dir: Path, **tables: list[dict]) -> str:
    """Write every source table as Parquet. Tables that are not provided are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


# Two groups and three companies. P1 has no group; P2 belongs to G2; P3 belongs to G1 through C2.
# The EUR rate is 0.5 in July, missing in August, and 0.8 from September.
DIMENSIONS = {
    "group_exports": make_document_rows(
        make_group_page(group("G1", "First group"), group("G2", "Second group"))
    ),
    "company_exports": make_document_rows(
        make_company_page(
            make_company("C1", "G1", "One Ltd"),
            make_company("C2", "G1", "Two Ltd"),
            make_company("C3", "G2", "Three Ltd"),
        )
    ),
    "counterparties": [
        {"cp_id": "P1", "cp_name": "Loner"},
        {"cp_id": "P2", "group_id": "G2"},
        {"cp_id": "P3", "dc_id": "C2"},
    ],
    "rate_exports": make_document_rows(
        make_rate_document(
            {
                "EUR": [
                    [2, ms("2025-09-01"), ms("2026-01-01"), "0.8"],
                    [1, ms("2025-07-01"), ms("2025-08-01"), "0.5"],
                ]
            },
            coverage=(ms("2025-07-01"), ms("2026-01-01")),
        )
    ),
}

# Facts that pass a strict build. T1 is the ID of both a deposit and a withdrawal, which is valid.
CLEAN_FACTS = {
    "deposits": [
        transaction("T1", 100.0),
        transaction("T2", 40.0, "EUR", scheme="WIRE"),
        transaction("T3", 10.0, "EUR", day="2025-09-05", party="P2"),
    ],
    "withdrawals": [transaction("T1", 7.0, company="C2", party="P3")],
    "fees": [
        fee("F1", "T1", 2.0),
        fee("F2", "T1", 5.0, currency="EUR", day="2025-09-02"),
        fee("F3", "T1", 0.5, "Withdrawal"),
    ],
}
