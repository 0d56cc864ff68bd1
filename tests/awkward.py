"""Generate small test tables with nulls, duplicates, ties, boundary values and malformed text.

All data is synthetic, including the corrupted JSON. Values are sampled from short lists so that
keys collide often.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from blotter.sources.tables import table_path
from tests.builders import ABSENT, write_parquet_file

_BASE_DATES = [
    datetime(*day, tzinfo=UTC)
    for day in [
        (2017, 4, 1),
        (2024, 2, 1),
        (2024, 3, 1),
        (2024, 3, 2),
        (2024, 3, 15),
        (2024, 4, 1),
    ]
]
_OFFSET_SECONDS = [
    -10.000001,
    -10,
    -3,
    -0.000001,
    0,
    0,
    0.0004,
    5,
    10,
    15,
    20,
    30,
    3600,
]
_EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "soon",
        "2024-02-30T10:00:00Z",
        "2024-02-01 10:00:00",
        "2024-02-01T24:00:00Z",
    ),
    *("2024-02-01T10:00:00.1234567Z", "2024-02-01T10:00:00Z\n", "0000-01-01T00:00:00Z"),
    *("2024-03-10T02:30:00", "2024-02-29T23:30:00-05:00", "1969-12-31T23:59:59.5Z"),
]
_EDGE_CASE_PAYLOADS = [
    *(
        "",
        " \t",
        "null",
        "17",
        '"text"',
        "[]",
        '[{"instrument": "OAK"}]',
        "{}",
        " { } ",
    ),
    *(
        '{"trade_id": "TRD',
        "{'instrument': 'OAK'}",
        '{"instrument": "OAK"} x',
        "{}{}",
        "{},{}",
    ),
]
_EDGE_CASE_FIELDS = {
    "trade_id": [
        "TRD1",
        "trd0000000001",
        "TRD0000000001\n",
        "TRD000000000１",
        "",
        7,
        None,
    ],
    "instrument": ["", " ", "ELEVENCHARS", "🌳" * 10, 70413, True, None],
    "quantity": [0, -1, 0.5, 1, 1.00005, "12.5", "1e3", " 5", True, 1e20, None, [1]],
    "price": [0, 0.00999, 0.01, 1000000, 1000000.00001, 2e6, 3e6, "-7", "n/a", None],
    "trader_id": ["TRD0001", "", 1, None],
    "timestamp": [*_EDGE_CASE_TIMESTAMPS, 1708423500],
    "direction": ["buy", "SELL ", 1, None],
    "exchange": [3, None],
    "correlation_id": [
        "",
        5,
        None,
        "c" * 36,
        "c" * 36 + "-10",
        "d" * 36 + "-0",
        "short-10",
    ],
    "instrument_metadata": [
        "x",
        None,
        {},
        {"currency": "GBP"},
        {"currency": "eur", "sector": 1},
    ],
    "enrichment_run_id": ["run"],
    "venue.segment": ["auction"],
    "börse": ["Zürich", {"größe": ["é"]}],
    "application_id": ["APP1", "APP2"],
}


class _RandomDataGenerator(random.Random):
    def mostly(self, common_values: list, edge_cases: list = (), share: float = 0.15):
        return self.choice(
            [None, *edge_cases] if self.random() < share else common_values
        )

    def moment(self) -> datetime:
        return self.choice(_BASE_DATES) + timedelta(
            seconds=self.choice(_OFFSET_SECONDS)
        )

    def time_text(self) -> str:
        return (
            self.moment()
            .isoformat()
            .replace("+00:00", self.choice(["", "Z", "Z", "+00:00"]))
        )

    def trade_id(self) -> str:
        return f"TRD{self.randrange(self.choice([3, 150])):010d}"

    def code(self) -> str:
        return self.choice(
            ["OAK", "OAK", "OAK", "ELM", "ASH", "FIR", " oak", "ÉLM", ""]
        )

    def trader_id(self) -> str:
        return f"TRD{self.randrange(12):03d}"

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
        return self.sample(rows, len(rows))

    def json_trade(self) -> str:
        if self.random() < 0.1:
            return self.choice(_EDGE_CASE_PAYLOADS)
        fields = {
            "trade_id": self.trade_id(),
            "instrument": self.code(),
            "quantity": self.choice([1, 100, 400]),
            "price": self.choice([25, 100, 100.0001, 1500000.5]),
            "trader_id": self.trader_id(),
            "timestamp": self.time_text(),
            "direction": self.choice(["BUY", "SELL"]),
            "exchange": "NORTH",
        }
        for key in self.sample(list(_EDGE_CASE_FIELDS), self.choice([0, 0, 1, 1, 3])):
            fields[key] = self.choice([ABSENT, *_EDGE_CASE_FIELDS[key]])
        present_fields = {
            key: value for key, value in fields.items() if value is not ABSENT
        }
        return json.dumps(present_fields, ensure_ascii=self.random() < 0.5)

    def lake_trade(self) -> dict:
        return {
            "trade_id": self.mostly([self.trade_id()], [""]),
            "instrument": self.mostly([self.code()], share=0.05),
            "quantity": self.mostly([1, 100], [0, -100, 0.0001, 1000, 99999999.9999]),
            "price": self.mostly(
                [100, 100, 105, 105.0001], [0, -1, 0.004, 1000000, 1000000.0001]
            ),
            "trader_id": self.mostly([self.trader_id()], ["", "trd001 "]),
            "timestamp": self.mostly([self.time_text()], _EDGE_CASE_TIMESTAMPS),
            "direction": self.mostly(["BUY", "SELL"], ["", "buy"]),
            "exchange": self.mostly(["NORTH", "SOUTH"], [""]),
            "correlation_id": self.mostly(["c1", "c2"]),
            "landed_at": self.moment(),
        }

    def credit_decision(self) -> dict:
        return {
            "application_id": self.mostly([f"APP{self.randrange(25)}"], [""]),
            "customer_id": self.mostly(["CUST1", "CUST2", "CUST3"], [""]),
            "credit_score": self.mostly([300, 599, 600, 699, 700, 850], [299, 851]),
            "decision": self.mostly(
                ["APPROVED", "REJECTED", "REVIEW_REQUIRED"], ["approved"]
            ),
            "credit_limit": self.mostly([500, 1000.25], [0, -5]),
            "timestamp": self.mostly([self.time_text()], _EDGE_CASE_TIMESTAMPS),
            "risk_category": self.mostly(["LOW", "HIGH"], ["", "low"]),
            "correlation_id": self.mostly([f"call{self.randrange(400)}"], [""]),
        }

    def event(self, index: int) -> dict:
        download = {
            "bank": self.mostly(["First", "A&B/C"]),
            "report_date": self.time_text()[:10],
        }
        source, detail_type, detail = self.choice(
            3 * [("investment.trading", "TradeExecuted", self.json_trade())]
            + [
                ("external.feed", "TradeExecuted", self.json_trade()),
                ("enrichment.trade", "TradeEnriched", self.json_trade()),
                (
                    "credit.assessment",
                    "CreditDecisionMade",
                    json.dumps(self.credit_decision()),
                ),
                ("reporting.transfer", "ReportDownloaded", json.dumps(download)),
            ]
        )
        return {
            "event_id": f"{self.choice('aZé')}{index}",
            "source": source,
            "detail_type": self.mostly(
                [detail_type], ["tradeexecuted", "CustomerUpdated"], 0.08
            ),
            "detail": self.mostly([detail], share=0.03),
            "event_bus": "main-bus",
            "resources": self.choice(
                [None, [], ["tag:1", "tag:2"], ["tag:1", None, "tag:1"]]
            ),
            "published_at": self.moment(),
        }

    def queue_batch(self, batch_id: int) -> dict:
        bodies = [
            self.mostly([self.json_trade()], share=0.05)
            for _ in range(self.randrange(20))
        ]
        records = [
            self.mostly([{"message_id": "m", "body": body}], share=0.03)
            for body in bodies
        ]
        return {
            "batch_id": batch_id,
            "received_at": self.moment(),
            "records": self.mostly([records]),
        }

    def attempt(self) -> dict:
        return {
            "event_id": f"{self.choice('aZ')}{self.randrange(40)}",
            "attempted_at": self.moment(),
            "succeeded": self.random() < 0.15,
            "latency_ms": self.mostly(
                [self.uniform(0, 150), 100.0], [float("nan"), float("inf")]
            ),
            "error_code": self.mostly(["THROTTLED", "THROTTLED", "TIMEOUT"]),
        }

    def serving_write(self, index: int) -> dict:
        return {
            "seq_no": 3 * index,
            "logged_at": self.moment(),
            "is_delete": self.random() < 0.25,
            "instrument": self.choice(["OAK", "oak"]),
            "epoch_ms": int(self.moment().timestamp() * 1000),
            "trade_id": self.mostly(["TRD0000000001"]),
            "price": self.mostly([5]),
            "processing_status": self.mostly(["RECEIVED"], ["SETTLED"], share=0.5),
        }

    def item(self, instrument_code: str) -> dict:
        return {
            "instrument_code": instrument_code,
            "sector": self.mostly(["Timber"], ["", "Paper"], share=0.3),
            "currency": self.mostly(
                ["EUR"], ["", " ", " usd ", "£", "pence", "ßa", "EUR\n"], 0.4
            ),
            "exchange": self.mostly(["NORTH"]),
            "industry": self.mostly(["Sawmills"], share=0.5),
            "market_cap": self.mostly([1000.5, 10**21]),
            "last_updated": self.mostly([self.moment()]),
        }

    def trader(self, index: int) -> dict:
        return {
            "trader_id": f"TRD{index:03d}",
            "name": self.mostly(["Kim"]),
            "team": self.mostly(["day", "night"]),
            "authorization_level": self.mostly([1, 5]),
            "max_trade_limit": self.mostly([100, 10000]),
            "bank": self.mostly(["First", "A&B/C"], ["", "UNKNOWN"], share=0.3),
        }

    def line(self, index: int) -> dict:
        text = self.choice(
            [self.json_trade(), self.json_trade(), '{"instrument": "OAK"}']
        )
        source_location = {
            "file_name": self.choice("abc") + ".json",
            "line_no": index + 1,
        }
        return source_location | {
            "landed_at": self.choice(_BASE_DATES),
            "line_text": text,
        }

    def submission(self, index: int) -> dict:
        return {
            "call_id": self.randrange(4),
            "item_no": 7 * index - 100,
            "is_batch": self.random() < 0.5,
            "submitted_at": self.moment(),
            "correlation_id": self.mostly(["c1"], [""], share=0.4),
            "payload": self.mostly([self.json_trade()], share=0.03),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of all twelve tables, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    reviews = [
        {
            "review_id": review_id,
            "trade_id": generator.trade_id(),
            "reviewed_at": generator.moment(),
            "is_fraud": generator.mostly([True, False]),
        }
        for review_id in range(60)
    ]
    return {
        "raw_trades": generator.with_copies(
            [generator.lake_trade() for _ in range(900)]
        ),
        "trade_lines": [generator.line(n) for n in range(500)],
        "trade_submissions": [generator.submission(n) for n in range(500)],
        "credit_decisions": generator.with_copies(
            [
                generator.credit_decision() | {"submitted_at": generator.moment()}
                for _ in range(300)
            ]
        ),
        "bus_events": generator.with_copies([generator.event(n) for n in range(800)]),
        "queue_batches": [generator.queue_batch(n) for n in range(40)],
        "delivery_attempts": generator.with_copies(
            [generator.attempt() for _ in range(300)]
        ),
        "serving_writes": generator.with_copies(
            [generator.serving_write(n) for n in range(500)]
        ),
        "instruments": [generator.item(code) for code in ("OAK", "ELM", "ÉLM", "YEW")],
        "instrument_updates": [
            generator.item(generator.code()) | {"update_id": n} for n in range(120)
        ],
        "traders": [generator.trader(n) for n in range(9)],
        "fraud_reviews": reviews,
    }


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write each table as two Parquet files."""
    for table_name, rows in generate_edge_case_tables(seed).items():
        for file_rows in (rows[::2], rows[1::2]):
            write_parquet_file(
                Path(table_path(str(output_dir), table_name)), table_name, file_rows
            )
