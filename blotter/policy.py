"""Names, thresholds, data contracts and routing rules shared by producers and consumers.

This module contains only constants. Operators use them as defaults, which callers can override
to apply different rules.
"""

from datetime import timedelta

# Event sources, event types and the default event bus.
TRADING_SOURCE = "investment.trading"
CREDIT_SOURCE = "credit.assessment"
ENRICHMENT_SOURCE = "enrichment.trade"
TRADE_EXECUTED = "TradeExecuted"
TRADE_ENRICHED = "TradeEnriched"
CREDIT_DECISION_MADE = "CreditDecisionMade"
CUSTOMER_UPDATED = "CustomerUpdated"
REPORT_DOWNLOADED = "ReportDownloaded"
DEFAULT_BUS = "main-bus"

# Trade directions, credit decision outcomes and credit score bounds.
BUY, SELL = "BUY", "SELL"
APPROVED = "APPROVED"
REJECTED = "REJECTED"
REVIEW_REQUIRED = "REVIEW_REQUIRED"
LOWEST_SCORE, HIGHEST_SCORE = 300, 850

# Enrichment defaults for values missing from the instrument table.
UNKNOWN = "UNKNOWN"
DEFAULT_CURRENCY = "USD"
METADATA_DEFAULTS = {
    "sector": UNKNOWN,
    "currency": DEFAULT_CURRENCY,
    "exchange": UNKNOWN,
}

# Unit prices above HIGH_VALUE are routed to fraud review. A plausible price is above 0 and below
# PRICE_CEILING, so a price of exactly one million is routed as standard but flagged for review.
HIGH_VALUE = 1_000_000
PRICE_CEILING = 1_000_000

# Delivery attempt limit, retention periods and latency SLO.
MAX_ATTEMPTS = 3
DEAD_LETTER_RETENTION = timedelta(days=14)
SERVING_TTL = timedelta(days=30)
LATENCY_SLO = timedelta(seconds=30)

# The three trade contracts, as JSON Schema. They differ intentionally: the producer contract is
# lenient on values and strict on keys, ingest is the reverse, and published is strict on both.
_CORE_TRADE_KEYS = [
    "trade_id",
    "instrument",
    "quantity",
    "price",
    "trader_id",
    "direction",
]

# Producer validation checks in evaluation order, keyed by error message.
PRODUCER_CHECKS = {
    "Invalid trade data": {
        "type": "object",
        "required": [*_CORE_TRADE_KEYS, "exchange"],
        "properties": {key: {} for key in [*_CORE_TRADE_KEYS, "exchange", "timestamp"]},
        "additionalProperties": False,
    },
    "trade_id must start with 'TRD'": {
        "properties": {"trade_id": {"type": "string", "pattern": "^TRD"}}
    },
    "quantity must be positive": {
        "properties": {"quantity": {"type": "number", "exclusiveMinimum": 0}}
    },
    "price must be positive": {
        "properties": {"price": {"type": "number", "exclusiveMinimum": 0}}
    },
    "direction must be BUY or SELL": {
        "properties": {"direction": {"enum": [BUY, SELL]}}
    },
}

INGEST_CONTRACT = {
    "type": "object",
    "required": _CORE_TRADE_KEYS,
    "properties": {
        "trade_id": {"type": "string", "pattern": "^TRD[0-9]{10}$"},
        "instrument": {"type": "string", "minLength": 1, "maxLength": 10},
        "quantity": {"type": "number", "minimum": 1},
        "price": {"type": "number", "minimum": 0.01},
        "trader_id": {"type": "string", "pattern": "^TRD[0-9]{3}$"},
        "direction": {"type": "string", "enum": [BUY, SELL]},
        "exchange": {"type": "string"},
        "timestamp": {"type": "string", "format": "date-time"},
    },
}

PUBLISHED_CONTRACT = {
    "type": "object",
    "required": [*_CORE_TRADE_KEYS, "timestamp"],
    "properties": {
        **INGEST_CONTRACT["properties"],
        "correlation_id": {"type": "string", "format": "uuid"},
        "instrument_metadata": {
            "type": "object",
            "properties": {
                "sector": {"type": "string"},
                "currency": {"type": "string", "pattern": "^[A-Z]{3}$"},
                "exchange": {"type": "string"},
            },
        },
    },
    "additionalProperties": False,
}

# Contracts by event type. Enriched trades may also include the enrichment timestamp and run ID.
INGEST_CONTRACTS = {TRADE_EXECUTED: INGEST_CONTRACT}
PUBLISHED_CONTRACTS = {
    TRADE_EXECUTED: PUBLISHED_CONTRACT,
    TRADE_ENRICHED: {
        **PUBLISHED_CONTRACT,
        "properties": {
            **PUBLISHED_CONTRACT["properties"],
            "enrichment_timestamp": {},
            "enrichment_run_id": {},
        },
    },
}

# Event patterns; see ``blotter.functions.patterns`` for the syntax.
_TRADE_EXECUTED_PATTERN = {"source": [TRADING_SOURCE], "detail_type": [TRADE_EXECUTED]}
HIGH_VALUE_TRADES = {
    **_TRADE_EXECUTED_PATTERN,
    "detail": {"price": [{"numeric": [">", HIGH_VALUE]}]},
}
STANDARD_TRADES = {
    **_TRADE_EXECUTED_PATTERN,
    "detail": {"price": [{"numeric": ["<=", HIGH_VALUE]}]},
}

WATCH_RULES = {
    "high_value": HIGH_VALUE_TRADES,
    "credit_watch": {
        "source": [CREDIT_SOURCE],
        "detail": {
            "decision": [REJECTED, REVIEW_REQUIRED],
            "credit_score": [{"numeric": [">=", 600, "<", 700]}],
        },
    },
    "foreign_currency": {
        "detail_type": [TRADE_ENRICHED],
        "detail": {"instrument_metadata": {"currency": ["GBP", "EUR"]}},
    },
}

# Routing targets, and the pattern a valid event must match for each optional target.
ARCHIVE, DEAD_LETTER = "archive", "dead_letter"
FRAUD_REVIEW = "fraud_review"
ALERTS = "alerts"
BATCH = "batch"
ROUTES = {
    FRAUD_REVIEW: HIGH_VALUE_TRADES,
    ALERTS: HIGH_VALUE_TRADES,
    BATCH: STANDARD_TRADES,
}
