"""Content-based event filtering, routing and transformation."""

import operator
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import policy
from blotter.functions.columns import any_of, compute_once, distinct_non_null
from blotter.functions.contracts import Contract
from blotter.functions.digits import (
    compare_significant_digits,
    multiply_digits,
    significant_digits,
)
from blotter.functions.patterns import (
    Pattern,
    envelope_matches,
    event_matches,
    needs_payload,
)
from blotter.functions.payload import Json, Number, Payload, with_payload
from blotter.operators.ordering import add_row_numbers
from blotter.operators.validation import (
    VERDICT_COLUMNS,
    has_contract,
    is_invalid,
    validate_events,
)

# Upper bound on the relative error of the product of two doubles.
_PRODUCT_TOLERANCE = 1e-15


def match_events(envelopes: DataFrame, pattern: Pattern) -> DataFrame:
    """Return the envelopes that match ``pattern``, parsing payloads only when needed."""
    candidates = envelopes.filter(envelope_matches(pattern))
    if "detail" not in pattern:
        return candidates
    return (
        with_payload(candidates)
        .filter(event_matches(pattern))
        .select(*envelopes.columns)
    )


def match_rules(envelopes: DataFrame, rules: Mapping[str, Pattern]) -> DataFrame:
    """Return one row per envelope and matching ``rule_name``, using a single scan."""
    candidates = envelopes.filter(any_of(map(envelope_matches, rules.values())))
    rule_names = distinct_non_null(
        F.when(event_matches(pattern), name) for name, pattern in rules.items()
    )
    parsed = with_payload(candidates, only=any_of(map(needs_payload, rules.values())))
    return parsed.select(*envelopes.columns, F.explode(rule_names).alias("rule_name"))


def with_targets(
    envelopes: DataFrame,
    routes: Mapping[str, Pattern] = policy.ROUTES,
    contracts: Mapping[str, Contract] = policy.INGEST_CONTRACTS,
) -> DataFrame:
    """Add the validation result and a ``targets`` array to each envelope.

    All events are archived. In addition, invalid events go only to the dead-letter queue, and all
    others go to each target in ``routes`` whose pattern they match.
    """
    needs_parsing = has_contract(contracts) | any_of(
        map(needs_payload, routes.values())
    )
    route_targets = [
        F.when(~is_invalid() & event_matches(rule), name)
        for name, rule in routes.items()
    ]
    targets = distinct_non_null(
        [
            F.lit(policy.ARCHIVE),
            F.when(is_invalid(), policy.DEAD_LETTER),
            *route_targets,
        ]
    )
    validated = validate_events(with_payload(envelopes, only=needs_parsing), contracts)
    routed = compute_once(validated, "targets", targets)
    return routed.select(*envelopes.columns, *VERDICT_COLUMNS, "targets")


def route_events(
    envelopes: DataFrame,
    routes: Mapping[str, Pattern] = policy.ROUTES,
    contracts: Mapping[str, Contract] = policy.INGEST_CONTRACTS,
) -> DataFrame:
    """Return one row per envelope and ``target``. See ``with_targets`` for the routing rules."""
    routed = with_targets(envelopes, routes, contracts)
    return routed.select(*envelopes.columns, F.explode("targets").alias("target"))


def notional_exceeds(trade: Json, threshold: Number) -> Column:
    """Check that a payload's quantity and price are numbers whose product exceeds ``threshold``."""
    quantity = trade["quantity"]
    price = trade["price"]
    # Zero times a value that overflows a double gives NaN, but the true notional is zero.
    excess = F.nanvl(quantity.double * price.double, F.lit(0.0)) - float(threshold)
    within_tolerance = F.abs(excess) < abs(float(threshold)) * _PRODUCT_TOLERANCE
    digits = multiply_digits(
        significant_digits(quantity.text), significant_digits(price.text)
    )
    exact_result = F.when(
        within_tolerance,
        compare_significant_digits(digits, operator.gt, Decimal(str(threshold))),
    )
    return F.coalesce(exact_result, excess > 0, F.lit(False))


def reshape_events(envelopes: DataFrame, template: Mapping[str, str]) -> DataFrame:
    """Add a column for each entry of ``template``, which maps names to JSON paths in the payload.

    Paths are read as strings by default. To read another type, append it after a colon, as in
    ``$.price:number``; ``:json`` returns any value as JSON text. Type mismatches yield null.
    """
    extractors = {
        "string": lambda value: value.string,
        "number": lambda value: value.decimal(),
        "boolean": lambda value: value.boolean,
        "json": lambda value: value.json,
    }
    columns = []
    for name, path_spec in template.items():
        path, _, value_type = path_spec.rpartition(":")
        if value_type not in extractors:
            path, value_type = path_spec, "string"
        columns.append(extractors[value_type](Payload().at(path)).alias(name))
    return with_payload(envelopes).select(*envelopes.columns, *columns)


def group_events(records: DataFrame, batch_size: int) -> DataFrame:
    """Add ``group_no``, splitting each ``event_date`` into time-ordered ``batch_size`` batches."""
    order_by = ["published_at", "event_id"]
    numbered = add_row_numbers(records, ["event_date"], order_by, "group_no", start=0)
    return numbered.withColumn("group_no", F.floor(F.col("group_no") / batch_size))
