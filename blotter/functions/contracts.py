"""Data contract validation using column expressions.

A contract is a JSON Schema given as a dict. Each keyword compiles to one predicate, so validating
a table is a single projection that runs in the JVM. The supported keywords are ``type``,
``required``, ``properties``, ``additionalProperties`` (true or false), ``pattern``,
``minLength``, ``maxLength``, the four numeric bounds, ``enum`` and ``format``. A contract with any
other validation keyword is rejected rather than partially enforced.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.columns import any_of, holds, distinct_non_null
from blotter.functions.payload import Json
from blotter.functions.times import has_timezone, parse_local_date

Contract = Mapping[str, Any]

_UUID = r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"

_FORMATS = {
    "date-time": lambda text: parse_local_date(text).isNotNull() & has_timezone(text),
    "uuid": lambda text: text.rlike(_UUID),
}


def _violates_type(value: Json, types: str | Sequence[str]) -> Column:
    allowed_types = [types] if isinstance(types, str) else types
    return value.present & ~any_of(value.is_a(name) for name in allowed_types)


def _violates_pattern(value: Json, pattern: str) -> Column:
    # In JSON Schema, $ matches only at end of input; in Java it also matches before a final newline.
    anchored_pattern = re.sub(r"(?<!\\)\$\Z", r"\\z", pattern)
    return holds(~value.string.rlike(anchored_pattern))


def _violates_format(value: Json, name: str) -> Column:
    if name not in _FORMATS:
        raise ValueError(f"unsupported format: {name!r}")
    return value.is_a("string") & ~_FORMATS[name](value.text)


# Violation predicate for each keyword, in reporting order.
_VIOLATION_CHECKS = {
    "type": _violates_type,
    "pattern": _violates_pattern,
    "minLength": lambda value, length: holds(F.length(value.string) < length),
    "maxLength": lambda value, length: holds(F.length(value.string) > length),
    "minimum": lambda value, bound: value.compare("<", bound),
    "exclusiveMinimum": lambda value, bound: value.compare("<=", bound),
    "maximum": lambda value, bound: value.compare(">", bound),
    "exclusiveMaximum": lambda value, bound: value.compare(">=", bound),
    "enum": lambda value, options: value.present & ~value.is_one_of(options),
    "format": _violates_format,
}
# Error message template for each keyword, shown in dead-letter records.
_VIOLATION_MESSAGES = {
    "type": "must be of type {}",
    "pattern": "must match {}",
    "minLength": "must have a length of at least {}",
    "maxLength": "must have a length of at most {}",
    "minimum": "must be at least {}",
    "exclusiveMinimum": "must be above {}",
    "maximum": "must be at most {}",
    "exclusiveMaximum": "must be below {}",
    "enum": "must be one of {}",
    "format": "must be a {}",
    "required": "must have the key {}",
    "additionalProperties": "must have no keys but {}",
    "json": "must be valid JSON",
}
_OBJECT_KEYWORDS = {"required", "properties", "additionalProperties"}
_ANNOTATIONS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "examples",
    "default",
}


@dataclass(frozen=True)
class Rule:
    """A schema keyword and its argument at a given path, with a predicate that flags violations."""

    path: tuple[str, ...]
    keyword: str
    argument: Any
    broken: Column
    unknown_keys: Column | None = None

    def only_if(self, condition: Column) -> "Rule":
        """Return a copy of this rule that applies only to rows matching ``condition``."""
        keys = (
            None if self.unknown_keys is None else F.when(condition, self.unknown_keys)
        )
        return replace(self, broken=self.broken & condition, unknown_keys=keys)

    @property
    def location(self) -> str:
        """The human-readable path; empty for the payload root."""
        return " -> ".join(self.path)

    @property
    def code(self) -> str:
        """A short and stable name for a violation, such as ``price: minimum``."""
        suffix = f" {self.argument}" if self.keyword == "required" else ""
        return f"{self.location}: {self.keyword}{suffix}"

    @property
    def demand(self) -> str:
        """The validation error message, such as ``price must be at least 0.01``."""
        return f"{self.location or 'payload'} {_VIOLATION_MESSAGES[self.keyword].format(self.argument)}"

    @property
    def culprit(self) -> str:
        """The dotted path of the invalid or missing key; ``$`` for the payload root."""
        path = (*self.path, self.argument) if self.keyword == "required" else self.path
        return ".".join(path) if path else "$"


@dataclass(frozen=True)
class ContractCheck:
    """Validation rules for a parsed payload, ordered by path, with results exposed as columns.

    The result columns evaluate rules independently instead of in nested conditionals. This lets
    Spark extract each field once and keeps the generated method small enough for JIT compilation.
    """

    rules: Sequence[Rule]

    @property
    def passed(self) -> Column:
        """Whether the payload satisfies every rule."""
        return ~any_of(rule.broken for rule in self.rules)

    @property
    def violations(self) -> Column:
        """All violation codes joined by ``; ``, or an empty string if there are none."""
        return F.concat_ws(
            "; ", *[F.when(rule.broken, rule.code) for rule in self.rules]
        )

    @property
    def first_violation(self) -> Column:
        """A struct with the ``path`` and ``message`` of the first violation, or null."""

        def to_string_array(values: list[str], name: str) -> Column:
            return F.lit(values).cast("array<string>").alias(name)

        sentinel_index = F.lit(len(self.rules))
        failed_indices = [
            F.when(rule.broken, index) for index, rule in enumerate(self.rules)
        ]
        paths = to_string_array([rule.location for rule in self.rules], "path")
        messages = to_string_array([rule.demand for rule in self.rules], "message")
        return F.get(
            F.arrays_zip(paths, messages),
            F.array_min(F.array(*failed_indices, sentinel_index)),
        )

    @property
    def bad_keys(self) -> Column:
        """The sorted dotted paths of all missing, invalid and unknown keys."""

        def get_unknown_paths(rule: Rule) -> Column:
            keys = F.coalesce(rule.unknown_keys, F.array())
            if not rule.path:
                return keys
            return F.transform(
                keys, lambda key: F.concat(F.lit(f"{rule.culprit}."), key)
            )

        field_rules = [rule for rule in self.rules if rule.unknown_keys is None]
        unknown_key_rules = [
            rule for rule in self.rules if rule.unknown_keys is not None
        ]
        invalid_paths = distinct_non_null(
            F.when(rule.broken, rule.culprit) for rule in field_rules
        )
        return F.sort_array(
            F.array_distinct(
                F.concat(invalid_paths, *map(get_unknown_paths, unknown_key_rules))
            )
        )


def _build_rules(
    value: Json, contract: Contract, check_formats: bool, path: tuple[str, ...] = ()
) -> Iterator[Rule]:
    unsupported = (
        set(contract) - set(_VIOLATION_CHECKS) - _OBJECT_KEYWORDS - _ANNOTATIONS
    )
    if unsupported:
        raise ValueError(f"unsupported contract keywords: {sorted(unsupported)}")
    allows_additional = contract.get("additionalProperties", True)
    if not isinstance(allows_additional, bool):
        raise ValueError("additionalProperties must be true or false")

    for keyword, violates in _VIOLATION_CHECKS.items():
        if keyword in contract and (check_formats or keyword != "format"):
            yield Rule(
                path, keyword, contract[keyword], violates(value, contract[keyword])
            )
    for key in contract.get("required", ()):
        yield Rule(path, "required", key, ~value[key].present & value.is_a("object"))

    properties = contract.get("properties", {})
    known_keys = sorted(properties)
    if not allows_additional:
        unknown_keys = F.array_except(
            F.map_keys(value.members), F.lit(known_keys).cast("array<string>")
        )
        yield Rule(
            path,
            "additionalProperties",
            known_keys,
            holds(F.size(unknown_keys) > 0),
            unknown_keys,
        )
    for key in known_keys:
        yield from _build_rules(
            value[key], properties[key], check_formats, (*path, key)
        )


def check_contract(
    payload: Json, contract: Contract, check_formats: bool = False
) -> ContractCheck:
    """Validate a payload against a contract. Per JSON Schema, ``format`` validation is opt-in."""
    valid_json_rule = Rule((), "json", None, ~payload.present)
    return ContractCheck(
        [valid_json_rule, *_build_rules(payload, contract, check_formats)]
    )


def check_by_event_type(
    payload: Json, contracts: Mapping[str, Contract], check_formats: bool = False
) -> ContractCheck:
    """Validate each event against the contract for its ``detail_type``. Types without one pass."""
    rules = []
    for detail_type, contract in contracts.items():
        matches_type = holds(F.col("detail_type") == detail_type)
        check = check_contract(payload, contract, check_formats)
        rules += [rule.only_if(matches_type) for rule in check.rules]
    return ContractCheck(rules)
