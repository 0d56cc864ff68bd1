"""Schema inference and drift detection for event payloads."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import any_of, first_matching_label
from blotter.functions.contracts import Contract
from blotter.functions.payload import Json, Payload, with_parsed_json
from blotter.operators.keyed import lookup_join
from blotter.operators.ordering import add_row_numbers
from blotter.policy import PUBLISHED_CONTRACT, TRADE_EXECUTED
from blotter.scratch import materialize

_ABSENT = "absent"


def _occurrence_aggregates() -> list[Column]:
    return [
        F.sum("event_count").alias("event_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def _get_observed_schemas(envelopes: DataFrame) -> DataFrame:
    """Aggregate occurrences by event type, top-level ``fields`` and their ``json_types``."""
    members = F.col("members")
    json_types = F.transform(F.map_values(members), lambda value: Json(value).json_type)
    return (
        with_parsed_json(envelopes, "detail")
        .filter(Payload().is_a("object"))
        .withColumn("members", Payload().members)
        .groupBy(
            "detail_type",
            F.map_keys(members).alias("fields"),
            json_types.alias("json_types"),
        )
        .agg(
            F.count_distinct("event_id").alias("event_count"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
    )


def _has_declared_type(field_schema: Contract) -> Column:
    if "type" not in field_schema:
        return F.lit(True)
    declared_types = (
        [field_schema["type"]]
        if isinstance(field_schema["type"], str)
        else field_schema["type"]
    )
    return F.col("json_type").isin(
        ["number" if name == "integer" else name for name in declared_types]
    )


def _classify_drift(contract: Contract) -> Column:
    field = F.col("field")
    properties = contract.get("properties", {})
    status_rules = {
        "MISSING": F.col("json_type") == _ABSENT,
        "ADDED": ~field.isin(list(properties)),
        "OK": any_of(
            (field == key) & _has_declared_type(properties[key]) for key in properties
        ),
    }
    return first_matching_label(status_rules, otherwise="RETYPED")


def schema_drift(
    envelopes: DataFrame, contracts: Mapping[str, Contract] | None = None
) -> DataFrame:
    """Count occurrences of each field and JSON type per event type, with a drift ``status``.

    By default, executed trades are checked against the published contract.
    """
    contracts = {TRADE_EXECUTED: PUBLISHED_CONTRACT} if contracts is None else contracts

    def dispatch_by_type(build_expr, default: Column) -> Column:
        cases = [
            F.when(F.col("detail_type") == name, build_expr(c))
            for name, c in contracts.items()
        ]
        return F.coalesce(*cases, default)

    empty_array = F.array().cast("array<string>")
    required_fields = dispatch_by_type(
        lambda contract: F.lit(list(contract.get("required", ()))), empty_array
    )
    missing_fields = F.array_except(required_fields, "fields")
    entries = F.arrays_zip(F.concat("fields", missing_fields), "json_types")
    return (
        _get_observed_schemas(envelopes)
        .select("*", F.inline(entries).alias("field", "json_type"))
        .fillna(_ABSENT, "json_type")
        .withColumn("status", dispatch_by_type(_classify_drift, F.lit("NO_CONTRACT")))
        .groupBy("detail_type", "field", "json_type", "status")
        .agg(*_occurrence_aggregates())
    )


def schema_versions(envelopes: DataFrame) -> DataFrame:
    """Return each event type's payload schemas, versioned in order of first appearance.

    A schema is ``breaking`` if it drops a field or changes a field's type relative to the event
    type's most common schema.
    """
    entries = F.zip_with(
        "fields",
        "json_types",
        lambda field, json_type: F.concat_ws(":", field, json_type),
    )
    schemas = (
        _get_observed_schemas(envelopes.filter(F.col("detail_type").isNotNull()))
        .withColumn("entries", F.sort_array(entries))
        .groupBy("detail_type", F.concat_ws(",", "entries").alias("shape"))
        .agg(*_occurrence_aggregates(), F.min("entries").alias("entries"))
    )
    versions = add_row_numbers(
        materialize(schemas), ["detail_type"], ["first_seen", "shape"], "version"
    )
    frequency_order = F.struct((-F.col("event_count")).alias("rarity"), "version")
    baseline_schemas = versions.groupBy("detail_type").agg(
        F.min_by("entries", frequency_order).alias("usual")
    )
    return lookup_join(versions, baseline_schemas, ["detail_type"]).select(
        "detail_type",
        "shape",
        F.col("version").cast("int"),
        "event_count",
        "first_seen",
        "last_seen",
        (F.size(F.array_except("usual", "entries")) > 0).alias("breaking"),
    )
