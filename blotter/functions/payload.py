"""Typed access to JSON payloads.

Payloads are parsed into Spark variants rather than structs because the platform's rules must
distinguish cases that ``from_json`` conflates: a missing key, a JSON null, and a type mismatch.

Spark decodes variant keys and strings with the JVM's default charset, which corrupts them on hosts
without a UTF-8 locale. On those hosts, non-ASCII payloads are reparsed from the raw JSON.
"""

import operator
import re
import secrets
from collections.abc import Sequence
from decimal import Decimal
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    compute_once,
    holds,
)
from blotter.functions.digits import compare_significant_digits, significant_digits
from blotter.functions.money import parse_amount
from blotter.functions.text import null_if_empty
from blotter.schemas import AMOUNT

PARSED = "_parsed"

Number = int | float | Decimal
Constant = str | bool | Number | None

COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}

# Maps the Spark type of a parsed value to its JSON type.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}
_TYPE_PREFIX_LENGTH = 2

_PATH_STEP = r"\.([^.\[]+)|\[(\d+)\]"
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'
_OBJECT_MAP_TYPE = "map<string,variant>"
_END_MARKER = secrets.token_hex(8)
_CHARSET_PROBE = "é"
_NON_ASCII_PATTERN = r"[^\p{ASCII}]|\\u"


def _charset_corrupts_variants() -> Column:
    """Check whether the JVM charset corrupts variants. If not, reparsing is optimized away."""
    return F.parse_json(F.lit(f'"{_CHARSET_PROBE}"')).cast("string") != _CHARSET_PROBE


def with_parsed_json(df: DataFrame, text: ColumnOrName) -> DataFrame:
    """Add the ``PARSED`` column read by ``Payload``; null unless ``text`` is a single JSON value.

    Spark ignores trailing content after the first value. To detect it, the input is parsed as the
    first element of an array and accepted only if the next element is the end marker.
    """
    text = as_column(text)
    members = F.col("_members")
    end_marker = F.col("_ending")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f',"{_END_MARKER}{_CHARSET_PROBE}"]')
    )
    fallback_text = F.when(
        _charset_corrupts_variants()
        & members.isNotNull()
        & text.rlike(_NON_ASCII_PATTERN),
        text,
    )
    document = F.struct(
        F.coalesce(F.from_json(fallback_text, _OBJECT_MAP_TYPE), members).alias(
            "members"
        ),
        F.when(members.isNull(), F.try_variant_get(PARSED, "$[0]", "variant")).alias(
            "other"
        ),
        fallback_text.alias("reread_text"),
    )
    checked_document = F.when(
        _charset_corrupts_variants() | end_marker.endswith(_CHARSET_PROBE), document
    ).otherwise(
        F.raise_error(
            "an executor garbles JSON text; start them with -Dfile.encoding=UTF-8"
        )
    )
    return (
        df.withColumn(PARSED, F.try_parse_json(wrapped_json))
        .withColumn("_members", F.try_variant_get(PARSED, "$[0]", _OBJECT_MAP_TYPE))
        .withColumn("_ending", F.try_variant_get(PARSED, "$[1]", "string"))
        .transform(
            compute_once,
            PARSED,
            F.when(end_marker.startswith(_END_MARKER), checked_document),
        )
        .drop("_members", "_ending")
    )


def with_payload(envelopes_df: DataFrame, only: Column | None = None) -> DataFrame:
    """Parse ``detail`` into the ``PARSED`` column, unless that column already exists.

    A missing payload is treated as an empty object. If ``only`` is given, rows that do not match
    it are not parsed and get null.
    """
    if PARSED in envelopes_df.columns:
        return envelopes_df
    text = F.coalesce("detail", F.lit("{}"))
    return with_parsed_json(envelopes_df, text if only is None else F.when(only, text))


def _quote_json_string(text: Column) -> Column:
    """Quote and escape ``text`` as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _extract_raw_json(text: Column, key: str) -> Column:
    """Extract a field as raw JSON, preserving number formatting and key order.

    The JSON parsers all normalize numbers, so they are temporarily wrapped in tagged strings.
    """
    tagged_json = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_END_MARKER}$2"')
    return F.regexp_replace(
        F.get_json_object(tagged_json, f"$.{key}"), f'"?{_END_MARKER}([^"]*)"?', "$1"
    )


class Json:
    """A typed accessor for JSON values stored in a variant column.

    ``trade["price"].compare(">", 100)`` returns a regular Column. Predicates are never null.
    """

    def __init__(self, value: Column, fallback_text: Column | None = None):
        self.value = value
        self._reread_text = (
            F.lit(None).cast("string") if fallback_text is None else fallback_text
        )

    def __getitem__(self, key: str | int | Column) -> "Json":
        """Get an object field by key or an array element by index."""
        if isinstance(key, int):
            fallback_values = F.from_json(self._reread("array"), "array<string>")
            return Json(
                F.try_variant_get(self.value, f"$[{key}]", "variant"),
                F.get(fallback_values, key),
            )
        if isinstance(key, str) and re.fullmatch(r"\w+", key, re.ASCII):
            return Json(
                self._member(key), F.get_json_object(self._reread("object"), f"$.{key}")
            )
        fallback_values = F.from_json(self._reread("object"), "map<string,string>")
        return Json(self.members[key], fallback_values[key])

    def at(self, path: str) -> "Json":
        """The value at a JSON path such as ``$.instrument_metadata.sector`` or ``$.tags[0]``."""
        if not re.fullmatch(rf"\$(?:{_PATH_STEP})+", path):
            raise ValueError(f"unsupported JSON path: {path!r}")
        segments = [key or int(index) for key, index in re.findall(_PATH_STEP, path)]
        return reduce(Json.__getitem__, segments, self)

    def _member(self, key: str) -> Column:
        return F.try_variant_get(self.value, f"$.{key}", "variant")

    def _reread(self, json_type: str) -> Column:
        return F.when(
            self._reread_text.isNotNull() & self.is_a(json_type), self._reread_text
        )

    def _as(self, spark_type: str) -> Column:
        return F.try_variant_get(self.value, "$", spark_type)

    @cached_property
    def _type_prefix(self) -> Column:
        return F.schema_of_variant(self.value).substr(1, _TYPE_PREFIX_LENGTH)

    @cached_property
    def present(self) -> Column:
        """Whether the value exists. A JSON null counts as present."""
        return self.value.isNotNull()

    @cached_property
    def json_type(self) -> Column:
        """The JSON type name, or null if the value is missing."""
        entries = [
            (name[:_TYPE_PREFIX_LENGTH], json_name)
            for name, json_name in _JSON_TYPES.items()
        ]
        types_by_prefix = F.create_map(
            *[F.lit(part) for entry in entries for part in entry]
        )
        return types_by_prefix[self._type_prefix]

    def is_a(self, json_type: str) -> Column:
        """Check whether the value is of ``json_type``, one of the seven JSON Schema types."""
        if json_type == "object":
            return self._as("struct<>").isNotNull()
        if json_type == "integer":
            return holds(self.double % 1 == 0)
        prefixes = [
            name[:_TYPE_PREFIX_LENGTH]
            for name, json_name in _JSON_TYPES.items()
            if json_name == json_type
        ]
        if not prefixes:
            raise ValueError(f"unknown JSON type: {json_type!r}")
        return holds(self._type_prefix.isin(prefixes))

    @cached_property
    def members(self) -> Column:
        """The object's fields as a map from key to variant; null for non-objects."""
        return F.coalesce(
            F.from_json(self._reread("object"), _OBJECT_MAP_TYPE),
            self._as(_OBJECT_MAP_TYPE),
        )

    @cached_property
    def text(self) -> Column:
        """The value cast to a string; null if it is missing or a JSON null."""
        return F.coalesce(
            F.when(~self.is_a("number"), self._reread_text), self._as("string")
        )

    @cached_property
    def json(self) -> Column:
        """The value serialized as JSON; null if it is missing."""
        return (
            F.when(self.is_a("string"), _quote_json_string(self.text))
            .when(self.is_a("null"), "null")
            .otherwise(self.text)
        )

    @cached_property
    def string(self) -> Column:
        """The value if it is a string, else null."""
        return F.when(
            self.is_a("string"), F.coalesce(self._reread_text, self._as("string"))
        )

    @cached_property
    def identifier(self) -> Column:
        """The value if it is a non-empty string, else null."""
        return null_if_empty(self.string)

    @cached_property
    def boolean(self) -> Column:
        """The value if it is a boolean, else null."""
        return F.when(self.is_a("boolean"), self._as("boolean"))

    @cached_property
    def double(self) -> Column:
        """The nearest double if the value is a number, else null."""
        return F.when(self.is_a("number"), self._as("double"))

    def decimal(self, spark_type: str = AMOUNT.simpleString()) -> Column:
        """Cast a number to ``spark_type``, rounding half up; null for non-numbers or on overflow."""
        return F.when(self.is_a("number"), self._as(spark_type))

    def compare(self, op: str, bound: Number) -> Column:
        """Compare the value to ``bound`` using ``op``, without rounding; false for non-numbers.

        Comparing as doubles handles nearly all cases at any magnitude. Ties are broken by
        comparing significant digits.
        """
        if op not in COMPARISONS:
            raise ValueError(f"unknown comparison: {op!r}")
        comparator = COMPARISONS[op]
        float_bound = float(bound)
        digits = significant_digits(self._as("string"))
        return (
            F.when(~self.is_a("number"), False)
            .when(self._as("double") > float_bound, comparator(1, 0))
            .when(self._as("double") < float_bound, comparator(0, 1))
            .otherwise(
                holds(
                    compare_significant_digits(digits, comparator, Decimal(str(bound)))
                )
            )
        )

    def is_one_of(self, constants: Sequence[Constant]) -> Column:
        """Check whether the value equals any of the given JSON constants."""
        if all(isinstance(constant, str) for constant in constants):
            return holds(self.string.isin(list(constants)))
        return any_of(map(self.equals, constants))

    def equals(self, constant: Constant) -> Column:
        """Check equality with a JSON constant without coercion: ``"5"`` does not equal ``5``."""
        if constant is None:
            return self.is_a("null")
        if isinstance(constant, bool):
            return self.is_a("boolean") & (self._as("boolean") == constant)
        if isinstance(constant, str):
            return self.string.eqNullSafe(constant)
        if isinstance(constant, Number):
            return self.compare("=", constant)
        raise ValueError(f"not a JSON constant: {constant!r}")

    def decode(self, schema: StructType, source: Column | None = None) -> list[Column]:
        """Return one typed column per field in ``schema``.

        Amounts are parsed from numbers or plain decimal strings; other fields are cast from text.
        If ``source`` (this object's raw JSON) is given, non-string values keep their formatting.
        """
        columns = []
        for field in schema:
            member = self[field.name]
            if field.dataType == AMOUNT:
                column = F.coalesce(member.decimal(), parse_amount(member.string))
            elif source is None:
                column = member.text.try_cast(field.dataType)
            else:
                raw_json = F.when(member.present, _extract_raw_json(source, field.name))
                column = F.coalesce(member.string, raw_json).try_cast(field.dataType)
            columns.append(column.alias(field.name))
        return columns


class Payload(Json):
    """The root JSON document parsed by ``with_parsed_json`` or ``with_payload``.

    Objects are stored as maps because key lookups are much faster in a map than in a variant.
    """

    def __init__(self):
        document = F.col(PARSED)
        self.members = document["members"]
        self.present = document.isNotNull()
        value = F.coalesce(document["other"], F.to_variant_object(self.members))
        super().__init__(
            value, F.when(_charset_corrupts_variants(), document["reread_text"])
        )

    def _member(self, key: str) -> Column:
        return self.members[key]

    def is_a(self, json_type: str) -> Column:
        return (
            self.members.isNotNull()
            if json_type == "object"
            else super().is_a(json_type)
        )


def json_object(*fields: ColumnOrName) -> Column:
    """Serialize the fields as a JSON object, including nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def merge_json_objects(left: Column, right: Column) -> Column:
    """Merge two JSON object strings with disjoint keys, preserving their fields byte for byte."""
    left = F.btrim(left, F.lit(" \t\r\n"))
    merged = F.concat(
        left.substr(F.lit(1), F.length(left) - 1), F.overlay(right, F.lit(","), 1)
    )
    return F.when(left.rlike(r"^\{\s*+\}"), right).otherwise(merged)


def upsert_json_fields(
    text: Column, document: Json, updates: dict[str, Column]
) -> Column:
    """Upsert ``updates`` into a JSON object string, overwriting fields with the same keys.

    ``document`` is the parsed form of ``text``. It is reserialized only on a key conflict.
    """
    retained_keys = F.array_except(F.map_keys(document.members), F.lit(list(updates)))
    retained_fields = F.transform(
        retained_keys,
        lambda key: F.concat_ws(":", _quote_json_string(key), document[key].json),
    )
    retained_json = F.concat(F.lit("{"), F.concat_ws(",", retained_fields), F.lit("}"))
    has_conflict = any_of(document[key].present for key in updates)
    updates_json = json_object(*[value.alias(key) for key, value in updates.items()])
    return merge_json_objects(
        F.when(has_conflict, retained_json).otherwise(text), updates_json
    )
