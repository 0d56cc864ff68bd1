"""Standardize currencies, phone numbers and addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import first_matching_label
from blotter.functions.payload import Payload, with_payload
from blotter.functions.text import null_if_empty, normalize_code
from blotter.policy import CUSTOMER_UPDATED, DEFAULT_CURRENCY

CURRENCY_SYMBOLS = {"$": "USD", "£": "GBP", "€": "EUR"}

# Street suffix abbreviations and their full forms.
STREET_TYPES = {
    "Ave": "Avenue",
    "Blvd": "Boulevard",
    "Ct": "Court",
    "Dr": "Drive",
    "Ln": "Lane",
    "Pl": "Place",
    "Rd": "Road",
    "Sq": "Square",
    "St": "Street",
}

_ADDRESS_LINE_PATTERN = r"(?s)^(.*),([^,]*)\z"
_EXTENSION_PATTERN = r"(?i)(?:x|ext\.?|extension|#)\s*(\d+)\s*\z"
_E164_PATTERN = r"^\+[1-9]\d{6,14}\z"


def _map_values(text: Column, mapping: dict[str, str]) -> Column:
    return F.coalesce(*[F.when(text == old, new) for old, new in mapping.items()], text)


def _status(raw: Column, standardized: Column, if_missing: str = "MISSING") -> Column:
    conditions = {
        if_missing: null_if_empty(F.trim(raw)).isNull(),
        "INVALID": standardized.isNull(),
        "UNCHANGED": standardized == raw,
    }
    return first_matching_label(conditions, otherwise="REFORMATTED")


def standardize_currencies(df: DataFrame) -> DataFrame:
    """Derive an uppercase three-letter ``currency_code`` and a ``status`` from ``currency``."""
    normalized = F.coalesce(
        null_if_empty(normalize_code("currency")), F.lit(DEFAULT_CURRENCY)
    )
    code = F.col("currency_code")
    return (
        df.withColumn("currency_code", normalized)
        .withColumn("currency_code", _map_values(code, CURRENCY_SYMBOLS))
        .withColumn("currency_code", F.when(code.rlike(r"^[A-Z]{3}\z"), code))
        .withColumn("status", _status(F.col("currency"), code, if_missing="DEFAULTED"))
    )


def _to_e164(phone: Column, country_code: str | None) -> Column:
    """Format a phone number as E.164 without its extension, or return null if it is invalid."""
    number = F.regexp_replace(
        F.regexp_replace(phone, _EXTENSION_PATTERN, ""), r"\(0\)|[\s()./,-]", ""
    )
    number = F.regexp_replace(number, "^00", "+")
    if country_code is not None:
        number = F.regexp_replace(number, "^0?(?=[1-9])", f"+{country_code}")
    return F.when(number.rlike(_E164_PATTERN), number)


def _to_title_case(text: Column) -> Column:
    return null_if_empty(F.initcap(F.trim(F.regexp_replace(text, r"\s+", " "))))


def _expand_street_suffix(street: Column) -> Column:
    """Expand only the suffix of a normalized street name, since a leading "St" may mean Saint."""
    for abbreviation, full_form in STREET_TYPES.items():
        street = F.regexp_replace(
            street, rf" {abbreviation}\.?(?=,|\z)", f" {full_form}"
        )
    return street


def _extract_raw_contacts(envelopes: DataFrame) -> DataFrame:
    """Extract contact details per distinct customer event, with separate street and town."""
    customer = Payload()
    address = customer["address"]
    street = address["street"].string
    town = address["town"].string
    events = with_payload(envelopes.filter(F.col("detail_type") == CUSTOMER_UPDATED))
    return events.select(
        "event_id",
        "published_at",
        customer["customer_id"].string.alias("customer_id"),
        customer["phone"].text.alias("raw_phone"),
        F.coalesce(F.concat(street, F.lit(", "), town), address.text).alias(
            "raw_address"
        ),
        F.coalesce(
            street, F.regexp_extract(address.string, _ADDRESS_LINE_PATTERN, 1)
        ).alias("street"),
        F.coalesce(
            town, F.regexp_extract(address.string, _ADDRESS_LINE_PATTERN, 2)
        ).alias("town"),
    ).distinct()


def standardize_contacts(
    envelopes: DataFrame, country_code: str | None = None
) -> DataFrame:
    """Return the raw and standardized phone number and address of each distinct customer event.

    Phone numbers are formatted as E.164 with the extension in a separate column; national numbers
    require ``country_code``. An address may be an object or a single line ending in the town. Each
    phone number and address gets a status of MISSING, INVALID, UNCHANGED or REFORMATTED.
    """
    raw_phone = F.col("raw_phone")
    phone = F.col("phone")
    extension = null_if_empty(F.regexp_extract(raw_phone, _EXTENSION_PATTERN, 1))
    return (
        _extract_raw_contacts(envelopes)
        .withColumn("street", _expand_street_suffix(_to_title_case(F.col("street"))))
        .withColumn("town", _to_title_case(F.col("town")))
        .withColumn("address", F.concat("street", F.lit(", "), "town"))
        .withColumn("address_status", _status(F.col("raw_address"), F.col("address")))
        .withColumn("phone", _to_e164(raw_phone, country_code))
        .withColumn("phone_extension", F.when(phone.isNotNull(), extension))
        .withColumn("phone_status", _status(raw_phone, phone))
    )
