"""Tests for contact standardization. All phone numbers and addresses are synthetic."""

import json

from blotter.operators.standardize import standardize_contacts
from blotter.queries.quality import standardize_customer_contacts
from tests.builders import envelope, table, values


def run_standardize_contacts(spark, field, raw_values, **options):
    events = [
        envelope(f"e{n:02d}", json.dumps({field: value}), detail_type="CustomerUpdated")
        for n, value in enumerate(raw_values)
    ]
    return standardize_contacts(table(spark, "bus_events", events * 2), **options)


def collect_by_event_id(df, *columns):
    return [row[1:] for row in values(df, "event_id", *columns)]


def test_standardizes_phone_numbers(spark):
    cases = {
        "+9995550100": ("+9995550100", None, "UNCHANGED"),
        "+999 555 0100": ("+9995550100", None, "REFORMATTED"),
        "00999-555-0100": ("+9995550100", None, "REFORMATTED"),
        "(+999) 555.0100 x2": ("+9995550100", "2", "REFORMATTED"),
        "+999 (0) 555 0100, Ext. 31": ("+9995550100", "31", "REFORMATTED"),
        "0555 0100": (None, None, "INVALID"),
        "ask at desk x2": (None, None, "INVALID"),
        " ": (None, None, "MISSING"),
        None: (None, None, "MISSING"),
    }
    result_df = run_standardize_contacts(spark, "phone", cases)
    assert collect_by_event_id(
        result_df, "phone", "phone_extension", "phone_status"
    ) == list(cases.values())


def test_applies_country_code_to_national_numbers(spark):
    phones = ["0555 0100", "555 0100", "+998 555 0100"]
    result_df = run_standardize_contacts(spark, "phone", phones, country_code="999")
    assert collect_by_event_id(result_df, "phone") == [
        ("+9995550100",),
        ("+9995550100",),
        ("+9985550100",),
    ]


def test_standardizes_addresses(spark):
    addresses = [
        {"street": "4 Mill  rd", "town": "ASHBY"},
        " 4 MILL Rd. ,ashby",
        "4 Mill Road, Ashby",
        "Flat 2, 9 St Anne St., Ashby",
        "somewhere",
        {"town": "Ashby"},
        None,
    ]
    result_df = run_standardize_contacts(spark, "address", addresses)
    assert collect_by_event_id(result_df, "address", "address_status") == [
        ("4 Mill Road, Ashby", "REFORMATTED"),
        ("4 Mill Road, Ashby", "REFORMATTED"),
        ("4 Mill Road, Ashby", "UNCHANGED"),
        ("Flat 2, 9 St Anne Street, Ashby", "REFORMATTED"),
        (None, "INVALID"),
        (None, "INVALID"),
        (None, "MISSING"),
    ]


def test_standardization_is_idempotent_on_archived_contacts(spark, small_data):
    contacts_df = standardize_customer_contacts(spark, small_data)
    for field in ("phone", "address"):
        assert "INVALID" not in values(contacts_df, f"{field}_status")
        second_pass_df = run_standardize_contacts(
            spark, field, filter(None, values(contacts_df, field))
        )
        assert set(values(second_pass_df, f"{field}_status")) == {"UNCHANGED"}
