"""Normalization of names, phone numbers and addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from wardlens.functions.text import extract_digits, folded, null_if_empty
from wardlens.rules import STREET_SUFFIXES


def name_key(name: Column) -> Column:
    """Return the name lowercased and single-spaced, or null if empty. Accents and word order are preserved."""
    return null_if_empty(regexp_replace(folded(name), " {2,}", " "))


def phone_key(phone: Column) -> Column:
    """Return the last nine digits, which exclude any country code or leading 0, or null if there are fewer."""
    return null_if_empty(regexp_extract(extract_digits(phone), r"\d{9}\z", 0))


def dialling_prefix(phone: Column) -> Column:
    """Extract the prefix before the nine-digit number: "0" or a country code with its "+", otherwise null."""
    without_separators = regexp_replace(phone, r"[\s()./-]+", "")
    return null_if_empty(
        regexp_extract(without_separators, r"^(0|\+\d{1,3})\d{9}\z", 1)
    )


def standardize_phone(phone: Column, default_country_code: Column) -> Column:
    """Format a phone number as a country code followed by nine digits, with no separators.

    A leading 0 is replaced with `default_country_code`, or kept if that is null.
    """
    prefix = dialling_prefix(phone)
    return concat(
        coalesce(when(prefix == "0", default_country_code), prefix), phone_key(phone)
    )


def standard_address(address: Column) -> Column:
    """Format an address as one single-spaced line with street suffixes expanded, or null if it has no house number."""
    text = regexp_replace(btrim(address, lit(" \t\r\n")), r"[ ,]*+\R[\s,]*+", ", ")
    text = regexp_replace(text, r"\h+", " ")
    for abbreviation, expansion in STREET_SUFFIXES.items():
        text = regexp_replace(text, rf"(?i)\b{abbreviation}\.(?=,|\z| \d)", expansion)
    return when(address.rlike(r"\d"), text)
