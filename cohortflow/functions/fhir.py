"""Column expressions that read FHIR fields the way ingestion defines them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An instant with a zone: date, 'T', hh:mm[:ss[.fff]], then 'Z' or +hh:mm / -hh:mm.
_INSTANT_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})$"
# A partial or full calendar date: YYYY, YYYY-MM or YYYY-MM-DD.
_DATE_RE = r"^\d{4}(-\d{2}(-\d{2})?)?$"


def patient_id_from_reference(reference: Column) -> Column:
    """Strip every 'urn:uuid:' and then every 'Patient/' from a subject reference.

    Removal happens anywhere in the text, not only as a prefix, and a missing
    reference gives '' (so resources without a subject share the id '').
    """
    text = F.coalesce(reference, F.lit(""))
    return F.replace(F.replace(text, F.lit("urn:uuid:"), F.lit("")), F.lit("Patient/"), F.lit(""))


def first(array: Column) -> Column:
    """First element of an array, NULL for a NULL or empty array (never throws)."""
    return F.get(array, 0)


def coding_code(code: Column) -> Column:
    """Code of the first coding of a CodeableConcept."""
    return first(code.getField("coding")).getField("code")


def coding_label(code: Column) -> Column:
    """Display of the first coding unless NULL or '', else the concept's text."""
    display = first(code.getField("coding")).getField("display")
    return F.when(display.isNull() | (display == F.lit("")), code.getField("text")).otherwise(display)


def parse_instant(text: Column) -> Column:
    """FHIR dateTime text to a UTC timestamp.

    An instant with 'Z' or an offset becomes that instant; 'YYYY', 'YYYY-MM' and
    'YYYY-MM-DD' become the first UTC midnight of the period; anything else,
    including impossible dates and times without a zone, is NULL.
    """
    # Seconds are optional in FHIR; the cast needs them.
    with_seconds = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(Z|[+-])", "$1:00$2")
    # A bare date gets an explicit 'Z' so the result never depends on the session time zone.
    day = text.try_cast("date")
    midnight = F.concat(day.cast("string"), F.lit("T00:00:00Z")).try_cast("timestamp")
    return (
        F.when(text.rlike(_INSTANT_RE), with_seconds.try_cast("timestamp"))
        .when(text.rlike(_DATE_RE), midnight)
    )


def parse_date(text: Column) -> Column:
    """FHIR date text ('YYYY', 'YYYY-MM' or 'YYYY-MM-DD') to the period's first day, else NULL."""
    return F.when(text.rlike(_DATE_RE), text.try_cast("date"))


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL so that every later test treats it as missing."""
    return F.when(~F.isnan(value), value)
