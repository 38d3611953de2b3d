"""Phrase, URL and line expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed phrase deleted from a search phrase to leave the country name.
TRAVEL_PHRASE = "travel in"

# Characters U+0000 to U+0020 at either end of a country name.
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def country_of(query: Column, phrase: str = TRAVEL_PHRASE) -> Column:
    """Country of a search phrase: delete every ``phrase``, strip U+0000-U+0020."""
    return F.regexp_replace(F.replace(query, F.lit(phrase)), EDGE_CONTROL, "")


def form_encode_lower(text: Column) -> Column:
    """Form-encode text as UTF-8 (space as '+', other bytes %XX), lower-cased."""
    return F.lower(F.url_encode(text))


def flatten_lines(body: Column) -> Column:
    """Delete CR and LF, joining lines with nothing between them."""
    return F.translate(body, "\r\n", "")


def join_lines(lines: Column) -> Column:
    """Concatenate body lines with nothing between; an empty list gives '', a null one null."""
    return F.array_join(lines, "")
