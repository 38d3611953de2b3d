"""Message and cell value codecs, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict decimal text of a 64-bit integer: optional '-' and ASCII digits only.
DECIMAL_TEXT = r"^-?[0-9]+\z"

PAGE_JSON = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Jackson options that make from_json accept strict JSON only.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowNumericLeadingZeros": "false",
}


def utf8_text(value: Column) -> Column:
    """Bytes read as UTF-8; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def utf8_bytes(text: Column) -> Column:
    return F.encode(text, "UTF-8")


def parse_decimal(text: Column) -> Column:
    """BIGINT from strict decimal text; anything else (or overflow) gives null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("bigint"))


def decimal_bytes(number: Column) -> Column:
    """ASCII decimal text of a number, as bytes."""
    return utf8_bytes(number.cast("string"))


def int32_be_bytes(number: Column) -> Column:
    """4-byte big-endian two's complement of the low 32 bits (258 -> 00 00 01 02)."""
    return F.unhex(F.lpad(F.hex(number.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))


def int32_be_value(value: Column) -> Column:
    """Signed value of a 4-byte big-endian payload; null for other lengths."""
    unsigned = F.conv(F.hex(value), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(value) == 4, signed)


def page_json(link: Column, query: Column, body: Column) -> Column:
    """UTF-8 JSON object text with exactly link, query and body (nulls kept)."""
    return utf8_bytes(
        F.to_json(F.struct(link.alias("link"), query.alias("query"), body.alias("body")), {"ignoreNullFields": "false"})
    )


def decode_page_json(value: Column) -> Column:
    """Struct (decoded, link, query, body) of a page message value.

    A value decodes when it is valid UTF-8 holding exactly one strict JSON
    object; missing fields and JSON nulls give null, other fields are ignored.
    The JSON parser stops after the first complete value, so the text is parsed
    as the first element of an array whose second one holds the text's MD5. Only
    one whole object lets the parser arrive at that mark as the second of two.
    """
    text = value.cast("string")
    mark = F.md5(value)
    marked = F.concat(F.lit("["), text, F.lit(',{"link":"'), mark, F.lit('"}]'))

    def page(parsed: Column) -> Column:
        first = F.get(parsed, F.lit(0))
        whole = (F.size(parsed) == 2) & first.isNotNull() & (F.get(parsed, F.lit(1))["link"] == mark)
        return F.struct(
            F.coalesce(whole & F.is_valid_utf8(value), F.lit(False)).alias("decoded"),
            first["link"].alias("link"),
            first["query"].alias("query"),
            first["body"].alias("body"),
        )

    # the lambda binds the parsed array, so that the text is parsed once
    return F.get(F.transform(F.array(F.from_json(marked, T.ArrayType(PAGE_JSON), STRICT_JSON)), page), F.lit(0))
