"""Date, address-token, list-text and geocoder-reply helpers as column functions.

All are native Spark expressions: the crawler's per-row Python string work is
restated over whole columns.
"""

from __future__ import annotations

import sys
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from lares.functions.common import as_col, try_double

SNAPSHOT_FORMAT = "dd/MM/yyyy"
NEGATION_PREFIX = "Não - "
NO_MATCH = "0,0"
FAILED = "-"


def parse_snapshot_date(col) -> Column:
    """Day-first 'dd/MM/yyyy' text as a DATE; anything else (ISO, 'Refdate', '1/6/2023') is NULL."""
    x = as_col(col)
    return F.when(
        x.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(x, SNAPSHOT_FORMAT)
    )


def format_snapshot_date(col) -> Column:
    """A date or timestamp written as 'dd/MM/yyyy' text, the landing form of a day."""
    return F.date_format(as_col(col), SNAPSHOT_FORMAT)


def tokenize_address(col) -> Column:
    """Split an address header into tokens the way the crawler did.

    Bullets become commas, each pair of spaces becomes one (one pass), a space
    before a comma goes, then the text is split on commas. Tokens keep their
    leading space and empty tokens are kept.
    """
    x = as_col(col)
    x = F.replace(x, F.lit("•"), F.lit(","))
    x = F.replace(x, F.lit("  "), F.lit(" "))
    x = F.replace(x, F.lit(" ,"), F.lit(","))
    return F.split(x, ",", -1)


def neighbourhood_token(tokens) -> Column:
    """Second-last token with every ASCII space removed; NULL with fewer than two tokens."""
    return F.replace(F.try_element_at(as_col(tokens), F.lit(-2)), F.lit(" "), F.lit(""))


# Texts of characters that every Unicode version prints as they are, and those without apostrophes and backslashes too:
# most texts. Matching a whole text takes a fraction of the time of searching it for any other character.
_PRINTED = r"^[\x20-\x7e\u00a1-\u00ac\u00ae-\u0377]*+\z"
_PLAIN = r"^[\x20-\x26\x28-\x5b\x5d-\x7e\u00a1-\u00ac\u00ae-\u0377]*+\z"


@cache
def _non_printable() -> str:
    """Pattern class of the characters Python escapes inside a string literal.

    Built from Python's own tables, since Java's may know fewer or more characters.
    """
    escaped = (code for code in range(sys.maxunicode + 1) if not chr(code).isprintable())
    runs = (list(run) for _, run in groupby(enumerate(escaped), lambda pair: pair[1] - pair[0]))
    return "".join(rf"\x{{{run[0][1]:x}}}-\x{{{run[-1][1]:x}}}" for run in runs)


def _escape_char(piece: Column) -> Column:
    """Python's escape of one non-printable character: \\xhh, \\uhhhh or \\Uhhhhhhhh."""
    cp = F.ascii(piece).cast("long")
    digits = F.lower(F.hex(cp))
    return (
        F.when(cp < 0x100, F.concat(F.lit("\\x"), F.lpad(digits, 2, "0")))
        .when(cp < 0x10000, F.concat(F.lit("\\u"), F.lpad(digits, 4, "0")))
        .otherwise(F.concat(F.lit("\\U"), F.lpad(digits, 8, "0")))
    )


def _escaped_item(item: Column) -> Column:
    """One string in the quotes and with the escapes that Python's repr gives it."""
    double = item.contains("'") & ~item.contains('"')
    body = F.replace(item, F.lit("\\"), F.lit("\\\\"))
    body = F.when(double, body).otherwise(F.replace(body, F.lit("'"), F.lit("\\'")))
    for char, escaped in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        body = F.replace(body, F.lit(char), F.lit(escaped))
    escaped = _non_printable()
    pieces = F.regexp_extract_all(body, F.lit(f"(?s)[^{escaped}]+|."), F.lit(0))
    spelled = F.array_join(F.transform(pieces, lambda p: F.when(p.rlike(f"^[{escaped}]"), _escape_char(p)).otherwise(p)), "")
    body = F.when(body.rlike(_PRINTED), body).otherwise(spelled)
    quote = F.when(double, F.lit('"')).otherwise(F.lit("'"))
    return F.concat(quote, body, quote)


def quote_item(item: Column) -> Column:
    """One string as Python's repr writes it inside a list."""
    return F.when(item.rlike(_PLAIN), F.concat(F.lit("'"), item, F.lit("'"))).otherwise(_escaped_item(item))


def serialize_list(col) -> Column:
    """A list of strings as the text Python prints for it, e.g. ``['72 m²', '2 quartos']``."""
    items = as_col(col)
    return F.concat(F.lit("["), F.array_join(F.transform(items, quote_item), ", "), F.lit("]"))


def negate_features(col) -> Column:
    """Feature cells ``struct<text, absent>`` to the crawler's strings, absent ones as 'Não - text'."""
    return F.transform(
        as_col(col),
        lambda c: F.when(c["absent"], F.concat(F.lit(NEGATION_PREFIX), c["text"])).otherwise(c["text"]),
    )


def geocode_query(col) -> Column:
    """Search text for the geocoder: an address mentioning 'Condomínio' loses its first segment."""
    x = as_col(col)
    rest = F.array_join(F.slice(F.split(x, " - ", -1), 2, 1 << 30), " - ")
    return F.when(x.contains("Condomínio"), rest).otherwise(x)


def _number_text(value: Column) -> Column:
    """A double as Python prints it: an exponent only below 0.0001 and from 1e16 on."""
    text = value.cast("string")
    part = lambda k: F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", k)
    sign, first, rest, power = part(1), part(2), F.regexp_replace(part(3), "^0$", ""), part(4).try_cast("int")
    digits = F.rpad(F.concat(first, rest), 17, "0")
    decimals = F.regexp_replace(F.substr(digits, power + 2), r"(?<=.)0+$", "")
    whole = F.concat(sign, F.substr(digits, F.lit(1), power + 1), F.lit("."), decimals)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), first, rest)
    mantissa = F.concat(sign, first, F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(""))
    exponent = F.concat(F.when(power < 0, "e-").otherwise("e+"), F.format_string("%02d", F.abs(power)))
    return (
        F.when(~text.contains("E"), text)
        .when(power.between(0, 15), whole)
        .when(power.between(-4, -1), small)
        .otherwise(F.concat(mantissa, exponent))
    )


def _coordinate(reply: Column, field: str) -> Column:
    """A string or number field of the first hit as text; NULL for any other kind."""
    value = F.try_variant_get(reply, f"$[0].{field}", "variant")
    kind, text = F.schema_of_variant(value), F.try_variant_get(reply, f"$[0].{field}", "string")
    # Whole numbers beyond a long are kept as decimals.
    return F.when(kind.rlike(r"^(STRING|BIGINT|DECIMAL\((19|[23][0-9]),0\))$"), text).when(
        kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), _number_text(F.try_variant_get(reply, f"$[0].{field}", "double"))
    )


def decode_geocode_reply(col) -> Column:
    """First hit of a geocoder reply as 'lat,lon'; '0,0' for an empty array; '-' for any failure.

    Strings are copied; numbers are written by value. A reply with anything
    after its array fails: it must also be valid as the only item of a list and
    as a field of an object.
    """
    x = as_col(col)
    alone = F.json_array_length(F.concat(F.lit("["), x, F.lit("]"))) == 1
    inside = F.try_parse_json(F.concat(F.lit('{"reply":'), x, F.lit("}"))).isNotNull()
    hits = F.when(alone & inside, F.json_array_length(x))
    reply = F.try_parse_json(x)
    return F.when(hits == 0, F.lit(NO_MATCH)).otherwise(
        F.coalesce(F.when(hits > 0, F.concat(_coordinate(reply, "lat"), F.lit(","), _coordinate(reply, "lon"))), F.lit(FAILED))
    )


_DECIMAL = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def to_double(col) -> Column:
    """Decimal text as DOUBLE; NULL for anything else, nan and inf included."""
    x = as_col(col)
    return F.when(x.rlike(_DECIMAL), try_double(x))


def split_coordinates(col) -> tuple[Column, Column]:
    """'lat,lon' text as two doubles: text before the first comma, then up to any next comma."""
    x = as_col(col)
    return to_double(F.split_part(x, F.lit(","), F.lit(1))), to_double(F.split_part(x, F.lit(","), F.lit(2)))


def furnished_label(col) -> Column:
    """A profile's furnished flag as the stored label: 'Sim' or 'Não'."""
    x = as_col(col)
    return F.when(x, F.lit("Sim")).when(~x, F.lit("Não"))
