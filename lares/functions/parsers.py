"""Listing parsers: typed attributes from the crawler's Portuguese text.

Every parser is a function ``Column -> Column`` built from native Spark
expressions, so the whole context build stays inside whole-stage codegen with
no Python evaluation. Matching is case-sensitive and, like the crawler's own
parsers, searches the whole list text without decoding it. Rules are tried in
the order given; within a rule the leftmost match wins.

Two character classes stand in for the crawler's regular-expression classes,
because Java's ``\\s`` and ``\\w`` are ASCII-only:

- ``WS`` is white space as Python's ``str.isspace`` sees it (including
  U+00A0), but not the four characters ``\\xa0`` that list text holds.
- ``WORD`` is a word character: a Unicode letter, a Unicode number or ``_``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lares.functions.common import as_col, try_int

# White space as Python's str.isspace sees it.
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
# Word character: Unicode letter or number, or underscore.
WORD = r"[\p{L}\p{N}_]"
DIGIT = "[0-9]"

# Street-type stems that start an address, in priority order. The first stem
# with any match wins, even when a later stem matches further left.
ADDRESS_STEMS = [
    "Cond", "Ru", "Av", "Praç", "Alamed", "Travess", "Parqu",
    "Viel", "Vil", "Lar", "Estr", "Jar", "Viad",
]

# Literal separator rewrites applied in order after the stem cut: the list
# text's "', '" seams become " - " and leftover quotes go.
ADDRESS_REWRITES = [
    ("', ' ", "-"),
    ("-", " - "),
    ('" ', ""),
    ('"', ""),
    ("' ", ""),
    (", ", " - "),
]

# Banner text the portal glues in front of some addresses.
ADDRESS_BANNER = "Condomínio à venda"

METRO_SENTINEL = 100000000
FLOOR_UNKNOWN = "Sem info"
BEDROOMS_UNKNOWN = "Sem info"
CONCIERGE_UNKNOWN = "Sem descrição"


def _extract_int(x: Column, pattern: str, default: int | None = 0) -> Column:
    """Group 1 of the leftmost match as INT; ``default`` when absent or too big."""
    value = try_int(F.regexp_extract(x, pattern, 1))
    return value if default is None else F.coalesce(value, F.lit(default))


def price_text(col) -> Column:
    """Price text with 'R$ ' and every thousands dot removed (still text)."""
    x = as_col(col)
    return F.replace(F.replace(x, F.lit("R$ "), F.lit("")), F.lit("."), F.lit(""))


def parse_price(col) -> Column:
    """Whole reais from price text; NULL for cents, words or a no-break space."""
    return strict_int(price_text(col))


def strict_int(col) -> Column:
    """INT when the text is an optional sign and ASCII digits, padded by white space."""
    x = as_col(col)
    stripped = F.regexp_replace(x, f"^{WS}+|{WS}+$", "")
    return F.when(stripped.rlike("^[+-]?[0-9]+$"), try_int(stripped))


def parse_address(col) -> Column:
    """Address cut from the first matching street stem to the last 'SP'.

    Parts are rejoined with ' - '. NULL when no stem matches ('Av.' and 'R.'
    are not stems).
    """
    x = F.replace(as_col(col), F.lit(ADDRESS_BANNER), F.lit(""))
    cut = F.coalesce(*[F.regexp_substr(x, F.lit(f"(?d){stem}[a-z].+SP")) for stem in ADDRESS_STEMS])
    for old, new in ADDRESS_REWRITES:
        cut = F.replace(cut, F.lit(old), F.lit(new))
    return cut


def parse_neighbourhood(col) -> Column:
    """Put a space before every ASCII capital that is not the first character."""
    return F.regexp_replace(as_col(col), r"(?<!^)(?=[A-Z])", " ")


def parse_floor(col) -> Column:
    """Floor or floor range ('7º andar ou acima', 'Entre 4º a 6º andar', '5º andar')."""
    x = as_col(col)
    rules = [
        f"{DIGIT}º(?:{WS}[a-z]+){{3}}",
        f"Entre{WS}{DIGIT}º{WS}a{WS}{DIGIT}º{WS}{WORD}+",
        f"{DIGIT}º{WS}andar",
    ]
    return F.coalesce(*[F.regexp_substr(x, F.lit(r)) for r in rules], F.lit(FLOOR_UNKNOWN))


def parse_area(col) -> Column:
    """Square metres: the digits right before white space and 'm²'; 0 if none."""
    return _extract_int(as_col(col), f"([0-9]+){WS}m²")


def parse_price_per_m2(col) -> Column:
    """Advertised price per m² ('R$ 11.805 /m²' is 11805); 0 if none."""
    x = as_col(col)
    number = F.regexp_extract(x, rf"R\${WS}([0-9]+(?:\.[0-9]+)?){WS}/m²", 1)
    return F.coalesce(try_int(F.replace(number, F.lit("."), F.lit(""))), F.lit(0))


def parse_bedrooms_text(col) -> Column:
    """One digit before 'quarto'; else '1' for a lower-case 'studio'; else 'Sem info'."""
    x = as_col(col)
    digit = F.regexp_extract(x, f"({DIGIT}){WS}quarto", 1)
    return (
        F.when(digit != "", digit)
        .when(x.contains("studio"), F.lit("1"))
        .otherwise(F.lit(BEDROOMS_UNKNOWN))
    )


def parse_bedrooms(col) -> Column:
    """Bedroom count as INT; NULL when unknown."""
    return strict_int(parse_bedrooms_text(col))


def parse_suites(col) -> Column:
    """One digit before 'suíte'; 0 when none (also for 'sem suíte')."""
    return _extract_int(as_col(col), f"({DIGIT}){WS}suíte")


def parse_parking(col) -> Column:
    """Parking spaces; a negated 'Não - Vag…' feature means 0."""
    x = as_col(col)
    negated = x.rlike(f"Não{WS}-{WS}Vag{WORD}")
    return F.when(negated, F.lit(0)).otherwise(_extract_int(x, f"({DIGIT}){WS}vag{WORD}"))


def parse_bathrooms(col) -> Column:
    """One digit before capitalised 'Ban…'; 0 otherwise."""
    return _extract_int(as_col(col), f"({DIGIT}){WS}Ban{WORD}")


def parse_balconies(col) -> Column:
    """Digit before a plural 'Var…s'; else 1 for any 'Var…a'; else 0."""
    x = as_col(col)
    count = _extract_int(x, f"({DIGIT}){WS}Var{WORD}+s", default=None)
    return F.coalesce(count, F.when(x.rlike(f"Var{WORD}+a"), 1).otherwise(0))


def parse_furnished(col) -> Column:
    """'Não' for a negated 'Mob…', 'Sim' for any other 'Mob…', else NULL."""
    x = as_col(col)
    return F.when(x.rlike(f"Não{WS}-{WS}Mob{WORD}"), F.lit("Não")).when(
        x.rlike(f"Mob{WORD}"), F.lit("Sim")
    )


def parse_concierge(col) -> Column:
    """Concierge type from the first 'Por…' word; 'Sem descrição' otherwise."""
    x = as_col(col)
    word = F.regexp_substr(x, F.lit(f"Por{WORD}+"))
    return (
        F.when(word == "Portaria24h", F.lit("24h"))
        .when(word == "Portariaparcial", F.lit("Parcial"))
        .otherwise(F.lit(CONCIERGE_UNKNOWN))
    )


def parse_metro_distance(col) -> Column:
    """Metres from the first 'a <n>m' when 'Metrô' appears; else 100000000."""
    x = as_col(col)
    metres = try_int(F.regexp_extract(x, f"a{WS}([0-9]+)m", 1))
    return F.coalesce(F.when(x.contains("Metrô"), metres), F.lit(METRO_SENTINEL))


# The eleven feature parsers in output order (bedrooms kept as text).
FEATURE_PARSERS = {
    "floor_label": parse_floor,
    "area_m2": parse_area,
    "price_per_m2": parse_price_per_m2,
    "bedrooms_text": parse_bedrooms_text,
    "suites": parse_suites,
    "parking": parse_parking,
    "bathrooms": parse_bathrooms,
    "balconies": parse_balconies,
    "furnished": parse_furnished,
    "concierge": parse_concierge,
    "metro_m": parse_metro_distance,
}


def feature_columns(col) -> dict[str, Column]:
    """All eleven feature attributes of one text column, for ``withColumns``."""
    return {name: fn(col) for name, fn in FEATURE_PARSERS.items()}
