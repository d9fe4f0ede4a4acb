"""Plain-Python statements of the text rules, used as brute-force checks of the Spark parsers.

Each function restates one rule with Python's ``re`` over a single string.
"""

import re

DIGIT = "[0-9]"
STEMS = ["Cond", "Ru", "Av", "Praç", "Alamed", "Travess", "Parqu", "Viel", "Vil", "Lar", "Estr", "Jar", "Viad"]


def price_text(x):
    return None if x is None else x.replace("R$ ", "").replace(".", "")


def strict_int(x):
    if x is None:
        return None
    s = x.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def address(x):
    if x is None:
        return None
    x = x.replace("Condomínio à venda", "")
    for stem in STEMS:
        m = re.search(stem + "[a-z].+SP", x)
        if m:
            out = m.group(0)
            for old, new in [("', ' ", "-"), ("-", " - "), ('" ', ""), ('"', ""), ("' ", ""), (", ", " - ")]:
                out = out.replace(old, new)
            return out
    return None


def neighbourhood(x):
    if x is None:
        return None
    return x[:1] + re.sub("([A-Z])", r" \1", x[1:])


def floor(x):
    for pat in [DIGIT + r"º(?:\s[a-z]+){3}", r"Entre\s" + DIGIT + r"º\sa\s" + DIGIT + r"º\s\w+", DIGIT + r"º\sandar"]:
        m = re.search(pat, x)
        if m:
            return m.group(0)
    return "Sem info"


def _int_or(x, default):
    if x is None:
        return default
    v = int(x)
    return v if v < 2**31 else default


def area(x):
    m = re.search(r"([0-9]+)\sm²", x)
    return _int_or(m.group(1) if m else None, 0)


def price_per_m2(x):
    m = re.search(r"R\$\s([0-9]+(?:\.[0-9]+)?)\s/m²", x)
    return _int_or(m.group(1).replace(".", "") if m else None, 0)


def bedrooms_text(x):
    m = re.search(DIGIT + r"(?=\squarto)", x)
    if m:
        return m.group(0)
    return "1" if "studio" in x else "Sem info"


def _digit_before(pattern, x):
    m = re.search("(" + DIGIT + ")" + pattern, x)
    return int(m.group(1)) if m else 0


def suites(x):
    return _digit_before(r"\ssuíte", x)


def parking(x):
    if re.search(r"Não\s-\sVag\w", x):
        return 0
    return _digit_before(r"\svag\w", x)


def bathrooms(x):
    return _digit_before(r"\sBan\w", x)


def balconies(x):
    m = re.search("(" + DIGIT + r")\sVar\w+s", x)
    if m:
        return int(m.group(1))
    return 1 if re.search(r"Var\w+a", x) else 0


def furnished(x):
    if re.search(r"Não\s-\sMob\w", x):
        return "Não"
    if re.search(r"Mob\w", x):
        return "Sim"
    return None


def concierge(x):
    m = re.search(r"Por\w+", x)
    word = m.group(0) if m else None
    return {"Portaria24h": "24h", "Portariaparcial": "Parcial"}.get(word, "Sem descrição")


def metro(x):
    if "Metrô" in x:
        m = re.search(r"a\s([0-9]+)m", x)
        if m and int(m.group(1)) < 2**31:
            return int(m.group(1))
    return 100000000


def snapshot_day(x):
    import datetime as dt

    if x is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", x):
        return None
    try:
        return dt.datetime.strptime(x, "%d/%m/%Y").date()
    except ValueError:
        return None


def tokens(header):
    return header.replace("•", ",").replace("  ", " ").replace(" ,", ",").split(",")


def geocode_query(a):
    return " - ".join(a.split(" - ")[1:]) if "Condomínio" in a else a
