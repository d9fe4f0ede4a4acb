"""Spark parsers against the plain-Python rules over every distinct text of the tables."""

import os

import pytest
from pyspark.sql import functions as F

import rules
from lares.functions import parsers, text


FEATURES = {
    "floor_label": (parsers.parse_floor, rules.floor),
    "area_m2": (parsers.parse_area, rules.area),
    "price_per_m2": (parsers.parse_price_per_m2, rules.price_per_m2),
    "bedrooms_text": (parsers.parse_bedrooms_text, rules.bedrooms_text),
    "suites": (parsers.parse_suites, rules.suites),
    "parking": (parsers.parse_parking, rules.parking),
    "bathrooms": (parsers.parse_bathrooms, rules.bathrooms),
    "balconies": (parsers.parse_balconies, rules.balconies),
    "furnished": (parsers.parse_furnished, rules.furnished),
    "concierge": (parsers.parse_concierge, rules.concierge),
    "metro_m": (parsers.parse_metro_distance, rules.metro),
}


def _distinct(spark, folder, column):
    df = spark.read.parquet(os.path.join(folder, "landing_rows.parquet"))
    return df.select(column).where(F.col(column).isNotNull()).distinct()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_feature_parsers_match_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    texts = _distinct(spark, folder, "features_raw")
    out = texts.select("features_raw", *[fn("features_raw").alias(n) for n, (fn, _) in FEATURES.items()])
    rows = out.collect()
    assert rows
    for r in rows:
        for name, (_, rule) in FEATURES.items():
            assert r[name] == rule(r["features_raw"]), (name, r["features_raw"])


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_price_address_neighbourhood_match_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    prices = _distinct(spark, folder, "price_raw").select(
        "price_raw", parsers.price_text("price_raw").alias("t"), parsers.parse_price("price_raw").alias("p")
    )
    for r in prices.collect():
        assert r["t"] == rules.price_text(r["price_raw"])
        assert r["p"] == rules.strict_int(rules.price_text(r["price_raw"])), r["price_raw"]
    addresses = _distinct(spark, folder, "address_raw").select(
        "address_raw", parsers.parse_address("address_raw").alias("a")
    )
    for r in addresses.collect():
        assert r["a"] == rules.address(r["address_raw"]), r["address_raw"]
    names = _distinct(spark, folder, "neighbourhood_raw").select(
        "neighbourhood_raw", parsers.parse_neighbourhood("neighbourhood_raw").alias("n")
    )
    for r in names.collect():
        assert r["n"] == rules.neighbourhood(r["neighbourhood_raw"])
    days = _distinct(spark, folder, "snapshot_date").select(
        "snapshot_date", text.parse_snapshot_date("snapshot_date").alias("d")
    )
    for r in days.collect():
        assert r["d"] == rules.snapshot_day(r["snapshot_date"]), r["snapshot_date"]


CASES = [
    # (function, input, expected): worked examples of each rule, inputs made up for the test.
    (parsers.parse_price, "R$ 1.250.000", 1250000),
    (parsers.parse_price, "R$ 850.000,50", None),
    (parsers.parse_price, "R$ 850.000", None),
    (parsers.parse_price, None, None),
    (parsers.parse_address, "['Rua das Flores', ' Moema', ' São Paulo/SP']", "Rua das Flores - Moema - São Paulo/SP"),
    (parsers.parse_address, "['Condomínio à vendaRua Azul', ' Moema', ' São Paulo/SP']", "Rua Azul - Moema - São Paulo/SP"),
    (parsers.parse_address, "['Condomínio Sol', ' Rua Azul', ' Moema', ' São Paulo/SP']", "Condomínio Sol - Rua Azul - Moema - São Paulo/SP"),
    (parsers.parse_address, "['Avenida Rui Barbosa', ' Bela Vista', ' São Paulo/SP']", "Rui Barbosa - Bela Vista - São Paulo/SP"),
    (parsers.parse_address, "['Estrada do Campo', ' Vila Sônia', ' São Paulo/SP']", "Vila Sônia - São Paulo/SP"),
    (parsers.parse_address, "[\"Rua Sant'Ana\", ' Moema', ' São Paulo/SP']", "Rua Sant'Ana - Moema - São Paulo/SP"),
    (parsers.parse_address, "['Rua Beija-Flor', ' Moema', ' São Paulo/SP']", "Rua Beija - Flor - Moema - São Paulo/SP"),
    (parsers.parse_address, "['Av. Paulista', ' Bela Vista', ' São Paulo/SP']", None),
    (parsers.parse_neighbourhood, "VilaMariana", "Vila Mariana"),
    (parsers.parse_neighbourhood, "AltodePinheiros", "Altode Pinheiros"),
    (parsers.parse_neighbourhood, "JardimÂngela", "JardimÂngela"),
    (parsers.parse_floor, "['7º andar ou acima']", "7º andar ou acima"),
    (parsers.parse_floor, "['Entre 4º a 6º andar']", "Entre 4º a 6º andar"),
    (parsers.parse_floor, "['12º andar']", "2º andar"),
    (parsers.parse_floor, None, "Sem info"),
    (parsers.parse_area, "['R$ 11.805 /m²', '72 m²']", 72),
    (parsers.parse_area, "['1.200 m²']", 200),
    (parsers.parse_area, "['72\\xa0m²']", 0),
    (parsers.parse_price_per_m2, "['R$ 11.805 /m²']", 11805),
    (parsers.parse_price_per_m2, "['R$ 950 /m²']", 950),
    (parsers.parse_price_per_m2, "['R$ 1.200.000 /m²']", 0),
    (parsers.parse_bedrooms, "['1 quarto']", 1),
    (parsers.parse_bedrooms, "['12 quartos']", 2),
    (parsers.parse_bedrooms, "['studio']", 1),
    (parsers.parse_bedrooms, "['Studio']", None),
    (parsers.parse_suites, "['2 suítes']", 2),
    (parsers.parse_suites, "['sem suíte']", 0),
    (parsers.parse_parking, "['2 vagas']", 2),
    (parsers.parse_parking, "['2 vagas', 'Não - Vaga']", 0),
    (parsers.parse_parking, None, 0),
    (parsers.parse_bathrooms, "['3 Banheiros']", 3),
    (parsers.parse_bathrooms, "['3 banheiros']", 0),
    (parsers.parse_balconies, "['2 Varandas']", 2),
    (parsers.parse_balconies, "['Não - Varanda']", 1),
    (parsers.parse_balconies, "[]", 0),
    (parsers.parse_furnished, "['Mobiliado']", "Sim"),
    (parsers.parse_furnished, "['Não - Mobiliado']", "Não"),
    (parsers.parse_furnished, "['72 m²']", None),
    (parsers.parse_concierge, "['Portariaparcial']", "Parcial"),
    (parsers.parse_concierge, "['Não - Portaria24h']", "24h"),
    (parsers.parse_concierge, "['Portaria 24h']", "Sem descrição"),
    (parsers.parse_concierge, "['Portão', 'Portaria24h']", "Sem descrição"),
    (parsers.parse_metro_distance, "['Metrô a 250m']", 250),
    (parsers.parse_metro_distance, "['Parque a 90m', 'Metrô a 250m']", 90),
    (parsers.parse_metro_distance, "['Parque a 90m']", 100000000),
    (parsers.parse_metro_distance, "['Metrô a 1,2km']", 100000000),
    (text.geocode_query, "Condomínio Sol - Rua Azul - Moema", "Rua Azul - Moema"),
    (text.geocode_query, "Rua Azul - Moema", "Rua Azul - Moema"),
    (text.decode_geocode_reply, '[{"lat":"-23.5","lon":"-46.6"},{"lat":"1","lon":"2"}]', "-23.5,-46.6"),
    (text.decode_geocode_reply, "[]", "0,0"),
    (text.decode_geocode_reply, "<html>429</html>", "-"),
    (text.decode_geocode_reply, '[{"lat":"-23.5"}]', "-"),
    (text.decode_geocode_reply, "", "-"),
    (text.furnished_label, False, "Não"),
    (text.furnished_label, True, "Sim"),
]


def test_worked_examples(spark):
    for i, (fn, value, expected) in enumerate(CASES):
        col = F.lit(value) if value is not None else F.lit(None).cast("string")
        got = spark.range(1).select(fn(col).alias("v")).first()["v"]
        assert got == expected, (i, value, got, expected)


def test_address_tokens(spark):
    header = "Rua Azul • Itaim Bibi, São Paulo/SP"
    row = spark.range(1).select(text.tokenize_address(F.lit(header)).alias("t")).first()
    assert row["t"] == ["Rua Azul", " Itaim Bibi", " São Paulo/SP"] == rules.tokens(header)
    tok = spark.range(1).select(
        text.neighbourhood_token(F.array(F.lit("Rua Azul"), F.lit(" Itaim Bibi"), F.lit(" São Paulo/SP"))).alias("n"),
        text.neighbourhood_token(F.array(F.lit("Rua Azul"))).alias("m"),
    ).first()
    assert tok["n"] == "ItaimBibi" and tok["m"] is None


def test_split_coordinates(spark):
    rows = spark.createDataFrame([("-23.5,-46.6",), ("0,0",), ("-",), ("1,abc",)], "c string")
    lat, lon = text.split_coordinates(F.col("c"))
    got = [tuple(r) for r in rows.select(lat, lon).collect()]
    assert got == [(-23.5, -46.6), (0.0, 0.0), (None, None), (1.0, None)]


def test_serialize_list_matches_python_repr(spark):
    # Made-up feature lists covering both quote kinds, backslashes, control and
    # no-break characters, astral characters and empty items.
    lists = [
        ["72 m²", "2 quartos", "Não - Mobiliado"],
        ["Rua Sant'Ana", 'Dito "x"', "both ' and \"", "back\\slash"],
        ["tab\there", "new\nline", "cr\rx", "nbsp\xa0here", "zero\u200bwidth", "emoji \U0001F600", ""],
        ["bell\x07", "del\x7f", "line\u2028sep", "ideographic\u3000space"],
        ["newer emoji \U0001FAE0\U0001FAE8 varanda", "soft\xadhyphen", "unassigned \u0378\U000E0FFF", "private \ue000", "漢字 'x'"],
        ["ends in a new line\n", "\n", "'", "\\", '"', "'\n", "é\x85", "ends in a return\r"],
        [],
    ]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lists)], "i int, items array<string>")
    got = {r["i"]: r["s"] for r in df.select("i", text.serialize_list("items").alias("s")).collect()}
    for i, items in enumerate(lists):
        assert got[i] == repr(items), (got[i], repr(items))


def test_serialize_list_leaves_out_missing_items(spark):
    df = spark.createDataFrame([(0, None), (1, [None]), (2, ["a", None, "b'"])], "i int, items array<string>")
    got = [r["s"] for r in df.select("i", text.serialize_list("items").alias("s")).orderBy("i").collect()]
    assert got == [None, "[]", "['a', \"b'\"]"]


def test_plain_items_are_only_quoted(monkeypatch, spark):
    monkeypatch.setattr(text, "_escaped_item", lambda item: F.lit("escaped"))
    df = spark.createDataFrame([(["72 m²", "Não - Varanda", "", "a'b", "a\\b", "a\n"],)], "items array<string>")
    assert df.select(text.serialize_list("items")).first()[0] == "['72 m²', 'Não - Varanda', '', escaped, escaped, escaped]"
