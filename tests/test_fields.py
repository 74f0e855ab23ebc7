"""Per-portal field rules on hand-built rows."""

from pyspark.sql import functions as F

from imoflow.operators import fields as fx


def test_breadcrumbs(spark):
    df = spark.createDataFrame([(["Apartamente de vanzare", "2 camere"],), (["Apartamente de vanzare", "2 camere", "Cluj"],), (None,)], "c array<string>")
    out = [r.r for r in df.select(fx.classify_breadcrumbs(F.col("c")).alias("r")).collect()]
    assert (out[0].transaction_type, out[0].property_type, out[0].rooms) == ("vanzare", "Apartament", "2")
    assert out[1].rooms == ""
    assert out[2].transaction_type is None and out[2].rooms is None


def test_pivot_and_quarantine(spark):
    df = spark.createDataFrame(
        [(["Suprafata utila: 54,5 m²", "Etaj: 3", "Camere: 2"], "Camere: 4"), (["Suprafata utila: -"], None), (["Etaj: 1", "Etaj: 2"], None)],
        "l array<string>, r string",
    )
    bad = [r.b for r in df.select(fx.olx_area_unreadable(F.col("l")).alias("b")).collect()]
    assert bad == [False, True, False]
    pv = [r.p for r in df.select(fx.pivot_attributes(F.col("l"), F.col("r"), F.lit("Apartament")).alias("p")).collect()]
    assert pv[0].area == 545 and pv[0].floor == "3" and pv[0].rooms == "4"
    assert pv[2].floor == "2" and pv[2].area is None


def test_location_rules(spark):
    df = spark.createDataFrame([(" , Cluj-Napoca , ", "Judetul  Cluj"), ("", "Cluj"), ("X", None)], "city string, county string")
    city, county = fx.clean_location(F.col("city"), F.col("county"))
    out = df.select(city.alias("c"), county.alias("k")).collect()
    assert (out[0].c, out[0].k) == ("Cluj-Napoca", "Cluj")
    assert out[1].c is None and out[1].k is None and out[2].c is None
    a = spark.createDataFrame([("Titan, Sectorul 3, București",), ("Cluj",), (None,)], "a string")
    sa = a.select(fx.split_address(F.col("a")).alias("s")).collect()
    assert sa[0].s.parts == ["Titan", "Sectorul 3", "Bucuresti"] and sa[0].s.city == "Sectorul 3" and sa[0].s.county == "Bucuresti"
    assert sa[1].s.city == "Cluj" and sa[1].s.county == "Cluj"
    assert sa[2].s.parts is None
    cap = spark.createDataFrame([("Storia", "Bucuresti", "Sectorul 3", ["Titan", "Sectorul 3", "Bucuresti"]), ("imobiliare.ro", "Bucuresti", "Titan", None)], "p string, k string, c string, parts array<string>")
    got = [r.x for r in cap.select(fx.capital_city(F.col("p"), F.col("k"), F.col("c"), F.col("parts")).alias("x")).collect()]
    assert got == ["Bucuresti, Sectorul 3", "Bucuresti, Titan"]


def test_details_areas_images(spark):
    df = spark.createDataFrame([(["anul construcției: 1985", "numărul de camere: 3", "etaj: parter / 4"],)], "c array<string>")
    d = df.select(fx.dispatch_details(F.col("c")).alias("d")).first().d
    assert (d.build_year, d.build_period, d.rooms, d.floor) == ("1985", "1977 - 1990", "3", "Parter")
    areas = spark.createDataFrame([(["Suprafață construită (m²): -", "Suprafață utilă (m²): 40 m²"],), (["-"],), (["0 m²"],)], "a array<string>")
    got = [r.x for r in areas.select(fx.first_valid_area(F.col("a")).alias("x")).collect()]
    assert got == [40, None, 0]
    imgs = spark.createDataFrame([("Storia", ["b.apollo.olxcdn.com/1", "", "a.apollo.olxcdn.com/2", "b.apollo.olxcdn.com/1", "logo.svg"]), ("OLX", [])], "p string, s array<string>")
    got = [r.x for r in imgs.select(fx.collect_images(F.col("p"), F.col("s")).alias("x")).collect()]
    assert got == ["b.apollo.olxcdn.com/1;a.apollo.olxcdn.com/2", ""]
    en = spark.createDataFrame([(["Nr. camere: o camera", "An construcție: nespecificat"],), (["Nr. camere: 02", "An construcție: 1999"],)], "c array<string>")
    got = [(r.x.build_year, r.x.rooms) for r in en.select(fx.extract_numbers(F.col("c")).alias("x")).collect()]
    assert got == [(None, "o camera"), (1999, "2")]
