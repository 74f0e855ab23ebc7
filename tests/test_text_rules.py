"""Cleaning rules on hand-built rows, odd rows included."""

from pyspark.sql import functions as F

from imoflow.functions import text
from imoflow.functions.keys import fingerprint, key64


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_fold_and_canonical(spark):
    assert one(spark, text.fold_diacritics, "Bistrița-Năsăud ş ţ Ş Ţ") == "Bistrita-Nasaud s t S T"
    assert one(spark, text.canonical_place, "bistriţa-năsăud") == "Bistrita-Nasaud"
    assert one(spark, text.canonical_place, "  CLUJ ") == "Cluj"
    assert one(spark, text.canonical_place, "Bucuresti, sector 3") == "Bucuresti, Sector 3"
    assert one(spark, text.canonical_place, None) is None
    def twice(c):
        return text.canonical_place(text.canonical_place(c))

    assert one(spark, twice, "iaşi ") == one(spark, text.canonical_place, "iaşi ")


def test_prices_and_areas(spark):
    cases = {"85 000 €": 85000, "85.000 €": 85000, "1 250,50 €": 1250, "85000 EUR": 85000, "Schimb": None, None: None, "12 500 €": 12500}
    for raw, want in cases.items():
        assert one(spark, text.parse_price, raw) == want, raw
    areas = {"54,5 m²": 54, "1.200 mp": 1200, "Suprafață utilă (m²): 72 m²": 72, "-": None, "0.031 mp": 31, "1.2345": 1, None: None}
    for raw, want in areas.items():
        assert one(spark, text.parse_area, raw) == want, raw


def test_floor_year_layout_class(spark):
    floors = {"etaj: 3/10": "3", "PARTER": "Parter", "Parter / 4": "Parter", "03": "3", "Mansarda": "Mansarda", "x": None, None: None}
    for raw, want in floors.items():
        assert one(spark, text.parse_floor, raw) == want, raw
    assert one(spark, lambda c: text.year_to_period(text.first_year(c)), "1985 (renovat)") == "1977 - 1990"
    for year, label in [(1976, "Inainte de 1977"), (1977, "1977 - 1990"), (1990, "1990 - 2000"), (2001, "Dupa 2000")]:
        assert one(spark, text.year_to_period, year, "int") == label
    assert one(spark, text.detect_layout, "apartament SEMIDECOMANDAT") == "Semidecomandat"
    assert one(spark, text.detect_layout, None) is None
    classes = {"Garsoniere": "Apartament", "Teren intravilan": "Casa", "Birouri": "Spatii comerciale", "Hale": "Altele", "spaţii comerciale": "Altele", None: None}
    for raw, want in classes.items():
        assert one(spark, text.classify_property, raw) == want, raw
    assert one(spark, text.ground_floor_to_zero, "PARTER") == "0"
    assert one(spark, text.ground_floor_to_zero, "Parter / 4") == "Parter / 4"


def test_fingerprint_and_keys(spark):
    cols = "city string, county string, property_type string, area int, floor string, rooms string, build_period string, transaction_type string"
    rows = [("a", None, None, None, None, None, None, None), (None, "a", None, None, None, None, None, None), ("A", None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, cols).select(fingerprint().alias("k"))
    keys = [r.k for r in df.collect()]
    assert keys[0] != keys[1] and keys[0] == keys[2]
    import hashlib

    want = hashlib.sha256("a\x1f~\x1f~\x1f~\x1f~\x1f~\x1f~\x1f~".encode()).hexdigest()
    assert keys[0] == want
    k = spark.createDataFrame([("Cluj",)], "n string").select(key64("n").alias("id")).first().id
    assert k == int(hashlib.sha256(b"Cluj").hexdigest()[:15], 16)
