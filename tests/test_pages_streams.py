"""Page extraction on made-up pages, the exact median, and stream restarts."""

import datetime as dt
import random

from pyspark.sql import functions as F
from imoflow.operators import reports
from imoflow.sources.schemas import LISTING_BATCHES

# Made-up portal pages for the test; no real listing.
OLX_PAGE = (
    '<html><body><ol class="css-xv75xi"><li class="css-7dfllt"><a class="css-tyi2d1"> Apartamente de vanzare </a></li>'
    '<li class="css-7dfllt"><a class="css-tyi2d1">2 <b>camere</b></a></li></ol>'
    '<h3 class="css-j7prh4">85 000 €</h3><p class="css-odhutu">Suprafata utila: 54,5 m²</p><p class="css-odhutu">Etaj: 3</p>'
    '<p class="css-13x8d99">Camere: 2</p><p class="css-1g5nan">Cluj-Napoca</p><p class="css-3cz5o2">Localitate</p>'
    '<p class="css-3cz5o2">Cluj</p><div data-testid="ad-photo"><img data-testid="swiper-image-lazy" src="https://apollo.olxcdn.com/x/1"></div>'
    '<a class="css-1tqlkj0" href="/d/a&amp;b.html">x</a><a class="css-1tqlkj0">no href</a></body></html>'
)
IMOB_PAGE = (
    '<html><body><nav data-cy="breadcrumbs"><a>Acasa</a><a>Apartamente</a><a>Cluj</a><a>Floresti</a></nav>'
    '<div aria-label="price">75.170 €</div><div class="swiper-item"><span>Sup. utilă</span><span class="font-semibold">124 mp</span></div>'
    '<div class="row"><span>An construcție</span><span class="font-semibold">1930</span></div>'
    '<div class="row"><span>Nr. camere</span><span class="font-semibold">4</span></div>'
    '<section data-cy="listing-amenities-excerpt-component"><span class="text-md">Termopane</span><span class="text-md"> Decomandat </span></section>'
    '<div class="gallery main"><img src="https://cdn.roamcdn.net/img/1/gallery-main/0.jpg"><img class="object-cover" src="https://cdn.roamcdn.net/img/2/gallery-main/1.jpg"></div>'
    "<div><p>cut off mid-doc"
)
STORIA_REVISIT = '<html><body><div data-cy="redirectedFromInactiveAd"></div><strong data-cy="adPageHeaderPrice">1 000 €</strong></body></html>'


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(7)
    # A hot group holding most rows, small groups, ties and an even-sized group.
    rows = [("hot", float(rnd.randint(1, 50))) for _ in range(3000)] + [("a", 1.0), ("a", 3.0), ("b", 2.0), ("c", 5.0), ("c", 5.0), ("c", 7.0), ("c", 9.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.median) for r in reports.exact_median(df, ["g"], "v", partitions=16).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        want = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
        assert got[g] == (n, want), g


def _records(spark, rows):
    full = []
    for rid, day, arrived in rows:
        full.append((rid, 1, "OLX", f"u{rid}", "Cluj", f"city{rid % 3}", 50, "1", None, None, None, "2", 100 + rid, "vanzare", "Casa", day, "", arrived))
    return spark.createDataFrame(full, LISTING_BATCHES)
