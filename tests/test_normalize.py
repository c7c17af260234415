import unicodedata
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq

from freqmoments.functions.normalize import normalize_text
from freqmoments.plans import camera


def brute_force(plate):
    if plate is None:
        return None
    text = "".join(ch for ch in unicodedata.normalize("NFKC", plate) if unicodedata.category(ch) not in {"Zs", "Cc", "Cf"})
    return text.upper() or None


def test_folding_rules():
    # Made-up spellings of one plate: case, full width, spaces, tabs, zero-width marks.
    for spelling in ["abc123", "ＡＢＣ１２３", " ABC 123\t", "A​BC123", "aBc 123"]:
        assert normalize_text(spelling) == "ABC123"
    assert normalize_text("é") == normalize_text("é") == "É"
    assert normalize_text(" \t") is None
    assert normalize_text(None) is None
    assert normalize_text("straße") == "STRASSE"


def test_normalized_moments_match_brute_force(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        plates = pq.read_table(f"{folder}/camera_reads.parquet", columns=["plate"]).column("plate").to_pylist()
        counts = Counter(brute_force(p) for p in plates)
        want = (len(plates), len(counts), Decimal(sum(c * c for c in counts.values())))
        r = camera.normalized_moments(spark, folder).first()
        assert (r["n"], r["f0"], r["f2"]) == want
