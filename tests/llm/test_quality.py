"""Quality limits follow what is usual in each source."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketpairs.llm import quality

SHARES = list(quality.ALWAYS_ALLOWED)


@pytest.fixture(scope="module")
def features(spark):
    """Made-up shares: one source in ten documents of which many symbols are usual, a plain one, and one with few documents."""
    rows = [("en", s, 100, 0, 0.3 * (k % 10) / 10 if s == "code" else 0.0, 0.0, 0.0, 5.0 + k % 7 / 10) for s, n in (("code", 3000), ("plain", 3000), ("small", 3)) for k in range(n)]
    return spark.createDataFrame(rows, "lang string, source string, n_words long, n_repeat_words long, " + ", ".join(f"{s} double" for s in SHARES))


def test_limits_differ_between_sources_and_blend_for_small_ones(features):
    limits = {r["t_source"]: r for r in quality.source_thresholds(features).collect()}
    of = {s: limits[s]["high_symbol_share"] for s in ("code", "small", "plain")}
    assert of["plain"] == pytest.approx(0.1) and of["small"] > 0.2
    assert of["code"] == pytest.approx(0.12 + 3 * (0.24 - 0.12) + 0.1, abs=0.1)


def test_limits_do_not_depend_on_the_order_of_rows(features):
    both = [sorted(map(tuple, quality.source_thresholds(f).collect())) for f in (features, features.repartition(7).orderBy(F.rand(1)))]
    assert both[0] == both[1]
