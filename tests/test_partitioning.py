"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.operators import extraction as ex
from orderlens.operators import similarity as sim
from orderlens.operators import summaries as sm
from orderlens.sources import order_files as of
from orderlens.sources.tables import load_table


def _results(files, spans):
    orders = ex.orders(ex.with_mentions(of.documents(files), spans))
    lines = ex.order_lines(orders)
    _, counts, weights = sim.corpus_weights(orders)
    pairs = sim.similarity_join(counts, weights, 0.8)
    summary = sm.item_summary(lines)
    return (
        sorted((r.source1, r.source2, round(r.text_similarity, 9)) for r in pairs.collect()),
        [tuple(r) for r in summary.collect()],
    )


@pytest.mark.parametrize("parts", [7])
def test_same_results_under_any_partitioning(spark, odd, parts):
    files = load_table(spark, odd, "po_files")
    spans = load_table(spark, odd, "entity_spans")
    base = _results(files, spans)
    shuffled_files = files.repartition(parts, F.rand(seed=parts)).orderBy(F.rand(seed=3))
    shuffled_spans = spans.repartition(parts, F.rand(seed=parts + 1))
    assert _results(shuffled_files, shuffled_spans) == base
