"""Tests that ROC AUC is exact regardless of how scores are split into ranges."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindlewatch.operators import metrics
from tests.support import exact_auc, setting


@pytest.mark.parametrize(
    "by, most_ranked", [([], 30), (["side"], 60), (["nested"], 3000)]
)
def test_roc_auc_ranks_only_score_ranges(spark, monkeypatch, by, most_ranked):
    df = spark.range(3000).selectExpr(
        "nullif(id % 3, 0) AS side",
        "struct(id % 3) AS nested",
        "double(pmod(hash(id), 1500)) AS margin",
        "int(pmod(hash(id, 1), 4000) < margin) AS label",
    )
    original_running = metrics.running
    ranked_counts = []

    def running_spy(df, *args, **kwargs):
        ranked_counts.append(df.count())
        return original_running(df, *args, **kwargs)

    monkeypatch.setattr(metrics, "running", running_spy)
    with (
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        actual = metrics.binary_metrics(
            df, by, F.col("label"), F.lit(1), F.col("margin")
        )
    all_rows, actual = df.collect(), actual.collect()
    assert ranked_counts[0] <= most_ranked
    assert len(actual) == (3 if by else 1)
    for group in actual:
        group_rows = [
            row for row in all_rows if all(row[name] == group[name] for name in by)
        ]
        labels, margins = zip(*((row.label, row.margin) for row in group_rows))
        assert [group.normals, group.failures] == np.bincount(labels).tolist()
        assert group.roc_auc == pytest.approx(exact_auc(labels, margins), abs=1e-14)
