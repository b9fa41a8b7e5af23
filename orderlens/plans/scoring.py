"""An evaluation run: every scoring stage over one set of truth and predictions.

``Scoring`` names each stage as a lazily built DataFrame, so a caller that
writes several reports shares one logical plan per stage and can persist
the aligned table once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import assignment
from orderlens.operators import evaluation as ev
from orderlens.operators import intervals
from orderlens.sources.truth import read_truth


def document_sources(files: DataFrame) -> DataFrame:
    """Distinct names of ``.txt`` files in a listing (``source``)."""
    return (
        files.filter(F.col("file_name").endswith(".txt"))
        .select(F.col("file_name").alias("source"))
        .distinct()
    )


@dataclass
class Scoring:
    """Scoring stages for documents, truth and predictions."""

    doc_sources: DataFrame
    truth: DataFrame
    predictions: DataFrame

    @classmethod
    def from_tables(
        cls, files: DataFrame, labels: DataFrame, predictions: DataFrame
    ) -> "Scoring":
        return cls(document_sources(files), read_truth(labels), predictions)

    @cached_property
    def labelled(self) -> DataFrame:
        return ev.labelled_documents(self.doc_sources, self.truth)

    @cached_property
    def aligned(self) -> DataFrame:
        return ev.aligned_predictions(self.labelled, self.truth, self.predictions)

    @cached_property
    def field_verdicts(self) -> DataFrame:
        return ev.field_verdicts(self.aligned)

    @cached_property
    def item_count_verdicts(self) -> DataFrame:
        return ev.item_count_verdicts(self.aligned)

    @cached_property
    def item_matches(self) -> DataFrame:
        return ev.item_matches(self.aligned)

    @cached_property
    def fair_item_matches(self) -> DataFrame:
        return assignment.fair_item_matches(self.aligned)

    @cached_property
    def extra_items(self) -> DataFrame:
        return ev.extra_items(self.aligned)

    @cached_property
    def observations(self) -> DataFrame:
        return ev.observations(
            self.field_verdicts, self.item_count_verdicts, self.item_matches, self.extra_items
        )

    @cached_property
    def verdict_counts(self) -> DataFrame:
        return ev.verdict_counts(
            self.aligned, self.field_verdicts, self.item_count_verdicts, self.item_matches
        )

    @cached_property
    def field_metrics(self) -> DataFrame:
        return ev.field_metrics(self.observations)

    @cached_property
    def overall_metrics(self) -> DataFrame:
        return ev.overall_metrics(self.observations)

    @cached_property
    def quality_grade(self) -> DataFrame:
        return ev.quality_grade(self.overall_metrics)

    @cached_property
    def metrics_by_model_version(self) -> DataFrame:
        return ev.metrics_by_model_version(self.aligned, self.observations)

    @cached_property
    def metric_intervals(self) -> DataFrame:
        return intervals.metric_intervals(ev.scored_versions(self.aligned), self.observations)

    @cached_property
    def document_details(self) -> DataFrame:
        return ev.document_details(self.aligned)

    @cached_property
    def document_results(self) -> DataFrame:
        return ev.document_results(self.aligned)


def label_coverage(files: DataFrame, labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per folder: ``.txt`` documents, and how many have a label or a prediction.

    A document is a distinct (folder, file name).  The label and prediction
    name sets are joined by name; a name labelled once counts in every
    folder that holds it.
    """
    docs = (
        files.filter(F.col("file_name").endswith(".txt"))
        .select("folder", F.col("file_name").alias("source"))
        .distinct()
    )
    labelled = labels.select("source").distinct().withColumn("_l", F.lit(1))
    predicted = predictions.select("source").distinct().withColumn("_p", F.lit(1))
    flagged = docs.join(labelled, "source", "left").join(predicted, "source", "left")
    return flagged.groupBy("folder").agg(
        F.count("*").alias("documents"),
        F.count("_l").alias("labelled"),
        F.count("_p").alias("predicted"),
    )


# Reference SQL (DuckDB) for label_coverage over the listing, labels and predictions.
LABEL_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT folder, file_name AS source FROM po_files WHERE suffix(file_name, '.txt'))
SELECT d.folder,
       count(*) AS documents,
       count(l.source) AS labelled,
       count(p.source) AS predicted
FROM d
LEFT JOIN (SELECT DISTINCT source FROM po_labels) l ON l.source = d.source
LEFT JOIN (SELECT DISTINCT source FROM po_predictions) p ON p.source = d.source
GROUP BY d.folder
"""
