"""True and predicted items matched one to one, fair to orders that repeat an item code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from orderlens.operators.evaluation import contains_either
from orderlens.schemas import LINE_ITEMS


def best_columns(scores: np.ndarray) -> np.ndarray:
    """The column of each row, -1 for none, so that the scores of all matches add up to the most.

    Rows join one after another.  Each takes the cheapest chain of changed matches that
    ends at a free column, by Dijkstra's algorithm on costs that prices keep from
    falling below zero.
    """
    rows, columns = scores.shape
    if rows > columns:
        back = best_columns(scores.T)
        row_columns = np.full(rows, -1)
        row_columns[back] = np.arange(columns)
        return row_columns
    cost = scores.max(initial=0) - scores.astype(float)
    row_price, column_price = np.zeros(rows), np.zeros(columns)
    owner = np.full(columns, -1)
    for start in range(rows):
        distance, before = np.full(columns, np.inf), np.full(columns, -1)
        settled = np.zeros(columns, bool)
        row, reached, column = start, 0.0, -1
        while row >= 0:
            through = reached + cost[row] - row_price[row] - column_price
            nearer = ~settled & (through < distance)
            distance[nearer], before[nearer] = through[nearer], column
            column = int(np.where(settled, np.inf, distance).argmin())
            settled[column], reached, row = True, distance[column], owner[column]
        row_price[start] += reached
        passed = settled & (owner >= 0)
        row_price[owner[passed]] += reached - distance[passed]
        column_price[settled] -= reached - distance[settled]
        while column >= 0:
            previous = before[column]
            owner[column] = owner[previous] if previous >= 0 else start
            column = previous
    row_columns = np.full(rows, -1)
    row_columns[owner[owner >= 0]] = np.flatnonzero(owner >= 0)
    return row_columns


def _with_best_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``scores`` by the column chosen for each of its true items."""
    for batch in batches:
        tables = (np.array(rows, int).reshape(len(rows), -1 if rows else 0) for rows in batch["scores"].to_pylist())
        chosen = pa.array([best_columns(scores).tolist() for scores in tables], pa.list_(pa.int32()))
        yield batch.set_column(batch.schema.get_field_index("scores"), "chosen", chosen)


def fair_item_matches(aligned: DataFrame) -> DataFrame:
    """Every true and every predicted item of documents that have a prediction, matched by code.

    Within a document and code, items are matched one to one so that most quantities and
    names are right, where an item with both right counts once more.  A repeated code
    thus costs a right prediction nothing.  Columns: ``source, item_code, truth_pos,
    line_pos, correct_quantity, correct_name, fully_correct``; ``line_pos`` is NULL for an
    item that was missed and ``truth_pos`` for one that was predicted without need.
    """

    def numbered(column: str):
        items = F.coalesce(column, F.array().cast(LINE_ITEMS))
        return F.transform(items, lambda item, at: F.struct((at + 1).cast("int").alias("pos"), item.alias("item")))

    def with_code(column: str):
        return F.filter(column, lambda i: i["item"]["item_code"].eqNullSafe(F.col("item_code")))

    def flags(truth, got):
        quantity = truth["item"]["quantity"].eqNullSafe(got["item"]["quantity"])
        name = contains_either(truth["item"]["item_name"], got["item"]["item_name"])
        return quantity, name

    def score(truth, got):
        quantity, name = flags(truth, got)
        return F.lit(1) + quantity.cast("int") + name.cast("int") + (quantity & name).cast("int")

    items = aligned.filter(~F.col("is_missing")).select(
        "source", numbered("t_line_items").alias("truth"), numbered("p_line_items").alias("got")
    )
    codes = F.array_distinct(F.transform(F.concat("truth", "got"), lambda i: i["item"]["item_code"]))
    by_code = items.select("source", "truth", "got", F.explode(codes).alias("item_code")).select(
        "source", "item_code", with_code("truth").alias("truth"), with_code("got").alias("got")
    )
    scores = F.transform("truth", lambda t: F.transform("got", lambda g: score(t, g)))
    scored = by_code.withColumn("scores", scores)
    matched = scored.mapInArrow(_with_best_columns, StructType([*by_code.schema, StructField("chosen", ArrayType(IntegerType()))]))
    known = F.transform(
        "truth", lambda t, at: F.struct(t.alias("t"), F.get("got", F.get("chosen", at)).alias("g"))
    )
    # Place -1 of an array is NULL: these have no true item.
    needless = F.transform(
        F.filter("got", lambda g, at: ~F.array_contains("chosen", at)),
        lambda g: F.struct(F.get("truth", F.lit(-1)).alias("t"), g.alias("g")),
    )
    pairs = matched.select("source", "item_code", F.inline(F.concat(known, needless)))
    both = F.col("t").isNotNull() & F.col("g").isNotNull()
    quantity, name = (both & flag for flag in flags(F.col("t"), F.col("g")))
    return pairs.select(
        "source", "item_code", F.col("t.pos").alias("truth_pos"), F.col("g.pos").alias("line_pos"),
        quantity.alias("correct_quantity"), name.alias("correct_name"), (quantity & name).alias("fully_correct"),
    )
