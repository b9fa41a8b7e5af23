"""Scoring extracted orders against labelled truth.

Predictions are a table, so the same jobs score this library's own
extraction or any outside extractor's output.  Every stage is keyed by
``source``: per-document comparisons are row-level expressions or joins on
``(source, item_code)``, and the metrics are global aggregates that Spark
combines map-side.

Counting rules:

* A correct header field or a fully correct truth item is a true positive.
* A wrong field, or a wrong or absent truth item, is a false negative.
* Only a predicted item whose code is absent from the truth is a false
  positive; there are no true negatives.
* The customer is judged only when the truth customer is not ``Unknown``,
  the date only when the truth date is not NULL.
* Each truth item compares with the *last* predicted item of its code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.schemas import LINE_ITEMS

HEADER_FIELDS = ("po_number", "customer", "delivery_date")
METRIC_FIELDS = ("po_number", "customer", "delivery_date", "line_item_count", "line_items")
POOLED_FIELDS = ("po_number", "customer", "delivery_date", "line_items")
ITEM_CHECKS = (
    ("item_codes", "found"),
    ("quantities", "correct_quantity"),
    ("names", "correct_name"),
    ("fully_correct_items", "fully_correct"),
)
TRUTH_COLUMNS = ("po_number", "customer", "delivery_date", "line_items")

# Grades by overall F1, tested in this order with strict lower bounds.
GRADES = (("Excellent", 0.9), ("Good", 0.8), ("Moderate", 0.6))
LOWEST_GRADE = "Needs improvement"


def _items(col: str) -> Column:
    return F.coalesce(F.col(col), F.array().cast(LINE_ITEMS))


def labelled_documents(doc_sources: DataFrame, truth: DataFrame) -> DataFrame:
    """Document sources that have a truth label (``source``).

    ``doc_sources`` lists document names, possibly repeated across folders;
    each labelled name gives one row.  Labels without a document are
    ignored.
    """
    names = doc_sources.select("source").distinct()
    return names.join(truth.select("source"), "source", "left_semi")


def aligned_predictions(
    labelled: DataFrame, truth: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Each labelled document with its truth (``t_``) and prediction (``p_``).

    ``is_missing`` flags a document with no prediction row.  Extra
    prediction columns (such as ``model_version``) are carried along.
    """
    t = truth.select("source", *[F.col(c).alias(f"t_{c}") for c in TRUTH_COLUMNS])
    extra = [c for c in predictions.columns if c not in ("source", *TRUTH_COLUMNS)]
    p = predictions.select(
        "source",
        *[F.col(c).alias(f"p_{c}") for c in TRUTH_COLUMNS],
        *extra,
        F.lit(True).alias("_present"),
    )
    joined = labelled.join(t, "source").join(p, "source", "left")
    return joined.withColumn("is_missing", F.col("_present").isNull()).drop("_present")


ALIGNED_COLUMNS = (
    "source",
    *[f"t_{c}" for c in TRUTH_COLUMNS],
    *[f"p_{c}" for c in TRUTH_COLUMNS],
    "is_missing",
)


def _present(aligned: DataFrame) -> DataFrame:
    return aligned.filter(~F.col("is_missing"))


def field_verdicts(aligned: DataFrame) -> DataFrame:
    """``source, field, verdict`` for each judged header field.

    Comparisons are exact and NULL-safe; skipped fields give no row.
    """
    judged = {
        "po_number": F.lit(True),
        "customer": F.col("t_customer") != "Unknown",
        "delivery_date": F.col("t_delivery_date").isNotNull(),
    }
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                judged[f].alias("judged"),
                F.when(F.col(f"t_{f}").eqNullSafe(F.col(f"p_{f}")), "correct")
                .otherwise("incorrect")
                .alias("verdict"),
            )
            for f in HEADER_FIELDS
        ]
    )
    return (
        _present(aligned)
        .select("source", F.inline(rows))
        .filter(F.col("judged"))
        .drop("judged")
    )


def item_count_verdicts(aligned: DataFrame) -> DataFrame:
    """``source, expected, got, correct``: truth and predicted item counts."""
    expected = F.size(_items("t_line_items"))
    got = F.size(_items("p_line_items"))
    return _present(aligned).select(
        "source",
        expected.alias("expected"),
        got.alias("got"),
        (expected == got).alias("correct"),
    )


def last_item_per_code(predictions: DataFrame, items: str = "line_items") -> DataFrame:
    """The last predicted item of each ``(source, item_code)``.

    NULL codes form their own group.  ``line_pos`` is the 1-based position
    of the kept element.
    """
    exploded = predictions.select(
        "source", F.posexplode(_items(items)).alias("pos", "it")
    )
    last = exploded.groupBy("source", F.col("it.item_code").alias("item_code")).agg(
        F.max(
            F.struct(
                (F.col("pos") + 1).cast("int").alias("line_pos"),
                F.col("it.quantity").alias("quantity"),
                F.col("it.item_name").alias("item_name"),
            )
        ).alias("last")
    )
    return last.select("source", "item_code", "last.*")


def truth_items(aligned: DataFrame) -> DataFrame:
    """``source, truth_pos, item_code, quantity, item_name`` of present documents."""
    exploded = _present(aligned).select(
        "source", F.posexplode(_items("t_line_items")).alias("pos", "it")
    )
    return exploded.select(
        "source",
        (F.col("pos") + 1).cast("int").alias("truth_pos"),
        F.col("it.item_code").alias("item_code"),
        F.col("it.quantity").alias("quantity"),
        F.col("it.item_name").alias("item_name"),
    )


def contains_either(a: Column, b: Column) -> Column:
    la = F.lower(F.coalesce(a, F.lit("")))
    lb = F.lower(F.coalesce(b, F.lit("")))
    return la.contains(lb) | lb.contains(la)


def item_match_details(aligned: DataFrame) -> DataFrame:
    """Truth items joined to the last prediction of their code, with all flags.

    Keeps the expected and extracted values, which the error messages use.
    """
    truth = truth_items(aligned)
    last = last_item_per_code(
        _present(aligned).select("source", F.col("p_line_items").alias("line_items"))
    ).select(
        F.col("source").alias("m_source"),
        F.col("item_code").alias("m_code"),
        F.col("quantity").alias("m_quantity"),
        F.col("item_name").alias("m_name"),
        F.lit(True).alias("found"),
    )
    cond = (truth["source"] == last["m_source"]) & truth["item_code"].eqNullSafe(
        last["m_code"]
    )
    joined = truth.join(last, cond, "left")
    found = F.coalesce(F.col("found"), F.lit(False))
    quantity_ok = found & F.col("quantity").eqNullSafe(F.col("m_quantity"))
    name_ok = found & contains_either(F.col("item_name"), F.col("m_name"))
    return joined.select(
        "source",
        "truth_pos",
        "item_code",
        found.alias("found"),
        quantity_ok.alias("correct_quantity"),
        name_ok.alias("correct_name"),
        (quantity_ok & name_ok).alias("fully_correct"),
        F.col("quantity").alias("expected_quantity"),
        F.col("item_name").alias("expected_name"),
        F.col("m_quantity").alias("extracted_quantity"),
        F.col("m_name").alias("extracted_name"),
    )


ITEM_MATCH_COLUMNS = (
    "source",
    "truth_pos",
    "item_code",
    "found",
    "correct_quantity",
    "correct_name",
    "fully_correct",
)


def item_matches(aligned: DataFrame) -> DataFrame:
    """Per truth item: found, correct_quantity, correct_name, fully_correct."""
    return item_match_details(aligned).select(*ITEM_MATCH_COLUMNS)


def extra_items(aligned: DataFrame) -> DataFrame:
    """Predicted items whose code is not in the document's truth, per occurrence."""
    exploded = _present(aligned).select(
        "source",
        F.col("t_line_items"),
        F.posexplode(_items("p_line_items")).alias("pos", "it"),
    )
    in_truth = F.exists(
        _items("t_line_items"), lambda t: t["item_code"].eqNullSafe(F.col("it.item_code"))
    )
    return exploded.filter(~in_truth).select(
        "source",
        (F.col("pos") + 1).cast("int").alias("line_pos"),
        F.col("it.item_code").alias("item_code"),
        F.col("it.quantity").alias("quantity"),
        F.col("it.item_name").alias("item_name"),
    )


def observations(
    fv: DataFrame, icv: DataFrame, im: DataFrame, extras: DataFrame
) -> DataFrame:
    """Scoring observations ``source, field, tp, fp, fn`` (0/1 each), one per row."""

    def obs(df: DataFrame, field: Column, tp: Column, fp: Column, fn: Column) -> DataFrame:
        return df.select(
            "source",
            field.alias("field"),
            tp.cast("int").alias("tp"),
            fp.cast("int").alias("fp"),
            fn.cast("int").alias("fn"),
        )

    zero = F.lit(0)
    correct = F.col("verdict") == "correct"
    return (
        obs(fv, F.col("field"), correct, zero, ~correct)
        .unionByName(
            obs(icv, F.lit("line_item_count"), F.col("correct"), zero, ~F.col("correct"))
        )
        .unionByName(
            obs(im, F.lit("line_items"), F.col("fully_correct"), zero, ~F.col("fully_correct"))
        )
        .unionByName(obs(extras, F.lit("line_items"), zero, F.lit(1), zero))
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _metric_columns(tp: Column, fp: Column, fn: Column) -> list[Column]:
    return [
        _ratio(tp, tp + fp + fn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def _sum_where(cond: Column, value: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast("bigint")


def field_metrics(obs: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 for the five fields, always five rows.

    One global aggregation (combined map-side) computes every field's
    counts in a single row, which is then unpivoted, so a field with no
    observations still appears with zeros.
    """
    sums = obs.agg(
        *[
            _sum_where(F.col("field") == f, k).alias(f"{f}__{k}")
            for f in METRIC_FIELDS
            for k in ("tp", "fp", "fn")
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"{f}__tp").alias("tp"),
                F.col(f"{f}__fp").alias("fp"),
                F.col(f"{f}__fn").alias("fn"),
            )
            for f in METRIC_FIELDS
        ]
    )
    long = sums.select(F.inline(rows))
    return long.select("field", *_metric_columns(F.col("tp"), F.col("fp"), F.col("fn")))


def _pooled_counts(obs: DataFrame) -> list[Column]:
    pooled = F.col("field").isin(*POOLED_FIELDS)
    return [_sum_where(pooled, k).alias(k) for k in ("tp", "fp", "fn")]


def overall_metrics(obs: DataFrame) -> DataFrame:
    """One row: pooled ``tp, fp, fn`` over four fields and their metrics.

    ``line_item_count`` is left out of the pool.
    """
    counts = obs.agg(*_pooled_counts(obs))
    return counts.select("tp", "fp", "fn", *_metric_columns(F.col("tp"), F.col("fp"), F.col("fn")))


def grade(f1: Column) -> Column:
    """The grade of a run with overall F1 ``f1``."""
    out = None
    for name, bound in GRADES:
        out = F.when(f1 > bound, F.lit(name)) if out is None else out.when(f1 > bound, F.lit(name))
    return out.otherwise(F.lit(LOWEST_GRADE))


def quality_grade(overall: DataFrame) -> DataFrame:
    """One row: ``f1, grade``."""
    return overall.select("f1", grade(F.col("f1")).alias("grade"))


def scored_versions(aligned: DataFrame) -> DataFrame:
    """``source, model_version`` of every document whose prediction was scored."""
    return _present(aligned).select("source", "model_version")


def metrics_by_model_version(aligned: DataFrame, obs: DataFrame) -> DataFrame:
    """Overall metrics per ``model_version`` of the predictions that were scored."""
    versions = scored_versions(aligned)
    tagged = obs.join(versions, "source")
    counts = tagged.groupBy("model_version").agg(*_pooled_counts(tagged))
    return counts.select(
        "model_version", "tp", "fp", "fn",
        *_metric_columns(F.col("tp"), F.col("fp"), F.col("fn")),
    )


def verdict_counts(
    aligned: DataFrame, fv: DataFrame, icv: DataFrame, im: DataFrame
) -> DataFrame:
    """Eight rows of verdict counts: three header fields and five item checks.

    Header rows count correct, incorrect and missing verdicts (``total`` is
    NULL); item rows count correct and total (``incorrect`` and ``missing``
    are NULL).  Each input is reduced by one global aggregation, so all
    eight rows appear even for empty input.
    """
    null = F.lit(None).cast("bigint")

    def row(field: str, correct: Column, incorrect: Column, missing: Column, total: Column) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            correct.cast("bigint").alias("correct"),
            incorrect.cast("bigint").alias("incorrect"),
            missing.cast("bigint").alias("missing"),
            total.cast("bigint").alias("total"),
        )

    fv_sums = fv.agg(
        *[
            F.count_if((F.col("field") == f) & (F.col("verdict") == v)).alias(f"{f}__{v}")
            for f in HEADER_FIELDS
            for v in ("correct", "incorrect")
        ]
    ).select(
        F.inline(
            F.array(
                *[
                    row(f, F.col(f"{f}__correct"), F.col(f"{f}__incorrect"), null, null)
                    for f in HEADER_FIELDS
                ]
            )
        )
    )
    missing = aligned.agg(F.count_if(F.col("is_missing")).alias("m")).select(
        F.inline(F.array(*[row(f, null, null, F.col("m"), null) for f in HEADER_FIELDS]))
    )
    counts = icv.agg(F.count_if("correct").alias("c"), F.count("*").alias("n")).select(
        F.inline(F.array(row("item_count", F.col("c"), null, null, F.col("n"))))
    )
    checks = im.agg(
        *[F.count_if(flag).alias(name) for name, flag in ITEM_CHECKS],
        F.count("*").alias("n"),
    ).select(
        F.inline(
            F.array(*[row(name, F.col(name), null, null, F.col("n")) for name, _ in ITEM_CHECKS])
        )
    )
    merged = fv_sums.unionByName(missing).unionByName(counts).unionByName(checks)
    return merged.groupBy("field").agg(
        *[F.max(c).alias(c) for c in ("correct", "incorrect", "missing", "total")]
    )


def _quoted(col: Column) -> Column:
    return F.concat(F.lit("'"), F.coalesce(col.cast("string"), F.lit("None")), F.lit("'"))


def _plain(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("None"))


FIELD_LABELS = {"po_number": "PO Number", "customer": "Customer", "delivery_date": "Delivery Date"}


def _judged_items(truth: Column, predicted: Column) -> Column:
    """Each truth item with its flags and the last predicted item of its code."""

    def judge(t: Column) -> Column:
        same_code = F.filter(predicted, lambda p: p["item_code"].eqNullSafe(t["item_code"]))
        return F.struct(t.alias("expected"), F.size(same_code).alias("n"), F.try_element_at(same_code, F.lit(-1)).alias("got"))

    def flag(m: Column) -> Column:
        found = m["n"] > 0
        return F.struct(
            m["expected"]["item_code"].alias("item_code"),
            found.alias("found"),
            (found & m["expected"]["quantity"].eqNullSafe(m["got"]["quantity"])).alias("correct_quantity"),
            (found & contains_either(m["expected"]["item_name"], m["got"]["item_name"])).alias("correct_name"),
            m["expected"]["quantity"].alias("expected_quantity"),
            m["got"]["quantity"].alias("extracted_quantity"),
            m["expected"]["item_name"].alias("expected_name"),
            m["got"]["item_name"].alias("extracted_name"),
        )

    return F.transform(F.transform(truth, judge), flag)


def _item_messages(m: Column) -> Column:
    """What is wrong with one truth item; NULL where nothing is."""
    code = _plain(m["item_code"])
    return F.array(
        F.when(~m["found"], F.concat(F.lit("Missing item: "), code)),
        F.when(
            m["found"] & ~m["correct_quantity"],
            F.concat(
                F.lit("Quantity mismatch for "), code, F.lit(": expected "), _plain(m["expected_quantity"]),
                F.lit(", got "), _plain(m["extracted_quantity"]),
            ),
        ),
        F.when(
            m["found"] & ~m["correct_name"],
            F.concat(
                F.lit("Item name mismatch for "), code, F.lit(": expected "), _quoted(m["expected_name"]),
                F.lit(", got "), _quoted(m["extracted_name"]),
            ),
        ),
    )


def document_details(aligned: DataFrame) -> DataFrame:
    """Per labelled document: verdict map, ordered error messages, item counts and items.

    An aligned row holds all that its result needs, so each document is judged
    in its own row: no join and no shuffle.  ``items`` has the expected and the
    extracted values of every truth item.  A missing prediction is not judged.
    """
    present = ~F.col("is_missing")
    truth = F.when(present, _items("t_line_items")).otherwise(F.array().cast(LINE_ITEMS))
    predicted = _items("p_line_items")
    verdicts, messages = [], []
    for field, label in FIELD_LABELS.items():
        expected, got = F.col(f"t_{field}"), F.col(f"p_{field}")
        judged = {"customer": present & (expected != "Unknown"), "delivery_date": present & expected.isNotNull()}.get(
            field, present
        )
        right = expected.eqNullSafe(got)
        verdicts.append(
            F.when(judged, F.struct(F.lit(field).alias("key"), F.when(right, "correct").otherwise("incorrect").alias("value")))
        )
        messages.append(
            F.when(judged & ~right, F.concat(F.lit(f"{label}: expected "), _quoted(expected), F.lit(", got "), _quoted(got)))
        )
    n_true, n_found = F.size(truth), F.size(predicted)
    messages.append(
        F.when(
            n_true != n_found,
            F.concat(F.lit("Line item count: expected "), _plain(n_true), F.lit(", got "), _plain(n_found)),
        )
    )
    extra = F.filter(predicted, lambda p: ~F.exists(truth, lambda t: t["item_code"].eqNullSafe(p["item_code"])))
    extra_messages = F.transform(extra, lambda p: F.concat(F.lit("Extra item: "), _plain(p["item_code"])))
    errors = F.filter(
        F.concat(F.array(*messages), F.flatten(F.transform("items", _item_messages)), extra_messages), F.isnotnull
    )
    correct = F.filter("items", lambda m: m["correct_quantity"] & m["correct_name"])
    return (
        aligned.withColumn("items", _judged_items(truth, predicted))
        .withColumn("errors", errors)
        .select(
            "source",
            "is_missing",
            F.map_from_entries(F.filter(F.array(*verdicts), F.isnotnull)).alias("results"),
            "errors",
            F.size(correct).cast("bigint").alias("correct_items"),
            F.size("errors").alias("n_errors"),
            "items",
        )
    )


def document_results(aligned: DataFrame) -> DataFrame:
    """``source, is_missing, results, errors, correct_items, n_errors`` per labelled document."""
    return document_details(aligned).drop("items")


# --- reference SQL (DuckDB) over po_files, po_labels and po_predictions -----

_ALIGNED_CTE = """
WITH docs AS (SELECT DISTINCT file_name AS source FROM po_files WHERE suffix(file_name, '.txt')),
labelled AS (SELECT source FROM docs WHERE source IN (SELECT source FROM po_labels)),
aligned AS (
  SELECT l.source,
         t.po_number AS t_po_number, t.customer AS t_customer,
         t.delivery_date AS t_delivery_date, t.line_items AS t_line_items,
         p.po_number AS p_po_number, p.customer AS p_customer,
         p.delivery_date AS p_delivery_date, p.line_items AS p_line_items,
         p.source IS NULL AS is_missing
  FROM labelled l
  JOIN po_labels t ON t.source = l.source
  LEFT JOIN po_predictions p ON p.source = l.source
),
present AS (SELECT * FROM aligned WHERE NOT is_missing),
truth_items AS (
  SELECT source, unnest(t_line_items) AS it, generate_subscripts(t_line_items, 1) AS truth_pos
  FROM present
),
pred_items AS (
  SELECT source, unnest(p_line_items) AS it, generate_subscripts(p_line_items, 1) AS line_pos
  FROM present
),
last_pred AS (
  SELECT source, it.item_code AS item_code, arg_max(it, line_pos) AS it
  FROM pred_items GROUP BY source, it.item_code
),
matches AS (
  SELECT t.source, CAST(t.truth_pos AS INTEGER) AS truth_pos, t.it.item_code AS item_code,
         lp.source IS NOT NULL AS found,
         coalesce(lp.it.quantity = t.it.quantity, false) AS correct_quantity,
         coalesce(contains(lower(lp.it.item_name), lower(t.it.item_name))
                  OR contains(lower(t.it.item_name), lower(lp.it.item_name)), false) AS correct_name
  FROM truth_items t
  LEFT JOIN last_pred lp ON lp.source = t.source AND lp.item_code IS NOT DISTINCT FROM t.it.item_code
),
verdicts AS (
  SELECT source, 'po_number' AS field,
         CASE WHEN t_po_number IS NOT DISTINCT FROM p_po_number THEN 'correct' ELSE 'incorrect' END AS verdict
  FROM present
  UNION ALL
  SELECT source, 'customer',
         CASE WHEN t_customer IS NOT DISTINCT FROM p_customer THEN 'correct' ELSE 'incorrect' END
  FROM present WHERE t_customer IS DISTINCT FROM 'Unknown'
  UNION ALL
  SELECT source, 'delivery_date',
         CASE WHEN t_delivery_date IS NOT DISTINCT FROM p_delivery_date THEN 'correct' ELSE 'incorrect' END
  FROM present WHERE t_delivery_date IS NOT NULL
),
counts AS (
  SELECT source, CAST(coalesce(len(t_line_items), 0) AS INTEGER) AS expected,
         CAST(coalesce(len(p_line_items), 0) AS INTEGER) AS got
  FROM present
),
extras AS (
  SELECT p.source, CAST(p.line_pos AS INTEGER) AS line_pos, p.it.item_code AS item_code,
         p.it.quantity AS quantity, p.it.item_name AS item_name
  FROM pred_items p
  WHERE NOT EXISTS (
    SELECT 1 FROM truth_items t WHERE t.source = p.source AND t.it.item_code = p.it.item_code
  )
)
"""

# labelled_documents: document names that have a truth label.
LABELLED_DOCUMENTS_SQL = _ALIGNED_CTE + "SELECT source FROM labelled"

# field_verdicts: one verdict per judged header field.
FIELD_VERDICTS_SQL = _ALIGNED_CTE + "SELECT source, field, verdict FROM verdicts"

# item_count_verdicts: predicted against true item counts.
ITEM_COUNT_VERDICTS_SQL = _ALIGNED_CTE + (
    "SELECT source, expected, got, expected = got AS correct FROM counts"
)

# item_matches: each truth item against the last prediction with its code.
ITEM_MATCHES_SQL = _ALIGNED_CTE + (
    "SELECT source, truth_pos, item_code, found, correct_quantity, correct_name, "
    "correct_quantity AND correct_name AS fully_correct FROM matches"
)

# extra_items: predicted items whose code the truth lacks, per occurrence.
EXTRA_ITEMS_SQL = _ALIGNED_CTE + "SELECT * FROM extras"

# field_metrics: accuracy, precision, recall and F1 for the five fields.
FIELD_METRICS_SQL = _ALIGNED_CTE + """,
obs AS (
  SELECT field, count(*) FILTER (WHERE verdict = 'correct') AS tp, 0 AS fp,
         count(*) FILTER (WHERE verdict = 'incorrect') AS fn
  FROM verdicts GROUP BY field
  UNION ALL
  SELECT 'line_item_count', count(*) FILTER (WHERE expected = got), 0,
         count(*) FILTER (WHERE expected <> got) FROM counts
  UNION ALL
  SELECT 'line_items',
         (SELECT count(*) FROM matches WHERE correct_quantity AND correct_name),
         (SELECT count(*) FROM extras),
         (SELECT count(*) FROM matches WHERE NOT (correct_quantity AND correct_name))
),
fields AS (
  SELECT * FROM (VALUES ('po_number'), ('customer'), ('delivery_date'),
                        ('line_item_count'), ('line_items')) v(field)
),
c AS (
  SELECT f.field, CAST(coalesce(o.tp, 0) AS DOUBLE) AS tp, CAST(coalesce(o.fp, 0) AS DOUBLE) AS fp,
         CAST(coalesce(o.fn, 0) AS DOUBLE) AS fn
  FROM fields f LEFT JOIN obs o ON o.field = f.field
)
SELECT field,
       CASE WHEN tp + fp + fn = 0 THEN 0 ELSE tp / (tp + fp + fn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

# last_item_per_code: the last predicted item of each code, over all predictions.
LAST_ITEM_PER_CODE_SQL = """
WITH items AS (
  SELECT source, unnest(line_items) AS it, generate_subscripts(line_items, 1) AS line_pos
  FROM po_predictions
)
SELECT source, it.item_code AS item_code, CAST(max(line_pos) AS INTEGER) AS line_pos,
       arg_max_null(it.quantity, line_pos) AS quantity, arg_max_null(it.item_name, line_pos) AS item_name
FROM items GROUP BY source, it.item_code
"""

# aligned_predictions: each labelled document with its truth and prediction.
ALIGNED_PREDICTIONS_SQL = _ALIGNED_CTE + "SELECT * FROM aligned"

# verdict_counts: the three header fields, then the five item checks.
VERDICT_COUNTS_SQL = _ALIGNED_CTE + """
SELECT h.field,
       CAST((SELECT count(*) FROM verdicts v WHERE v.field = h.field AND v.verdict = 'correct') AS BIGINT) AS correct,
       CAST((SELECT count(*) FROM verdicts v WHERE v.field = h.field AND v.verdict = 'incorrect') AS BIGINT) AS incorrect,
       CAST((SELECT count(*) FROM aligned WHERE is_missing) AS BIGINT) AS missing,
       CAST(NULL AS BIGINT) AS total
FROM (VALUES ('po_number'), ('customer'), ('delivery_date')) h(field)
UNION ALL
SELECT 'item_count', CAST((SELECT count(*) FROM counts WHERE expected = got) AS BIGINT),
       NULL, NULL, CAST((SELECT count(*) FROM counts) AS BIGINT)
UNION ALL
SELECT c.check_name,
       CAST((SELECT count(*) FROM matches m
             WHERE CASE c.check_name WHEN 'item_codes' THEN m.found
                                     WHEN 'quantities' THEN m.correct_quantity
                                     WHEN 'names' THEN m.correct_name
                                     ELSE m.correct_quantity AND m.correct_name END) AS BIGINT),
       NULL, NULL, CAST((SELECT count(*) FROM matches) AS BIGINT)
FROM (VALUES ('item_codes'), ('quantities'), ('names'), ('fully_correct_items')) c(check_name)
"""

# Per-document observations pooled over the header fields and line items.
_SOURCE_OBSERVATIONS_CTE = """,
src_obs AS (
  SELECT source, count(*) FILTER (WHERE verdict = 'correct') AS tp, 0 AS fp,
         count(*) FILTER (WHERE verdict = 'incorrect') AS fn
  FROM verdicts GROUP BY source
  UNION ALL
  SELECT source, count(*) FILTER (WHERE correct_quantity AND correct_name), 0,
         count(*) FILTER (WHERE NOT (correct_quantity AND correct_name))
  FROM matches GROUP BY source
  UNION ALL
  SELECT source, 0, count(*), 0 FROM extras GROUP BY source
)
"""


def _micro_average(select_key: str, source: str, group: str) -> str:
    return f"""
SELECT {select_key}
       CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CASE WHEN tp + fp + fn = 0 THEN 0 ELSE tp / (tp + fp + fn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM (
  SELECT {group.rstrip(',') + ',' if group else ''}
         CAST(coalesce(sum(o.tp), 0) AS DOUBLE) AS tp, CAST(coalesce(sum(o.fp), 0) AS DOUBLE) AS fp,
         CAST(coalesce(sum(o.fn), 0) AS DOUBLE) AS fn
  FROM {source}
  {'GROUP BY ' + group if group else ''}
)
"""


# overall_metrics: micro-averaged over header fields and items, item counts left out.
OVERALL_METRICS_SQL = _ALIGNED_CTE + _SOURCE_OBSERVATIONS_CTE + _micro_average("", "src_obs o", "")

# quality_grade: overall F1 graded with strict bounds.
QUALITY_GRADE_SQL = _ALIGNED_CTE + _SOURCE_OBSERVATIONS_CTE + """,
overall AS (""" + _micro_average("", "src_obs o", "") + """)
SELECT f1, CASE WHEN f1 > 0.9 THEN 'Excellent' WHEN f1 > 0.8 THEN 'Good'
                WHEN f1 > 0.6 THEN 'Moderate' ELSE 'Needs improvement' END AS grade
FROM overall
"""

# metrics_by_model_version: overall metrics per prediction model version.
METRICS_BY_MODEL_VERSION_SQL = _ALIGNED_CTE + _SOURCE_OBSERVATIONS_CTE + _micro_average(
    "model_version,",
    "(SELECT a.source, p.model_version FROM present a JOIN po_predictions p ON p.source = a.source) d "
    "LEFT JOIN src_obs o ON o.source = d.source",
    "model_version",
)
