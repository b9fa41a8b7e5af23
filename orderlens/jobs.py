"""Named jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder that holds the
Parquet tables (``po_files``, ``entity_spans``, ``po_labels``,
``po_predictions``, ``po_records``) and returns the job's DataFrame.
Nothing runs until an action is called on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import decode_utf8
from orderlens.operators import changes
from orderlens.operators import entities as ents
from orderlens.operators import evaluation as ev
from orderlens.operators import extraction as ex
from orderlens.operators import listing as ls
from orderlens.operators import intervals
from orderlens.operators import products
from orderlens.operators import recognizer
from orderlens.operators import register
from orderlens.operators import similarity as sim
from orderlens.operators import summaries as sm
from orderlens.plans import pipelines as pipes
from orderlens.plans import scoring as ev_jobs
from orderlens.sources import order_files as of
from orderlens.sources import records as rec
from orderlens.sources import truth as truth_source
from orderlens.session import require_checkpoint_dir
from orderlens.sources.tables import load_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "po_files")


def _spans(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "entity_spans")


def _docs(spark: SparkSession, folder: str, spans: bool = True) -> DataFrame:
    docs = of.documents(_files(spark, folder))
    return ex.with_mentions(docs, _spans(spark, folder) if spans else None)


def order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted orders with their listing columns (folder, modified_at)."""
    return ex.orders(_docs(spark, folder))


def order_line_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with the listing columns carried along."""
    return ex.order_lines(order_rows(spark, folder))


def item_line_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines with their listing columns, for jobs that need no other order field.

    Items are read before repeated listing rows go, so texts are never shuffled.
    """
    texts = of.decoded(_files(spark, folder).filter(F.col("file_name").endswith(".txt")))
    read = ex.order_items(texts).select("file_id", "folder", F.col("source").alias("po_source"), "line_items")
    once = read.dropDuplicates(["file_id"])
    return once.select("file_id", "folder", "po_source", F.posexplode("line_items").alias("at", "item")).select(
        "file_id", "folder", "po_source", (F.col("at") + 1).cast("int").alias("line_pos"), "item.*"
    )


# --- sources -------------------------------------------------------------


def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    return of.read_order_files(_files(spark, folder))


def quarantine_bad_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the quarantine table (raw bytes kept) and return its rows without the bytes."""
    path = output_folder(spark, "quarantine_bad_files", out)
    of.quarantine_bad_files(_files(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("file_id", "file_name", "reason")


# --- extraction ----------------------------------------------------------


def po_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return ex.po_numbers(of.documents(_files(spark, folder)))


def line_items(spark: SparkSession, folder: str) -> DataFrame:
    return ex.line_items(of.documents(_files(spark, folder)))


def fallback_line_items(spark: SparkSession, folder: str) -> DataFrame:
    return ex.fallback_line_items(of.documents(_files(spark, folder)))


def delivery_dates(spark: SparkSession, folder: str) -> DataFrame:
    return ex.delivery_dates(_docs(spark, folder))


def signature_names(spark: SparkSession, folder: str) -> DataFrame:
    return ex.signature_names(_docs(spark, folder))


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return ex.customers(_docs(spark, folder))


def extract_orders(spark: SparkSession, folder: str) -> DataFrame:
    return order_rows(spark, folder).select("file_id", *ex.ORDER_COLUMNS)


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return order_line_rows(spark, folder).select(*ex.ORDER_LINE_COLUMNS)


# --- summaries -----------------------------------------------------------


def item_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Units per item code, written as the item summary report."""
    summary = sm.item_summary(item_line_rows(spark, folder))
    path = output_folder(spark, "item_summary", out)
    return pipes.write_report(summary, path).orderBy("item_code")


def item_demand_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return sm.item_demand_by_account(item_line_rows(spark, folder))


def delivery_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return sm.delivery_schedule(order_line_rows(spark, folder))


def monthly_item_demand(spark: SparkSession, folder: str) -> DataFrame:
    return sm.monthly_item_demand(order_line_rows(spark, folder))


def unusual_quantities(spark: SparkSession, folder: str, k: float = 3.0) -> DataFrame:
    """Order lines to check before delivery: their quantity is unusual for the item."""
    return sm.unusual_quantities(item_line_rows(spark, folder), k)


def item_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return sm.item_name_variants(item_line_rows(spark, folder))


def customer_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sm.customer_order_totals(order_rows(spark, folder))


def approx_distinct_sources(spark: SparkSession, folder: str) -> DataFrame:
    return sm.approx_distinct_sources(item_line_rows(spark, folder))


def delivery_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return sm.delivery_lead_times(order_rows(spark, folder))


def unparsed_documents(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Documents with no readable item, written as a review list apart from the orders."""
    docs = ex.with_mentions(of.documents(_files(spark, folder)), None)
    review = sm.unparsed_documents(ex.orders(docs))
    return pipes.write_report(review, output_folder(spark, "unparsed_documents", out))


def po_number_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return sm.po_number_conflicts(order_rows(spark, folder))


def deduplicated_item_summary(spark: SparkSession, folder: str) -> DataFrame:
    docs = of.documents(_files(spark, folder))
    firsts = ls.first_copies(docs)
    lines = item_line_rows(spark, folder).join(firsts, "file_id", "left_semi")
    return sm.item_summary(lines)


def normalize_records(spark: SparkSession, folder: str) -> DataFrame:
    return rec.normalize_records(load_table(spark, folder, "po_records"))


def record_line_item_rows(spark: SparkSession, folder: str) -> DataFrame:
    records = rec.normalize_records(load_table(spark, folder, "po_records"))
    docs = records.select("rec_index", "source", F.col("document_content").alias("text"))
    items = ex.order_items(docs).select(
        "rec_index", "source", F.posexplode("line_items").alias("pos", "it")
    )
    return items.select(
        "rec_index",
        "source",
        (F.col("pos") + 1).cast("int").alias("line_pos"),
        "it.quantity",
        "it.item_name",
        "it.item_code",
    )


def record_line_items(spark: SparkSession, folder: str) -> DataFrame:
    return record_line_item_rows(spark, folder)


def record_item_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sm.item_summary(record_line_item_rows(spark, folder), source="source")


# --- listing checks ------------------------------------------------------


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return ls.redelivered_files(_files(spark, folder))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    return ls.late_files(_files(spark, folder))


def exact_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    return ls.exact_duplicate_texts(of.documents(_files(spark, folder)))


def name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return ls.name_conflicts(of.documents(_files(spark, folder)))


def validate_entity_spans(spark: SparkSession, folder: str) -> DataFrame:
    files = _files(spark, folder).dropDuplicates(["file_id"])
    texts = files.select("file_id", decode_utf8(F.col("content")).alias("text"))
    return ls.validate_entity_spans(_spans(spark, folder), texts)


def validate_labels(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Labels that break the label rules, written apart from those fit for scoring.

    ``failing`` holds each failing label and its ``problems``; ``sound`` holds
    the others, to score a run without the failing ones.
    """
    labels = load_table(spark, folder, "po_labels")
    failing = ls.label_problems(labels).filter(F.size("problems") > 0)
    path = output_folder(spark, "validate_labels", out)
    failing.write.mode("overwrite").parquet(f"{path}/failing")
    ls.sound_labels(labels).write.mode("overwrite").parquet(f"{path}/sound")
    return spark.read.parquet(f"{path}/failing").select("source", "problems")


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ev_jobs.label_coverage(
        _files(spark, folder),
        load_table(spark, folder, "po_labels"),
        load_table(spark, folder, "po_predictions"),
    )


# --- evaluation ----------------------------------------------------------


def _scoring(spark: SparkSession, folder: str) -> ev_jobs.Scoring:
    return ev_jobs.Scoring.from_tables(
        _files(spark, folder),
        load_table(spark, folder, "po_labels"),
        load_table(spark, folder, "po_predictions"),
    )


def read_truth(spark: SparkSession, folder: str) -> DataFrame:
    return truth_source.read_truth(load_table(spark, folder, "po_labels"))


def labelled_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _scoring(spark, folder).labelled


def aligned_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _scoring(spark, folder).aligned.select(*ev.ALIGNED_COLUMNS)


def field_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return _scoring(spark, folder).field_verdicts


def item_count_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return _scoring(spark, folder).item_count_verdicts


def last_item_per_code(spark: SparkSession, folder: str) -> DataFrame:
    return ev.last_item_per_code(load_table(spark, folder, "po_predictions"))


def item_matches(spark: SparkSession, folder: str) -> DataFrame:
    return _scoring(spark, folder).item_matches


def fair_item_matches(spark: SparkSession, folder: str) -> DataFrame:
    """True and predicted items matched one to one, so that repeated codes cost nothing."""
    return _scoring(spark, folder).fair_item_matches


def extra_items(spark: SparkSession, folder: str) -> DataFrame:
    return _scoring(spark, folder).extra_items


def verdict_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _scoring(spark, folder).verdict_counts


def field_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _scoring(spark, folder).field_metrics


def overall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _scoring(spark, folder).overall_metrics


def quality_grade(spark: SparkSession, folder: str) -> DataFrame:
    return _scoring(spark, folder).quality_grade


def metrics_by_model_version(spark: SparkSession, folder: str) -> DataFrame:
    return _scoring(spark, folder).metrics_by_model_version


def metric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """F1 of each model version and field, with the interval it may as well lie in."""
    return _scoring(spark, folder).metric_intervals


def document_results(spark: SparkSession, folder: str) -> DataFrame:
    return _scoring(spark, folder).document_results


# --- duplicate detection -------------------------------------------------


def _corpus(spark: SparkSession, folder: str):
    """Corpus, term counts and weights, each materialised once.

    Every duplicate job reads them several times (document count, term
    frequencies, prefixes, scoring); persisting them keeps extraction and
    tokenizing to a single pass instead of one per use.
    """
    corpus, counts, weights = sim.corpus_weights(order_rows(spark, folder))
    return corpus.persist(), counts.persist(), weights.persist()


def distinct_documents(spark: SparkSession, folder: str) -> DataFrame:
    return sim.distinct_documents(order_rows(spark, folder))


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sim.term_counts(sim.distinct_documents(order_rows(spark, folder)))


def term_idf(spark: SparkSession, folder: str) -> DataFrame:
    corpus = sim.distinct_documents(order_rows(spark, folder))
    return sim.term_idf(sim.term_counts(corpus), corpus)


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    _, _, weights = _corpus(spark, folder)
    return weights.drop("df")


def pair_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of same-number pairs.  Every document counts for the term weights, but only paired ones get theirs."""
    corpus = sim.distinct_documents(order_rows(spark, folder)).persist()
    idf = sim.term_idf(sim.term_counts(corpus), corpus)
    paired = sim.same_number_documents(corpus)
    return sim.pair_cosine(paired, sim.tfidf_weights(sim.term_counts(paired), idf).persist())


def similarity_bands(spark: SparkSession, folder: str) -> DataFrame:
    return sim.similarity_bands(pair_cosine(spark, folder))


def similarity_join(spark: SparkSession, folder: str, t: float = 0.8) -> DataFrame:
    _, counts, weights = _corpus(spark, folder)
    return sim.similarity_join(counts, weights, t)


def _similar_pairs(spark: SparkSession, folder: str, t: float) -> DataFrame:
    """Rows of the similarity join, worked out once and kept, for jobs that look further into them."""
    require_checkpoint_dir(spark)
    corpus = _corpus(spark, folder)
    pairs = sim.similarity_join(*corpus[1:], t).checkpoint()
    for held in corpus:
        held.unpersist()
    return pairs


def duplicate_report(
    spark: SparkSession, folder: str, t: float = 0.8, out: str | None = None
) -> DataFrame:
    """Matching pairs with texts and bands, written as the duplicates report."""
    path = output_folder(spark, "duplicate_report", out)
    require_checkpoint_dir(spark)
    corpus = _corpus(spark, folder)
    pairs = sim.similarity_join(*corpus[1:], t).checkpoint()
    texts = sim.paired_documents(pairs, corpus[0]).checkpoint()
    for held in corpus:
        held.unpersist()
    pipes.write_duplicates(pairs, texts, path)
    return sim.duplicate_report(pairs, texts)


def duplicate_groups(spark: SparkSession, folder: str, t: float = 0.8) -> DataFrame:
    _, counts, weights = _corpus(spark, folder)
    return sim.duplicate_groups(counts, weights, t)


def approx_duplicate_pairs(spark: SparkSession, folder: str, t: float = 0.8) -> DataFrame:
    _, counts, weights = _corpus(spark, folder)
    return sim.approx_duplicate_pairs(counts, weights, t)


def entity_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return ents.entity_mentions(of.documents(_files(spark, folder)))


def delivery_dates_from_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery dates of the files that no entity model covered."""
    docs = ents.without_spans(of.documents(_files(spark, folder)), _spans(spark, folder))
    return ex.delivery_dates(docs)


def customers_from_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of the files that no entity model covered."""
    docs = ents.without_spans(of.documents(_files(spark, folder)), _spans(spark, folder))
    return ex.customers(docs)


def customer_demand_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Units due per customer and month, over all files."""
    docs = ents.with_any_mentions(of.documents(_files(spark, folder)), _spans(spark, folder))
    return sm.customer_demand_by_month(ex.orders(docs))


def multi_factor_duplicates(spark: SparkSession, folder: str, t: float = 0.8) -> DataFrame:
    """Similar texts, told apart into repeated orders and different ones."""
    return sim.multi_factor_duplicates(_similar_pairs(spark, folder, t), order_rows(spark, folder))


def order_changes(spark: SparkSession, folder: str, t: float = 0.8) -> DataFrame:
    """Changed units and delivery dates between similar orders, dates read by rule."""
    docs = of.documents(_files(spark, folder))
    orders = ex.orders(docs.withColumn("mentions", ents.rule_mentions(F.col("text"))))
    return changes.order_changes(_similar_pairs(spark, folder, t), orders)


def score_entity_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """How far rule-based mentions find what the entity model found."""
    return ents.score_mentions(of.documents(_files(spark, folder)), _spans(spark, folder))


def trained_entity_mentions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Mentions of all files by a recogniser trained on the outside model's.

    Every fifth file plays no part in training; the scores on those are written to
    ``scores``, the model to ``model`` and the mentions to ``mentions``.
    """
    path = output_folder(spark, "trained_entity_mentions", out)
    docs, spans = of.documents(_files(spark, folder)).select("file_id", "text"), _spans(spark, folder)
    held_out = F.col("file_id") % 5 == 0
    recognizer.train(docs.filter(~held_out), spans.filter(~held_out)).save(spark, f"{path}/model")
    mentions_with_model(spark, folder, f"{path}/model").write.mode("overwrite").parquet(f"{path}/mentions")
    found = spark.read.parquet(f"{path}/mentions")
    scores = ents.score_mentions(docs.filter(held_out), spans.filter(held_out), found=found.filter(held_out))
    pipes.write_report(scores, f"{path}/scores")
    return found


def mentions_with_model(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Mentions of all files by a recogniser that was trained before and saved at ``model``."""
    docs = of.documents(_files(spark, folder))
    return recognizer.mentions(docs, recognizer.Model.load(spark, model))


def check_orders_against_register(
    spark: SparkSession,
    folder: str,
    customers: DataFrame | None = None,
    products: DataFrame | None = None,
    edits: int = 1,
    out: str | None = None,
) -> DataFrame:
    """Customers, codes and item names that company data does not know, with suggestions.

    ``customers`` (``customer``) and ``products`` (``item_code, item_name``) are the
    company data; without them, labelled orders stand in.  Orders are written apart:
    those with findings below ``review``, the others below ``sound``.
    """
    path = output_folder(spark, "check_orders_against_register", out)
    labels = load_table(spark, folder, "po_labels")
    orders = order_rows(spark, folder).select("file_id", "source", "customer", "line_items").checkpoint()
    found = register.check_orders(
        orders, register.customers_of(labels) if customers is None else customers,
        register.products_of(labels) if products is None else products, edits,
    )
    found.write.mode("overwrite").parquet(f"{path}/findings")
    found = spark.read.parquet(f"{path}/findings")
    for name, how in (("review", "left_semi"), ("sound", "left_anti")):
        orders.join(found, "file_id", how).write.mode("overwrite").parquet(f"{path}/{name}")
    return found.select("file_id", "line_pos", "problem", "value", "suggestion")


def similar_products(spark: SparkSession, folder: str, edits: int = 2) -> DataFrame:
    """Item names within a few edits of one another, over all order lines."""
    require_checkpoint_dir(spark)
    orders = ex.order_items(of.documents(_files(spark, folder)))
    return products.similar_products(orders.select(F.inline("line_items")), edits)


# --- whole runs and reports ------------------------------------------------


def output_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    """Where a job writes its reports: ``out``, else below the shared checkpoint folder."""
    if out:
        return out
    return f"{require_checkpoint_dir(spark).rstrip('/')}/orderlens-reports/{job}"


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pipes.run_counts(_files(spark, folder), _spans(spark, folder), load_table(spark, folder, "po_labels"))


def write_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return pipes.write_reports(
        spark, _files(spark, folder), _spans(spark, folder), output_folder(spark, "write_reports", out)
    )


def process_order_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return pipes.process_order_files(
        spark, _files(spark, folder), _spans(spark, folder), output_folder(spark, "process_order_files", out)
    )


def process_record_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return pipes.process_record_orders(
        load_table(spark, folder, "po_records"), output_folder(spark, "process_record_orders", out)
    )


def order_book(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every real order once, over files and loose records, with its repeats written apart."""
    return pipes.write_order_book(
        _files(spark, folder), load_table(spark, folder, "po_records"), output_folder(spark, "order_book", out)
    )


def write_evaluation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return pipes.write_evaluation(_scoring(spark, folder), output_folder(spark, "write_evaluation", out))


def evaluate_extraction_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return pipes.evaluate_extraction_run(
        spark,
        _files(spark, folder),
        _spans(spark, folder),
        load_table(spark, folder, "po_labels"),
        output_folder(spark, "evaluate_extraction_run", out),
    )
