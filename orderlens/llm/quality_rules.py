"""Quality rules: plain limits, then robust multivariate outliers.

Every document gets word, symbol and repetition counts.  Two plain limits
come first.  Documents that pass are compared, as vectors of transformed
shares, with the others of their language and source: a minimum covariance
determinant estimate finds the centre and spread of the most concentrated
three quarters, and a document whose Mahalanobis distance from it is too large
is rejected.  Small groups lean on the estimate over all documents, the more so the
smaller they are.  Estimates are means and products summed per group, so a group
of any size is combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import require_checkpoint_dir
from orderlens.sources.tables import load_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MARK = r"[!?;:=_~^@\\/{}\[\]()\"']"
CAPITAL = "[A-Z]"
COMMON = r"[^#*$%&|<>!?;:=_~^@\\/{}\[\]()\"'A-Z]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Features and their least spread: below it, a difference is one of degree, not of kind.
LEAST_SPREAD = {"word_length": 0.3, "symbols": 0.06, "marks": 0.08, "capitals": 0.05, "repeats": 0.1}
FEATURES = tuple(LEAST_SPREAD)
CORE_SHARE = 0.75
STEPS = 4
# So many documents does the estimate over all documents count for in each group's own.
LEAN = 40
# Squared distance beyond which a vector is an outlier: the 99.9 % point of chi-squared with a degree of freedom a feature.
MAX_DISTANCE = 20.515


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _covered(hashes: Column) -> Column:
    """Words covered by windows that occur twice or more."""

    def positions(s: Column) -> Column:
        def twice(e: Column, i: Column) -> Column:
            return F.get(s, i - 1)["h"].eqNullSafe(e["h"]) | F.get(s, i + 1)["h"].eqNullSafe(e["h"])

        return F.array_sort(F.transform(F.filter(s, twice), lambda e: e["i"]))

    def total(p: Column) -> Column:
        steps = F.transform(p, lambda at, k: F.least(F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(by_hash, lambda s: _let(positions(s), total))


def _repeated_words(words: Column) -> Column:
    """Words in windows of eight words that occur twice or more in the text."""

    def joined(apart: int) -> Callable[[Column], Column]:
        """Hashes of runs twice as long, from those of the runs ``apart`` words on."""
        return lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + apart)))

    def count(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered(h))

    def whole(h: Column) -> Column:
        return F.slice(h, 1, F.greatest(F.size(h) - WINDOW + 1, F.lit(0)))

    single = F.transform(words, lambda w: F.xxhash64(w))
    return _let(_let(_let(_let(single, joined(1)), joined(2)), joined(4)), lambda h: _let(whole(h), count))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts of each text; a NULL text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word, equal to an earlier line) and
    ``n_repeat_words`` (words in windows of eight words found twice or more).
    ``n_marks`` and ``n_capitals`` feed the outlier test.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counts = _let(
        F.regexp_extract_all(text, F.lit(WORD), 0),
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    # The characters to count are rare: they are picked out once.
    marks = _let(
        F.regexp_replace(text, COMMON, ""),
        lambda x: F.struct(
            F.regexp_count(x, F.lit(SYMBOL)).alias("n_symbols"),
            F.regexp_count(x, F.lit(MARK)).alias("n_marks"),
            F.regexp_count(x, F.lit(CAPITAL)).alias("n_capitals"),
        ),
    )
    parts = docs.withColumns({"_c": counts, "_m": marks, "n_dup_lines": _repeated_lines(text).cast("long")})
    return parts.withColumns(
        {n: F.col(f"_c.{n}").cast("long") for n in ("n_words", "word_chars", "n_repeat_words")}
        | {n: F.col(f"_m.{n}").cast("long") for n in ("n_symbols", "n_marks", "n_capitals")}
    ).drop("_c", "_m")


def _vector() -> dict[str, Column]:
    """Transformed shares of a document."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols": F.log1p(F.col("n_symbols") / words),
        "marks": F.log1p(F.col("n_marks") / words),
        "capitals": F.sqrt(F.col("n_capitals") / F.greatest("word_chars", F.lit(1))) / 2,
        "repeats": F.col("n_repeat_words") / words,
    }


Prior = dict[str, float]


def _leaning(own: Column, n: Column, prior: Prior | None, name: str) -> Column:
    return own if prior is None else (n * own + LEAN * F.lit(prior[name])) / (n + LEAN)


def _estimate(rows: DataFrame, prior: Prior | None = None, by: tuple[str, ...] = ("group",)) -> DataFrame:
    """Centre ``m_i``, covariance ``c_i_j`` and its Cholesky factor ``l_i_j`` of each group.

    The least spreads are added on the diagonal, so groups in which a feature
    never varies have a factor too.
    """
    n = range(len(FEATURES))
    means = [F.avg(f).alias(f"m_{i}") for i, f in enumerate(FEATURES)]
    products = [F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c_{i}_{j}") for i in n for j in range(i + 1)]
    out = rows.groupBy(*by).agg(F.count("*").alias("n"), *means, *products)
    for name in [c for c in out.columns if c[:2] in ("m_", "c_")]:
        out = out.withColumn(name, _leaning(F.col(name), F.col("n"), prior, name))
    for j in n:
        for i in range(j, len(FEATURES)):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(rest + LEAST_SPREAD[FEATURES[i]] ** 2) if i == j else rest / F.col(f"l_{j}_{j}")
            out = out.withColumn(f"l_{i}_{j}", value)
    return out.drop("n")


def _measured(rows: DataFrame, estimate: DataFrame | Prior) -> DataFrame:
    """Rows with their squared Mahalanobis ``distance`` from the group's centre, if it has one."""
    if isinstance(estimate, dict):
        out = rows.withColumns({name: F.lit(value) for name, value in estimate.items()})
    else:
        out = rows.join(estimate, "group", "left")
    for i, name in enumerate(FEATURES):
        z = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            z = z - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        out = out.withColumn(f"z_{i}", z / F.col(f"l_{i}_{i}"))
    squares = " + ".join(f"z_{i} * z_{i}" for i in range(len(FEATURES)))
    return out.select(*rows.columns, F.expr(squares).alias("distance"))


def _core(measured: DataFrame) -> DataFrame:
    """The closest three quarters of each group."""
    edge = measured.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("edge"))
    return measured.join(edge, "group").filter("distance <= edge").drop("edge", "distance")


def overall_estimate(vectors: DataFrame) -> Prior | None:
    """The estimate over all rows as a few numbers; None without rows."""
    names = [f"m_{i}" for i in range(len(FEATURES))]
    medians = [F.percentile_approx(f, 0.5, 1000).alias(m) for f, m in zip(FEATURES, names, strict=True)]
    estimate = vectors.agg(*medians).first().asDict()
    if estimate["m_0"] is None:
        return None
    estimate |= {f"l_{i}_{j}": 0.0 for i in range(len(FEATURES)) for j in range(i)}
    estimate |= {f"l_{i}_{i}": LEAST_SPREAD[f] for i, f in enumerate(FEATURES)}
    for _ in range(STEPS):
        measured = _measured(vectors, estimate)
        edge = measured.agg(F.percentile_approx("distance", CORE_SHARE, 1000)).first()[0]
        estimate = _estimate(measured.filter(F.col("distance") <= edge), by=()).first().asDict()
    return estimate


def robust_estimates(vectors: DataFrame, prior: Prior | None = None) -> DataFrame:
    """Minimum-covariance-determinant estimate of each ``group``.

    Starts from the rows closest to the medians; each step keeps the closest
    three quarters and estimates anew, which never raises the determinant.
    With ``prior``, the estimate over all rows, every group leans on it as if it
    had ``LEAN`` more rows of that kind.
    """
    n = F.count("*")
    medians = vectors.groupBy("group").agg(
        *[
            _leaning(F.percentile_approx(f, 0.5, 1000), n, prior, f"m_{i}").alias(f"m_{i}")
            for i, f in enumerate(FEATURES)
        ]
    )
    start = medians.withColumns(
        {
            f"l_{i}_{j}": F.lit(LEAST_SPREAD[FEATURES[i]] if i == j else 0.0)
            for i in range(len(FEATURES))
            for j in range(i + 1)
        }
    )
    estimate = start.checkpoint()
    for _ in range(STEPS):
        estimate = _estimate(_core(_measured(vectors, estimate)), prior).checkpoint()
    return estimate


def judge(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """The counts of every row, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: under 20 words, or over 30 % of them in repeated windows.
    Other rows are kept unless their vector is an outlier in its language and
    source; NULLs there are a value of their own.
    """
    require_checkpoint_dir(docs.sparkSession)
    counted = text_counts(
        docs.select(
            F.col(id_col).alias("id"), F.col(text_col).alias("text"),
            F.struct(F.col(lang_col).alias("lang"), F.col(source_col).alias("source")).alias("own"),
        ),
        "text",
    ).drop("text")
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    )
    rows = counted.withColumn("base_failed", failed).withColumns(_vector()).checkpoint()
    grouped = rows.withColumn("group", F.to_json("own")).drop("own")
    vectors = grouped.filter("not base_failed").select("group", *FEATURES)
    measured = _measured(grouped, robust_estimates(vectors, overall_estimate(vectors)))
    return measured.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"),
        "distance",
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of all ``documents``."""
    return judge(load_table(spark, folder, "documents"))
