"""Quality rules: documents whose word statistics lie far from those of their language and source.

Each text gets a few counts, and plain rules reject very short and very repetitive texts. The rest are judged by group,
a group being the documents of one language and source. The counts are transformed to a vector of nearly normal
numbers, and each group's centre and covariance are estimated from the three quarters of its documents that give the smallest
determinant, so that junk in the group can't widen the estimate. A document is rejected if its Mahalanobis distance is too large.

The estimate starts from medians and quartiles. Each step then takes the nearest three quarters of the documents
and computes centre and covariance anew, which never enlarges the determinant. Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.common import stored, table, text_or_empty
from lakeload.operators.skew import lookup_join

MIN_WORDS = 50
MAX_PERCENT_REPEATED = 50
WINDOW_WORDS = 3
SYMBOLS = "#*$%&|<>"
CORE_SHARE = 0.75
STEPS = 4
# Squared distance from which a document is rejected. Normal numbers stay under 20.5 in 999 of 1000 cases; twice that
# allows for the narrower covariance of the core and for longer tails.
MAX_DISTANCE = 41.0
# Added to every variance, so that counts that are 0 in most documents don't make the smallest deviation an outlier.
LEAST_VARIANCE = 0.01
# A group counts as if it held this many more documents with a variance of 1, so that small groups reject little.
PRIOR_DOCUMENTS = 10
_SPACES = "\t\n\x0b\x0c\r "
_N = 5
_PAIRS = list(combinations_with_replacement(range(_N), 2))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs at least twice."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    starts = lambda h: F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW_WORDS - 1), F.lit(0)))
    windows = _let(hashes, lambda h: F.transform(starts(h), lambda x, i: F.xxhash64(x, *[F.get(h, i + n) for n in range(1, WINDOW_WORDS)])))

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
        same = lambda all_, i, w: F.coalesce(F.get(all_, i)["window"] == w["window"], F.lit(False))
        repeated = _let(ordered, lambda o: F.transform(o, lambda w, i: F.when(same(o, i - 1, w) | same(o, i + 1, w), w["at"])))
        places = F.array_sort(F.filter(repeated, lambda at: at.isNotNull()))
        return _let(places, lambda p: F.aggregate(F.transform(p, lambda at, i: F.least(F.lit(WINDOW_WORDS), F.get(p, i + 1) - at)), F.lit(0), lambda a, b: a + b))

    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def _counts(text: Column) -> Column:
    """All counts of a text as one struct."""
    spaced = F.translate(text, _SPACES, " " * len(_SPACES))
    words = F.filter(F.split(spaced, " "), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _SPACES, "") != "")
    long = lambda c: c.cast("bigint")
    return _let(
        words,
        lambda w: F.struct(
            long(F.size(w)).alias("n_words"),
            long(F.length(F.translate(text, _SPACES, ""))).alias("word_chars"),
            long(F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
            long(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
            long(_repeated_words(w)).alias("n_repeat_words"),
        ),
    )


def _vector() -> list[Column]:
    """Counts as nearly normal numbers: length of the text and of its words, symbols, repeated lines and repeated words."""
    words = F.col("n_words")
    share = lambda c: F.sqrt(F.col(c) / words)
    return [F.log(words) / 2, 4 * F.log(F.col("word_chars") / words), 2 * share("n_symbols"), 2 * share("n_dup_lines"), 2 * share("n_repeat_words")]


def _whitening(moments: DataFrame) -> DataFrame:
    """From each group's means and covariances ``c``, a map by pair of numbers, the inverse of the covariance's Cholesky factor."""
    rows = moments
    for j in range(_N):
        inner = lambda i: sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        rows = rows.withColumn(f"l{j}{j}", F.sqrt(F.col(f"c{j}{j}") - inner(j)))
        rows = rows.withColumns({f"l{i}{j}": (F.col(f"c{j}{i}") - inner(i)) / F.col(f"l{j}{j}") for i in range(j + 1, _N)} or {"_": F.lit(0)})
    for i in range(_N):
        row = {f"w{i}{j}": -sum((F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0)) / F.col(f"l{i}{i}") for j in range(i)}
        rows = rows.withColumns(row | {f"w{i}{i}": 1 / F.col(f"l{i}{i}")})
    return rows.select("group", *[f"m{i}" for i in range(_N)], *[f"w{i}{j}" for j, i in _PAIRS])


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis ``distance`` of each row from its group's centre."""
    apart = [F.get("vector", F.lit(i)) - F.col(f"m{i}") for i in range(_N)]
    whitened = [sum((F.col(f"w{i}{j}") * apart[j] for j in range(i + 1)), F.lit(0.0)) for i in range(_N)]
    distance = sum((z * z for z in whitened), F.lit(0.0))
    return lookup_join(rows, estimates, "group", "left").select(*rows.columns, distance.alias("distance"))


def _moments(rows: DataFrame) -> DataFrame:
    """Centre and covariance of each group, with what is added for small groups and constant numbers."""
    x = [F.get("vector", F.lit(i)) for i in range(_N)]
    sums = [F.avg(x[i]).alias(f"m{i}") for i in range(_N)] + [F.covar_pop(x[i], x[j]).alias(f"s{i}{j}") for i, j in _PAIRS]
    groups = rows.groupBy("group").agg(F.count(F.lit(1)).alias("n"), *sums)
    spread = lambda i, j: (F.col(f"s{i}{j}") * F.col("n") + F.lit(float(PRIOR_DOCUMENTS * (i == j)))) / (F.col("n") + PRIOR_DOCUMENTS)
    return groups.select("group", *[f"m{i}" for i in range(_N)], *[(spread(i, j) + F.lit(LEAST_VARIANCE * (i == j))).alias(f"c{i}{j}") for i, j in _PAIRS])


def _start(rows: DataFrame) -> DataFrame:
    """Medians, and variances from the quartiles, as a first estimate."""
    quartiles = [F.percentile_approx(F.get("vector", F.lit(i)), [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(_N)]
    groups = rows.groupBy("group").agg(*quartiles)
    spread = lambda i: F.pow((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349, F.lit(2)) + LEAST_VARIANCE
    return groups.select(
        "group", *[F.get(f"q{i}", F.lit(1)).alias(f"m{i}") for i in range(_N)], *[(spread(i) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in _PAIRS]
    )


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Centre and whitening matrix of each ``group``, from the core of its rows' ``vector`` values."""
    estimates = stored(_whitening(_start(rows)))
    for _ in range(STEPS):
        measured = _with_distance(rows, estimates)
        limits = measured.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        core = lookup_join(measured, limits, "group").where(F.col("distance") <= F.col("limit"))
        estimates = stored(_whitening(_moments(core)))
    return estimates


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    Returns one row per input row: ``doc_id``; ``n_words``; ``word_chars``, the characters in words; ``n_symbols``; ``n_dup_lines``, the
    lines with a word that repeat an earlier line; ``n_repeat_words``, the words in windows of three that occur more than once;
    ``base_failed``, for fewer than 50 words or more than half of them repeated; ``distance``, the squared Mahalanobis
    distance from the document's group, null where the base rules fail; and ``kept``.

    A null or empty text has no words and fails. Null languages and sources form groups of their own. Repeated rows
    get equal results; other columns are ignored; an empty table gives no rows.
    """
    counted = docs.select("doc_id", F.struct("lang", "source").alias("group"), _counts(text_or_empty()).alias("counts")).select("doc_id", "group", "counts.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_PERCENT_REPEATED * F.col("n_words"))
    rows = stored(counted.withColumn("base_failed", failed).withColumn("vector", F.when(~failed, F.array(*_vector()))))
    regular = rows.where(~F.col("base_failed"))
    measured = _with_distance(rows, robust_estimates(regular.select("group", "vector")))
    kept = ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)
    return measured.drop("group", "vector").withColumn("kept", F.coalesce(kept, F.lit(False)))


def document_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word statistics of all ``documents``, and which of them are regular for their language and source."""
    return judge_documents(table(spark, source_dir, "documents"))
