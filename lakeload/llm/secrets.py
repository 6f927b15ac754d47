"""Secrets in texts: fixed patterns, and random-looking strings found by two character Markov models.

One model describes random strings, the other ordinary identifiers. Both are counted over
every document. The labelled random strings are the values that the fixed patterns caught and
one digest per document, which is random by construction. The ordinary ones are identifiers built
from the plain words of the texts. Long strings that no pattern knows train neither model, so a kind
of secret is found however often it occurs. A string is reported when the log-likelihood ratio
of the two models speaks clearly for a random one. Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.common import row_key, stored, table, text_or_empty

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LONG_STRING = r"[A-Za-z0-9+/_=-]{16,}"
# Words and numbers that stand alone and are too short for a secret.
PLAIN_WORD = r"(?<![A-Za-z0-9+/_=-])(?:[A-Za-z]{1,11}[0-9]{0,4}|[0-9]{1,8})(?![A-Za-z0-9+/_=-])"
MIN_ASSIGNED = 12
# Sum of log-likelihood ratios (natural logarithm) from which a string counts as random.
MIN_EVIDENCE = 12.0
# Share of each model that is spread evenly, so that no single pair decides, however large the corpus.
EVEN_SHARE = 0.1

# The characters of LONG_STRING lie between "+" and "z"; a pair of them is one number.
_FIRST, _N = ord("+"), ord("z") - ord("+") + 1
_SPANS = "array<struct<start:int,end:int,match:string>>"
KINDS = ("assign", "access", "hex", "random")


def located(text: Column, pattern: str) -> Column:
    """Start, end (exclusive, in code points) and text of every match, left to right without overlap."""
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(gaps, matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match")))
        return F.struct(end.alias("at"), F.concat(seen["spans"], span).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    spans = F.aggregate(parts, start, add, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["match"].isNotNull())).otherwise(F.array().cast(_SPANS))


def _matches(text: Column) -> Column:
    """All pattern matches of a text, by kind, with its other long strings as ``random``."""
    assigned = F.filter(located(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= MIN_ASSIGNED)
    return F.struct(
        assigned.alias("assign"), located(text, ACCESS).alias("access"), located(text, HEX).alias("hex"), located(text, LONG_STRING).alias("random")
    )


def _outside(found: Column) -> Column:
    """Long strings that no fixed pattern touches."""
    base = F.concat(found["assign"], found["access"], found["hex"])
    clear_of: Callable[[Column], Column] = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return F.filter(found["random"], clear_of)


def _pairs(string: Column) -> Column:
    """Numbers of a string's pairs of neighbouring characters."""
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c) - _FIRST)
    return F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: a * _N + b)


def markov_weights(samples: DataFrame) -> Column:
    """Train both models on ``samples`` (``string``, boolean ``random``, ``times``): a constant array of a few thousand weights.

    Entry ``a * n + b`` is the logarithm of how much likelier ``b`` follows ``a`` in a random
    string than in an ordinary one. Strings of other characters than those of ``LONG_STRING`` are left out.
    """
    clean = samples.where(F.col("string").rlike(f"^{LONG_STRING.replace('{16,}', '{2,}')}$"))
    pairs = clean.select("random", "times", F.explode(_pairs(F.col("string"))).alias("pair"))
    times = lambda label: F.sum(F.when(label, F.col("times")).otherwise(0))
    counts = pairs.groupBy("pair").agg(times(F.col("random")).alias("r"), times(~F.col("random")).alias("o"))
    every = samples.sparkSession.range(_N * _N).select(F.col("id").cast("int").alias("pair"))
    counts = every.join(counts, "pair", "left").select("pair", F.coalesce("r", F.lit(0)).alias("r"), F.coalesce("o", F.lit(0)).alias("o"))
    first = F.floor(F.col("pair") / _N).alias("first")
    totals = counts.groupBy(first).agg(F.sum("r").alias("all_r"), F.sum("o").alias("all_o"))
    chance = lambda n, total: (1 - EVEN_SHARE) * (F.col(n) + 1) / (F.col(total) + _N) + EVEN_SHARE / _N
    ratio = F.log(chance("r", "all_r")) - F.log(chance("o", "all_o"))
    weights = counts.withColumn("first", first).join(totals, "first").select(F.struct("pair", ratio.alias("w")).alias("entry"))
    table = weights.agg(F.to_json(F.array_sort(F.collect_list("entry"))["w"])).first()[0]
    return F.from_json(F.lit(table), "array<double>")


def _identifiers(word: Column) -> Column:
    """A word in the usual styles of identifiers and paths, joined to one string; separators may be repeated."""
    capital, upper = F.initcap(word), F.upper(word)
    return F.concat(F.lit("//"), word, F.lit("__"), word, F.lit("--"), word, F.lit("=="), capital, capital, F.lit("++"), upper, F.lit("_"), upper)


def _samples(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Labelled strings: random ones from the columns ``found`` (of :func:`_matches`) and ``key``, ordinary ones from the words of ``docs``."""
    digest = F.regexp_replace(F.base64(F.unhex(F.sha2(F.col("key").cast("string"), 256))), "=", "")
    value = lambda s: F.regexp_extract(s["match"], ASSIGN, 2)
    whole = lambda s: s["match"]
    known = F.concat(F.array(digest), F.transform("found.assign", value), F.transform("found.access", whole), F.transform("found.hex", whole))
    random = found.select(F.explode(known).alias("string"), F.lit(True).alias("random"), F.lit(1).cast("bigint").alias("times"))
    words = docs.select(F.explode(F.regexp_extract_all(text_or_empty(), F.lit(PLAIN_WORD), F.lit(0))).alias("word"))
    words = words.groupBy("word").agg(F.count(F.lit(1)).alias("times"))
    return random.unionAll(words.select(_identifiers(F.col("word")), F.lit(False), "times"))


def _with_random(found: Column, weights: Column) -> Column:
    """All spans of a text as ``(start, kind, end)`` in order; ``random`` ones only if the models say so."""
    evidence = lambda s: F.aggregate(_pairs(s["match"]), F.lit(0.0), lambda total, pair: total + F.get(weights, pair))
    random = F.filter(_outside(found), lambda s: evidence(s) >= MIN_EVIDENCE)
    ranked = lambda spans, rank: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("kind"), s["end"].alias("end")))
    return F.array_sort(F.concat(ranked(found["assign"], 0), ranked(found["access"], 1), ranked(found["hex"], 2), ranked(random, 3)))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: an array of ``(start, kind, end)`` with ``kind`` an index into :data:`KINDS`.

    Whole texts are read, once. Offsets count code points, ends are exclusive, spans are
    sorted by start and kind. A null or empty text has no spans; repeated rows get equal
    ones; other columns are ignored.
    """
    found = stored(docs.select("doc_id", row_key().alias("key"), _matches(text_or_empty()).alias("found")))
    weights = markov_weights(_samples(found, docs))
    return found.select("doc_id", _with_random(F.col("found"), weights).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every character of a secret in ``text`` replaced by ``*``; rows and columns stay as they are."""
    # Matches are found once, for the models and for the masks.
    rows = stored(docs.select(F.struct("*").alias("doc"), row_key().alias("key"), _matches(text_or_empty()).alias("found")))
    rows = rows.select("doc", _with_random(F.col("found"), markov_weights(_samples(rows, docs))).alias("spans"))
    stars = lambda text, s: F.overlay(text, F.repeat(F.lit("*"), s["end"] - s["start"]), s["start"] + 1, s["end"] - s["start"])
    masked = F.when(F.size("spans") > 0, F.aggregate("spans", F.col("doc.text"), stars)).otherwise(F.col("doc.text"))
    return rows.select(F.col("doc").withField("text", masked).alias("doc")).select("doc.*")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of the ``documents``: counts by pattern, a digest of the pattern spans, and all spans as text."""
    found = find_secrets(table(spark, source_dir, "documents"))
    kinds = F.array(*map(F.lit, KINDS))
    label = lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])
    joined = lambda spans: F.array_join(F.transform(spans, label), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
