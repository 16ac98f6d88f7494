"""Quality rules as a ledger of failure bits.

Each text is measured once and every rule is evaluated once; a document's
ledger row holds the measurements and one integer whose bits name the rules it
fails.  A policy is a named version of a set of rules: applying one, comparing
two, or asking what each rule costs are bit operations over the ledger and
never touch the texts again.

Everything is expressed in DataFrame functions; no data leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.llm.tables import documents

SPACES = " \t\n\x0b\x0c\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_letters", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Rule -> when a document fails it, as SQL over the measurements.  A rule's place gives its bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "few_letters": "2 * n_letters < word_chars",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}


@dataclass(frozen=True)
class Policy:
    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", ("few_words", "repeated_phrases"))
STANDARD = Policy("standard-1", tuple(RULES))


def _repeat_words(grams: Column) -> Column:
    """Words inside 3-word windows that occur twice or more, from the windows' hashes in order.

    Sorting (hash, position) brings equal windows together; each position found
    then adds the words that the one before it has not covered.
    """
    n = F.size(grams)
    placed = F.sort_array(F.arrays_zip(grams.alias("h"), F.sequence(F.lit(1), n).alias("i")))
    twins = F.zip_with(F.slice(placed, 1, n - 1), F.slice(placed, 2, n - 1), lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    at = F.sort_array(F.array_distinct(F.flatten(twins)))
    start = F.struct(F.lit(-2).alias("last"), F.lit(0).alias("words"))
    covered = F.aggregate(at, start, lambda s, i: F.struct(
        i.alias("last"), (s["words"] + F.least(F.lit(3), i - s["last"])).alias("words")))
    return F.when(n < 2, 0).when(F.size(F.array_distinct(grams)) == n, 0).otherwise(covered["words"])


def measured(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id and ``MEASURES``.

    Words are runs of characters other than ASCII white space.  A null or empty
    text has no words and measures 0 throughout.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), body.alias("_text"))
    trimmed = F.btrim(F.col("_text"), F.lit(SPACES))
    rows = rows.select(
        "doc_id", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
            F.split(trimmed, "[ \t-\r]+")).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("_lines"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.length(F.regexp_replace("_text", r"[^\p{L}\p{M}]+", "")).alias("n_letters"))
    hashed = rows.select("*", F.transform("_words", lambda w: F.xxhash64(w)).alias("_h"))
    # windows of three words as one hash each; the last two positions have no full window
    pairs = F.zip_with(F.col("_h"), F.slice("_h", 2, F.greatest(F.size("_h"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    grams = F.zip_with(pairs, F.slice("_h", 3, F.greatest(F.size("_h"), F.lit(1))), lambda ab, c: F.xxhash64(ab, c))
    windowed = hashed.select("*", F.slice(grams, 1, F.greatest(F.size("_h") - 2, F.lit(0))).alias("_grams"))
    return windowed.select("doc_id", *[c.cast("long").alias(name) for name, c in {
        "n_words": F.size("_words"), "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.col("n_symbols"), "n_letters": F.col("n_letters"), "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeat_words(F.col("_grams"))}.items()])


def ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measurements and ``failed``, the bits of the rules that each document fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return measured(docs, doc_id, text).withColumn("failed", total)


def passes(policy: Policy, failed: str = "failed") -> Column:
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablations(rows: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents failing it, and those that only it rejects.

    The ledger is first counted by its bit patterns, of which there are at most
    two to the number of rules.
    """
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).agg(
        F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit"))
                                for r in policy.rules])).alias("r")
    each = patterns.select("failed", "n", rules)
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their measurements, failure bits and the verdict of the standard policy."""
    rows = ledger(documents(spark, folder))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"), "failed")
