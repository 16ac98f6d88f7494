"""Masking banned terms in message texts.

A term masks every whole-word occurrence of itself, read literally, with ASCII
letters compared without case; each match becomes ``***``.  A dictionary is
applied term after term in ascending UTF-8 byte order, each on the previous
result, so with ``bad`` and ``very bad`` the text ``very bad`` becomes
``very ***``, and a later term may match text holding an earlier ``***``.

Applying every term to every text costs one regex pass per term.  Instead
each text only folds over its *candidate* terms:

* a term with word characters can only match where its first run of word
  characters is a whole token of the text (ASCII case aside), and masking
  never creates a token, so the text's own lower-cased tokens decide;
* a term without word characters is a candidate for every text.

A candidate of several words, or without one, is dropped unless the text holds
it literally.  Those that are one word each match whole tokens only, so none of
them can change what another one matches: all that follow each other in the
order are masked in one pass.  The cost of a long text thus hardly grows with
the number of terms it contains.

Two exact plans pick the candidates:

* ``broadcast``: the dictionary travels with the plan as a scalar subquery, laid
  out as a hash table by first word, in which each row looks up its tokens; no
  shuffle, and no cost per row that grows with the dictionary.  Used while it
  holds at most ``max_broadcast_terms`` terms (checked while planning).
* ``shuffle``: tokens are exploded and equi-joined to the terms' first runs,
  the candidates are grouped per message and joined back.  Used beyond the
  limit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hushwire.functions.text import MASK, first_word_run, fold_case, lowered_word_runs, strip_edge_controls, term_pattern, words_pattern
from hushwire.operators.ordered import asof_last
from hushwire.operators.rules import dictionary_growth

MAX_BROADCAST_TERMS = 2_000


def term_table(terms: DataFrame, scope: str | None = None, unicode_case: bool = False,
               fields: tuple[str, ...] = ()) -> DataFrame:
    """word, since, scope, first word run, compiled-pattern text, ``literal`` and ``fields`` of every term.

    ``literal`` is null for a term that is one word.  For others it is what a
    text must contain, as :func:`_spelled`, to be masked by the term: nothing
    for a term with a ``*``, which masking may write.
    """
    sc = F.col(scope).cast("string") if scope else F.lit(None).cast("string")
    first = first_word_run(F.col("word"))
    literal = F.when(F.contains("word", F.lit(MASK[0])), F.lit("")).when(
        first.isNull() | (first != F.col("word")), _spelled(F.col("word"), unicode_case))
    return terms.select("word", "since", sc.alias("scope"), (fold_case(first) if unicode_case else first).alias("first"),
                        term_pattern(F.col("word"), unicode_case).alias("pattern"), literal.alias("literal"), *fields)


_TERM_FIELDS = ["word", "since", "scope", "first", "pattern", "literal"]


def _spelled(text: Column, unicode_case: bool) -> Column:
    """Text in which a term's spelling is found wherever the term may match."""
    # lower-casing writes a sigma differently at the end of a word
    return F.translate(fold_case(text), "\u03c2", "\u03c3") if unicode_case else F.lower(text)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _steps(text: Column, cands: Column, unicode_case: bool, in_force: Callable[[Column], Column] | None = None) -> Column:
    """Masking steps of a text: ``terms``, the pattern ``finds`` of all of them and ``masks`` of those that are in force.

    A step is one term, or all terms of one word between two such terms.
    """
    def pattern(terms: Column) -> Column:
        words = F.array_join(F.transform(terms, lambda d: d["word"]), "|")
        return F.when(F.size(terms) > 0, F.when(terms[0]["literal"].isNotNull(), terms[0]["pattern"]).otherwise(
            words_pattern(words, unicode_case)))

    def step(terms: Column) -> Column:
        finds = pattern(terms)
        return F.struct(terms.alias("terms"), finds.alias("finds"),
                        (pattern(F.filter(terms, in_force)) if in_force else finds).alias("masks"))

    def split(v: Column) -> Column:
        others = F.filter(v["cands"], lambda d: F.contains(v["spelled"], d["literal"]))
        words = F.filter(v["cands"], lambda d: d["literal"].isNull())
        return _bound(F.struct(others.alias("others"), words.alias("words")), grouped)

    def grouped(v: Column) -> Column:
        def between(i: Column) -> Column:
            low, high = F.get(v["others"], i - 1)["word"], F.get(v["others"], i)["word"]
            return F.filter(v["words"], lambda d: (low.isNull() | (d["word"] > low)) & (high.isNull() | (d["word"] < high)))

        parts = F.flatten(F.transform(F.sequence(F.lit(0), F.size(v["others"])), lambda i: F.array(
            between(i), F.slice(v["others"], i + 1, 1))))
        return F.transform(F.filter(F.when(F.size(v["others"]) == 0, F.array(v["words"])).otherwise(parts),
                                    lambda terms: F.size(terms) > 0), step)

    return _bound(F.struct(cands.alias("cands"), _spelled(text, unicode_case).alias("spelled")), split)


def fold(text: Column, cands: Column, unicode_case: bool = False) -> Column:
    """Mask ``text`` with one term after another."""
    return F.aggregate(_steps(text, cands, unicode_case), text, lambda acc, s: F.regexp_replace(acc, s["masks"], F.lit(MASK)))


def _fold_counting(text: Column, cands: Column, noted: dict[str, str], unicode_case: bool,
                   in_force: Callable[[Column], Column] | None) -> Column:
    """Fold that also lists, for each term that matches, its ``noted`` fields (name and type) and number ``n`` of matches.

    With ``in_force``, only terms that pass it replace their matches; those of
    the others are counted and left in the text.
    """
    hit = ",".join(f"{name}:{kind}" for name, kind in (noted | {"n": "bigint"}).items())
    start = F.struct(text.alias("t"), F.array().cast(f"array<struct<{hit}>>").alias("h"))
    spelled = fold_case if unicode_case else F.lower

    def step(acc, s):
        def counted(found: Column) -> Column:
            def n(d: Column) -> Column:
                own = F.filter(found, lambda w: w == d["first"])
                return F.size(F.when(d["literal"].isNull(), own).otherwise(found)).cast("bigint")

            hits = F.transform(s["terms"], lambda d: F.struct(*[d[c].alias(c) for c in noted], n(d).alias("n")))
            masked = F.when(s["masks"].isNull() | (F.size(found) == 0), acc["t"]).otherwise(
                F.regexp_replace(acc["t"], s["masks"], F.lit(MASK)))
            return F.struct(masked.alias("t"), F.concat(acc["h"], F.filter(hits, lambda h: h["n"] > 0)).alias("h"))

        found = F.regexp_extract_all(F.coalesce(acc["t"], F.lit("")), s["finds"], F.lit(0))
        return _bound(F.transform(found, spelled), counted)
    return F.aggregate(_steps(text, cands, unicode_case, in_force), start, step)


def _tokens(text: Column, unicode_case: bool) -> Column:
    runs = lowered_word_runs(text)
    return F.array_distinct(F.transform(runs, fold_case)) if unicode_case else runs


def _hash_table(worded: DataFrame, slots: int, entry: list[str]) -> Column:
    """Terms in an array of ``slots`` lists, each term in the list that the hash of its first word names."""
    filled = worded.groupBy(_slot(F.col("first"), slots).alias("id")).agg(F.collect_list(F.struct(*entry)).alias("terms"))
    lists = worded.sparkSession.range(slots).join(filled, "id", "left").select("id", F.coalesce(
        "terms", F.array().cast(filled.schema["terms"].dataType)).alias("terms"))
    return lists.agg(F.transform(F.sort_array(F.collect_list(F.struct("id", F.struct("terms").alias("s")))),
                                 lambda x: x["s"]["terms"])).scalar()


def _slot(word: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(slots))


def _candidates(tokens: Column, keep: Callable[[Column], Column], table: Column, slots: int, wordless: Column) -> Column:
    """Sorted candidate terms of one row: those found by its tokens, and all without word characters."""
    by_token = F.flatten(F.transform(tokens, lambda t: F.filter(
        F.get(table, _slot(t, slots).cast("int")), lambda d: d["first"] == t)))
    return F.array_sort(F.filter(F.concat(by_token, wordless), keep))


def slots_for(terms: DataFrame, strategy: str, max_broadcast_terms: int) -> int:
    """Lists of the hash table (a power of two, one for each term about), or 0 for the shuffle plan."""
    n = 0 if strategy == "shuffle" else terms.count()
    if strategy == "shuffle" or (strategy == "auto" and n > max_broadcast_terms):
        return 0
    return 1 << n.bit_length()


def mask_texts(df: DataFrame, terms: DataFrame, text: str = "text", seq: str | None = "seq",
               out: str | None = None, strategy: str = "auto",
               max_broadcast_terms: int = MAX_BROADCAST_TERMS, count_hits: bool = False,
               scope: str | None = None, unicode_case: bool = False, fields: tuple[str, ...] = (),
               applies: Callable[[Column], Column] | None = None,
               watch: Callable[[Column], Column] | None = None) -> DataFrame:
    """Mask column ``text`` of ``df`` with ``terms`` (word, since).

    With ``seq`` set, a term applies to a row only when ``since <= seq``
    (the dictionary as of that row); with ``seq=None`` every term applies.
    The result goes to ``out`` (default: ``text`` itself).  With
    ``count_hits`` a column ``hits`` (array of word, since, ``fields``, matches ``n``) is
    added, one element per term that matches.  With ``scope`` naming a column
    present in both ``df`` and ``terms``, a term only reaches rows of its own
    scope.  A null ``since`` makes a term apply regardless of ``seq``.  With
    ``unicode_case`` the case of all letters is ignored, not of ASCII ones only.

    ``applies`` is a further condition on a term, given as a struct that also
    has the columns ``fields`` of ``terms``, and the row.  With ``count_hits``,
    ``watch`` names terms in the same way that do not apply, but whose matches
    are counted in their turn without being replaced.
    """
    out = out or text

    def in_force(d: Column) -> Column:
        cond = d["since"].isNull() | (d["since"] <= F.col(seq)) if seq else F.lit(True)
        if scope:
            cond = cond & (d["scope"] == F.col(scope).cast("string"))
        return cond & applies(d) if applies else cond

    def keep(d: Column) -> Column:
        return in_force(d) | watch(d) if watch else in_force(d)

    df, cands = with_candidates(df, terms, text, keep, strategy, max_broadcast_terms, scope, unicode_case, fields)
    if count_hits:
        noted = {c: terms.schema[c].dataType.simpleString() for c in ("word", "since", *fields)}
        res = _fold_counting(F.col(text), cands, noted, unicode_case, in_force if watch else None)
        df = df.withColumn("_m", res).withColumn(out, F.col("_m.t")).withColumn("hits", F.col("_m.h")).drop("_m")
    else:
        df = df.withColumn(out, fold(F.col(text), cands, unicode_case))
    return df.drop(*CANDIDATE_COLUMNS)


#: What :func:`with_candidates` adds to the rows for its result.
CANDIDATE_COLUMNS = ("_cands", "_table", "_wordless")


def with_candidates(df: DataFrame, terms: DataFrame, text: str, keep: Callable[[Column], Column], strategy: str = "auto",
                    max_broadcast_terms: int = MAX_BROADCAST_TERMS, scope: str | None = None, unicode_case: bool = False,
                    fields: tuple[str, ...] = ()) -> tuple[DataFrame, Column]:
    """``df`` with helper columns, and the sorted array of each row's candidate terms that pass ``keep``."""
    tab = term_table(terms, scope, unicode_case, fields)
    slots = slots_for(tab, strategy, max_broadcast_terms)
    entry = [*_TERM_FIELDS, *fields]
    if not slots:
        return _shuffle_candidates(df, tab, text, keep, entry, unicode_case)
    table = _hash_table(tab.filter(F.col("first").isNotNull()), slots, entry)
    wordless = tab.filter(F.col("first").isNull()).agg(F.collect_list(F.struct(*entry))).scalar()
    # Subqueries may not sit inside higher-order functions; bind them to columns first.
    df = df.withColumn("_table", table).withColumn("_wordless", wordless)
    return df, _candidates(_tokens(F.col(text), unicode_case), keep, F.col("_table"), slots, F.col("_wordless"))


def _shuffle_candidates(df: DataFrame, tab: DataFrame, text: str, keep: Callable[[Column], Column],
                        entry: list[str], unicode_case: bool):
    """Candidate terms per row by an equi-join over the distinct texts; returns (df with `_cands`, column).

    A term is found through its first run of word characters, and one without
    word characters through its first character.  Masking may put a ``*`` where
    there was none, so that character counts as present in every text.
    """
    keyed = tab.withColumn("_key", F.coalesce("first", F.substring("word", 1, 1)))
    texts = df.select(F.col(text).alias("_t")).where("_t is not null").distinct()
    marks = F.regexp_extract_all("_t", F.lit(r"(?U)\W"), F.lit(0))
    tokens = F.array_distinct(F.concat(_tokens(F.col("_t"), unicode_case), marks, F.array(F.lit(MASK[0]))))
    per_text = (texts.select("_t", F.explode(tokens).alias("_key")).join(keyed, "_key")
                .groupBy("_t").agg(F.collect_list(F.struct(*entry)).alias("_c")))
    joined = df.join(per_text, F.col(text) == F.col("_t"), "left").drop("_t")
    own = F.coalesce(F.col("_c"), F.array().cast(per_text.schema["_c"].dataType))
    return joined.withColumn("_cands", F.array_sort(F.array_distinct(F.filter(own, keep)))).drop("_c"), F.col("_cands")


def mask_term(df: DataFrame, term: str, text: str = "text", normalize: bool = True) -> DataFrame:
    """Mask one literal term in column ``text``.

    With ``normalize`` the term is first trimmed and lower-cased as banned
    words are.  The pattern is a constant expression, so the optimizer folds
    it to a literal and each task compiles it once.
    """
    lit = F.lit(term)
    if normalize:
        lit = F.lower(strip_edge_controls(lit))
    return df.withColumn(text, F.regexp_replace(F.col(text), term_pattern(lit), F.lit(MASK)))


def dictionary_asof(messages: DataFrame, terms: DataFrame,
                    max_broadcast_terms: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """Per message: number of terms in force at its seq and the latest since among them.

    While the dictionary holds at most ``max_broadcast_terms`` terms (counted
    while planning), its sorted since values travel with the plan as a scalar
    subquery and each row finds its place among them by halving.  Beyond that, the growth
    timeline (running term count per distinct since) is as-of joined to the
    messages by sampled seq ranges.
    """
    n = terms.count()
    if n <= max_broadcast_terms:
        sinces = terms.agg(F.array_sort(F.collect_list("since"))).scalar()
        # halving steps: the terms before ``low`` are in force, those from ``high`` on are not
        start = F.struct(F.lit(0).alias("low"), F.lit(n).alias("high"))

        def halve(s: Column, _: Column) -> Column:
            middle = F.floor((s["low"] + s["high"]) / 2).cast("int")
            known = F.get(F.col("_sinces"), middle) <= F.col("seq")
            open_range = s["low"] < s["high"]
            return F.struct(F.when(open_range & known, middle + 1).otherwise(s["low"]).alias("low"),
                            F.when(open_range & ~known, middle).otherwise(s["high"]).alias("high"))

        steps = F.sequence(F.lit(1), F.lit(max(1, n.bit_length())))
        found = messages.select("seq").withColumn("_sinces", sinces).withColumn("_n", F.aggregate(steps, start, halve)["low"])
        return found.select("seq", F.col("_n").cast("bigint").alias("terms_in_force"),
                            F.get("_sinces", F.col("_n") - 1).alias("version"))
    timeline = dictionary_growth(terms).select("since", "terms_in_force", F.col("since").alias("version"))
    found = asof_last(messages.select("seq"), timeline, "seq", "since", ["terms_in_force", "version"])
    return found.select("seq", F.coalesce("terms_in_force", F.lit(0)).cast("bigint").alias("terms_in_force"),
                        "version")
