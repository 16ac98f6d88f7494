"""Column expressions for text: UTF-8 repair, trimming, lower-casing, term patterns.

Everything here builds JVM-side expressions; no row enters Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of word characters.  With the U flag Java's \w covers Unicode
# letters (alphabetic), marks, decimal digits, connector punctuation and the
# joiners, which is the same predicate the U-flagged \b of the mask uses.
WORD_RUN = r"(?U)\w+"

# Characters U+0000 to U+0020 at either end of a value.
# (\z is the very end; $ would also match before a closing line separator.)
EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# The replacement written over every banned-term match.
MASK = "***"


def repair_utf8(binary_col: Column) -> Column:
    """Binary payload to string; each invalid UTF-8 sequence becomes U+FFFD.

    Follows the Unicode maximal-subpart practice; null stays null and empty
    stays empty.
    """
    return F.make_valid_utf8(binary_col.cast("string"))


def strip_edge_controls(col: Column) -> Column:
    """Remove every character U+0000..U+0020 from both ends (U+00A0 is kept)."""
    return F.regexp_replace(col, F.lit(EDGE_CONTROLS), F.lit(""))


def normalize_id(col: Column) -> Column:
    """Trimmed, fully lower-cased form of a user id, for variant detection."""
    return F.lower(strip_edge_controls(col))


def quote_literal(col: Column) -> Column:
    r"""Regex literal for any string, as Java's Pattern.quote builds it.

    The text is wrapped in \Q...\E; an \E inside it closes the quote, emits a
    literal backslash-E and reopens it.
    """
    return F.concat(F.lit("\\Q"), F.replace(col, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def term_pattern(col: Column, unicode_case: bool = False) -> Column:
    """Whole-word literal match of a term, ignoring the case of ASCII letters or, if asked, of all letters.

    The U flag is scoped to the boundaries so that case folding stays
    ASCII-only by default while word boundaries are Unicode-aware.
    """
    return words_pattern(quote_literal(col), unicode_case)


def words_pattern(col: Column, unicode_case: bool = False) -> Column:
    """:func:`term_pattern` for a regular expression, such as several words with ``|`` between them."""
    return F.concat(F.lit("(?U:\\b)(?iu:" if unicode_case else "(?U:\\b)(?i:"), col, F.lit(")(?U:\\b)"))


def fold_case(col: Column) -> Column:
    """One spelling for all strings that a match without regard to Unicode case takes as equal."""
    return F.lower(F.upper(F.lower(F.translate(col, "\u0130", "i"))))


def first_word_run(col: Column) -> Column:
    """First maximal run of word characters of a term, null when it has none."""
    run = F.regexp_extract(col, WORD_RUN, 0)
    return F.when(run != "", run)


def lowered_word_runs(col: Column) -> Column:
    """Distinct lower-cased word runs of a text (null text gives an empty array)."""
    runs = F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(WORD_RUN), F.lit(0))
    return F.array_distinct(F.transform(runs, lambda t: F.lower(t)))
