"""Quality rules for documents: a table of thresholds compiled into one projection.

``measures`` states the numbers that rules look at as built-in expressions and
``RULES`` the range that each must keep.  ``judge_quality`` turns both into one
projection without user functions, shuffles or joins.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words"]

#: Common function words of some languages.
STOP_WORDS = {language: words.split() for language, words in {
    "en": """
the of and to in a is that for it as was with be by on not he his are this at from or have an they which""",
    "de": """
der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach""",
    "fr": """
de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec ou son""",
    "es": """
de la que en el los las y del por con para una su al lo como más pero sus le ya o este sí porque esta entre cuando muy sin""",
}.items()}


class Range(NamedTuple):
    """A measure and the range, ends included, in which it keeps a document; None leaves an end open."""

    measure: str
    least: float | None
    most: float | None


#: Texts outside any of these ranges are rejected.
RULES = [
    Range("n_words", 50, None),
    Range("mean_word_length", 2, 20),
    Range("symbol_ratio", None, 0.2),
    Range("stop_word_ratio", 0.02, None),
    Range("dup_line_ratio", None, 0.5),
    Range("repeat_word_ratio", None, 0.5),
]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it.

    A column of an earlier projection gives no such promise: the optimizer may
    write its expression out wherever it is used, as when it moves a filter.
    """
    return F.transform(F.array(value), body)[0]


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Equal windows are neighbours once their 64-bit hashes are sorted, so the
    time grows with n log n in a text of n words.
    """
    hashed = F.transform(F.slice(words, F.lit(3), F.greatest(F.size(words) - 2, F.lit(0))), lambda third, i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), third).alias("hash"), i.alias("at")))
    repeated = lambda windows: F.filter(windows, lambda w, i: (
        w["hash"].eqNullSafe(F.get(windows, i - 1)["hash"]) | w["hash"].eqNullSafe(F.get(windows, i + 1)["hash"])))
    return let(F.sort_array(hashed), lambda windows: F.size(F.array_distinct(F.flatten(F.transform(
        repeated(windows), lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))))))


def _stop_words(words: Column, language: Column) -> Column:
    """How many words are stop words of the language; null if it has no list."""
    code = F.lower(F.regexp_extract(language, "^[A-Za-z]+", 0))
    found = F.lit(None)
    for name, listed in STOP_WORDS.items():
        found = F.when(code == name, F.size(F.filter(words, lambda w: F.lower(w).isin(listed)))).otherwise(found)
    return found


def measures(text: Column, language: Column) -> Column:
    """The counts and ratios that rules may name, as one struct.

    ``language`` holds codes such as ``en`` or ``en-GB``.
    """
    filled = lambda line: line.rlike(r"[^\x20\x09-\x0D]")

    def counts(body: Column, words: Column, lines: Column) -> Column:
        found = {
            "n_words": F.size(words), "word_chars": F.char_length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)), "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)), "n_repeat_words": _repeat_words(words),
            "n_stop_words": _stop_words(words, language)}
        return F.struct(*[value.cast("long").alias(name) for name, value in found.items()])

    def ratios(n: Column) -> Column:
        found = {
            "mean_word_length": ("word_chars", "n_words"), "symbol_ratio": ("n_symbols", "n_words"),
            "stop_word_ratio": ("n_stop_words", "n_words"), "dup_line_ratio": ("n_dup_lines", "n_lines"),
            "repeat_word_ratio": ("n_repeat_words", "n_words")}
        return F.struct(*[n[name].alias(name) for name in COUNTS], *[_ratio(n[a], n[b]).alias(name) for name, (a, b) in found.items()])

    return let(F.coalesce(text, F.lit("")), lambda body: let(
        F.array_remove(F.split(body, WORD_GAPS), ""), lambda words: let(
            F.filter(F.split(body, "\n"), filled), lambda lines: let(counts(body, words, lines), ratios))))


def fits(rules: list[Range], measured: Column) -> Column:
    """True where every measure lies in its range; one that is null fits any."""
    def test(m: Column) -> Column:
        kept = F.lit(True)
        for rule in rules:
            if rule.least is not None:
                kept = kept & F.coalesce(m[rule.measure] >= rule.least, F.lit(True))
            if rule.most is not None:
                kept = kept & F.coalesce(m[rule.measure] <= rule.most, F.lit(True))
        return kept

    return let(measured, test)


def language_of(docs: DataFrame, language: str = "lang") -> Column:
    """The column of languages, or nulls if ``docs`` has none."""
    return F.col(language) if language in docs.columns else F.lit(None).cast("string")


def judge_quality(docs: DataFrame, rules: list[Range] = RULES, text: str = "text", language: str = "lang") -> DataFrame:
    """``docs`` with ``measures``, a struct, and ``kept``; columns of those names are replaced.

    A null text counts as empty.  Texts without words have ratios of 0 and fail
    the least number of words.  Stop words are looked up in the list of the
    text's language.  If that is null, has no list or isn't given at all, the
    other rules decide.
    """
    return docs.withColumn("measures", measures(F.col(text), language_of(docs, language))).withColumn("kept", fits(rules, F.col("measures")))
