"""Quality rules: a threshold table compiled into one projection of text measures.

``measured`` adds what the rules look at, ``judged`` compiles a table of
limits into one condition per rule.  Everything is a built-in expression, so
a corpus is judged in a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskware.llm.tables import BLANKS

WINDOW = 5
SYMBOLS = "#*$%&|<>"
# What may stand around a word without being part of it.
MARKS = ".,;:!?\"'()[]{}*_-–—…«»‹›“”„‘’‚¿¡"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "that", "is", "was", "for", "with", "on", "be", "it", "are",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "auf", "für", "ist", "nicht", "ein", "im",
    "le", "la", "les", "et", "des", "en", "un", "une", "du", "que", "dans", "est", "pour", "qui", "sur",
    "el", "los", "las", "y", "de", "se", "del", "por", "con", "no", "una", "su", "para", "es", "al",
)


@dataclass(frozen=True)
class Rule:
    """Keep a text while ``measure`` lies between ``least`` and ``most`` (either may be open).

    Texts of fewer than ``words`` words are too short for the measure and pass.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    words: int = 0


# Limits on ratios only: no text fails for its length beyond the ten-word base rule.  Below fifty
# words a single word is more than the least share of stop words, so their absence says nothing.
RULES = (
    Rule("word_length", "word_chars / n_words", least=2.0, most=15.0),
    Rule("symbols", "n_symbols / n_words", most=0.25),
    Rule("stop_words", "n_stop_words / n_words", least=0.02, words=50),
    Rule("repeated_lines", "dup_line_chars / line_chars", most=0.3),
)


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur more than once, each word counted once."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # One-element arrays bind the sorted list to a name, so that it is built once and not per element.
    starts = F.transform(F.array(placed), lambda s: F.array_sort(F.transform(
        F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])),
        lambda x: x["i"])))[0]
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, p: F.struct((acc["n"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("n"), p.alias("last")),
        lambda acc: acc["n"])
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(0)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``measures`` of counts over each whole text.

    A NULL text counts as empty: every measure is 0.  ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier line),
    ``line_chars`` and ``dup_line_chars`` (code points in both),
    ``n_stop_words`` (whatever punctuation stands around them) and
    ``n_repeat_words`` (words inside five-word windows that occur twice or
    more).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, BLANKS), "")
    split = docs.withColumn("_words", words).withColumn(
        "_lines", F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    w = F.col("_words")
    windows = F.slice(
        F.transform(w, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, WINDOW)))),
        F.lit(1), F.greatest(F.size(w) - (WINDOW - 1), F.lit(0)))
    hashed = split.withColumn("_windows", windows)
    line_chars = F.length(F.array_join("_lines", ""))
    measures = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(body, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        line_chars.cast("long").alias("line_chars"),
        (line_chars - F.length(F.array_join(F.array_distinct("_lines"), ""))).cast("long").alias("dup_line_chars"),
        F.size(F.filter("_words", lambda x: F.btrim(F.lower(x), F.lit(MARKS)).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        _repeated_words(F.col("_windows")).cast("long").alias("n_repeat_words"),
    )
    # A generated row keeps later filters from pulling these expressions apart and repeating them.
    own = [F.col(f"`{c}`") for c in docs.columns if c != "measures"]
    return hashed.select(*own, F.explode(F.array(measures)).alias("measures"))


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``measures``, ``base_failed``, ``failed_rules`` and ``kept``.

    A text fails the base when it has fewer than ten words or more than a
    fifth of its words stand in repeated windows; such texts are never kept
    and are not held against the other rules.
    """
    m = F.col("measures")
    base = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    failures = []
    for rule in rules:
        top, bottom = (m[name.strip()] for name in rule.measure.split("/"))
        value = top / F.nullif(bottom, F.lit(0))
        inside = F.lit(True)
        if rule.least is not None:
            inside = inside & (value >= rule.least)
        if rule.most is not None:
            inside = inside & (value <= rule.most)
        failures.append(F.when(~inside & (m["n_words"] >= rule.words), F.lit(rule.name)))
    return (measured(docs, text)
            .withColumn("base_failed", base)
            .withColumn("failed_rules", F.when(F.col("base_failed"), F.array().cast("array<string>"))
                        .otherwise(F.array_compact(F.array(*failures))))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))
