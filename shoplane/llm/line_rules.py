"""Quality rules for documents, judged line by line, with built-in functions only.

Lines that are mostly symbols, shouting, navigation or boilerplate are removed
first; a document is rejected when too much of its text goes with them, or when
it is too short or repeats itself.  Clean lines are kept as they are.

Every measure is a column expression over one row, so a run is a single scan
without a shuffle.  Null and empty texts have no words and are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[ \t\n\x0B\f\r]"
_SYMBOL = r"[#*$%&|<>]"
_MARK = r"[\p{S}#*%&\\]"

#: Several marks in a row, or one that ends a word; not those of amounts such as 5%.
_MARKED = rf"{_MARK}{{2,}}|(?<=[^\s\p{{N}}]){_MARK}(?=\s|$)"
_CAPITALS = r"(?<!\p{L})\p{Lu}[\p{Lu}\p{M}]++(?!\p{L})"
_SEPARATOR = r"(?:^|(?<=\s))[|/\\<>»›·•→~–—-]+(?=\s|$)"

#: Quotes and an end mark belong to any line, however short.
_USUAL_MARKS = 3
#: Fewer words in capitals may be a heading or a name.
_SHOUTED_WORDS = 4

#: Lines that say nothing about a document's subject.
BOILERPLATE = (
    r"(?i)^\W*(all rights reserved|cookie policy|privacy policy|terms of (use|service)|accept (all )?cookies"
    r"|click here|read more|subscribe|sign (in|up)|log ?in|share (this|on)|skip to (main )?content|javascript|lorem ipsum)\b"
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds: shares of a line's words (``symbol``, also of its characters, ``shout``, ``navigation``), then of a document's text."""

    symbol_share: float = 0.3
    shout_share: float = 0.5
    navigation_share: float = 0.25
    boilerplate_words: int = 12
    lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE + "+"), "")


def repeated_window_words(tokens: Column, size: int = 3) -> Column:
    """How many words lie in a window of ``size`` words that occurs at least twice in the text."""

    def covered(grams: Column) -> Column:
        entries = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            def place(e: Column, j: Column) -> Column:
                before, after = F.get(s, j - 1)["h"], F.get(s, j + 1)["h"]
                return F.when(before.eqNullSafe(e["h"]) | after.eqNullSafe(e["h"]), e["i"])

            return F.sort_array(F.array_compact(F.transform(s, place)))

        def total(at: Column) -> Column:
            reach = F.transform(at, lambda p, j: F.least(F.lit(size), F.coalesce(F.get(at, j + 1) - p, F.lit(size))))
            return F.aggregate(reach, F.lit(0).cast("bigint"), lambda a, b: a + b)

        found = bound(bound(entries, repeated), total)
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("bigint")).otherwise(found)

    def grams(t: Column) -> Column:
        def window(w: Column, i: Column) -> Column:
            return F.xxhash64(w, *(F.get(t, i + k) for k in range(1, size)))

        return F.slice(F.transform(t, window), 1, F.greatest(F.size(t) - (size - 1), F.lit(0)))

    return bound(bound(tokens, grams), covered)


def _share(line: Column, pattern: str, of: Column) -> Column:
    return F.regexp_count(line, F.lit(pattern)) / F.greatest(of, F.lit(1))


def line_fails(line: Column, rules: LineRules) -> Column:
    """Whether a line is symbol noise, shouting, navigation or boilerplate."""
    n = F.regexp_count(line, F.lit(r"[^ \t\n\x0B\f\r]+"))

    def judged(n: Column) -> Column:
        # A single dash or slash also stands in sentences.
        separated = line.rlike("[|>»·•]") | (F.regexp_count(line, F.lit(_SEPARATOR)) >= 2)
        navigation = (n >= 4) & (_share(line, _SEPARATOR, n) >= rules.navigation_share) & separated
        visible = F.length(F.translate(line, " \t\r", ""))
        marks = F.regexp_count(line, F.lit(r"[\p{P}\p{S}]")) - _USUAL_MARKS
        noise = (marks > 0) & (marks >= rules.symbol_share * visible) | line.rlike(_MARK) & (_share(line, _MARKED, n) >= rules.symbol_share)
        capitals = F.regexp_count(line, F.lit(_CAPITALS))
        shouting = line.rlike(r"\p{Lu}{2}") & (capitals >= _SHOUTED_WORDS) & (capitals >= rules.shout_share * n)
        shouting |= line.rlike("!!") & (_share(line, r"\p{Lu}[^\p{Ll}\s]*!{2,}", n) >= rules.shout_share)
        boilerplate = (n <= rules.boilerplate_words) & line.rlike(BOILERPLATE)
        return navigation | noise | shouting | boilerplate

    return bound(n, judged)


def apply_line_rules(df: DataFrame, text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Add the measures, ``clean_text`` and the verdict ``kept`` to every row; all columns of ``df`` stay.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``kept``, ``clean_text`` (null for a null text).  Columns of ``df`` with these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))

    def counted(t: Column) -> Column:
        return F.struct(
            F.size(t).cast("bigint").alias("n_words"),
            F.length(F.array_join(t, "")).cast("bigint").alias("word_chars"),
            repeated_window_words(t).alias("n_repeat_words"),
        )

    def deduplicated(rows: Column) -> Column:
        return (F.size(rows) - F.size(F.array_distinct(rows))).cast("bigint")

    good = F.filter(F.split(F.col(text_col), "\n"), lambda x: ~line_fails(x, rules))
    measured = df.withColumns(
        {
            "_words": bound(words(F.col(text_col)), counted),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)).cast("bigint"),
            "n_dup_lines": bound(lines, deduplicated),
            "clean_text": F.array_join(good, "\n"),
        }
    )
    n, repeats = F.col("_words.n_words"), F.col("_words.n_repeat_words")
    failed = (n < rules.min_words) | (100 * repeats > rules.max_repeat_percent * n)
    left = F.length(F.coalesce("clean_text", F.lit("")))
    return measured.withColumns(
        {
            "n_words": n,
            "word_chars": F.col("_words.word_chars"),
            "n_repeat_words": repeats,
            "base_failed": failed,
            "kept": ~failed & (left >= (1 - rules.lost_share) * F.length(text)),
        }
    ).drop("_words")
