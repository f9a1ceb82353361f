"""Lexicon tables used by text cleaning: abbreviations, emoji names, verb forms.

Each lexicon is parsed from its raw table with DataFrame expressions.  The
cleaning steps then need the parsed lexicon on every executor: when it is
small (checked by counting, see ``INLINE_LIMIT``) it is collected once and
inlined as a literal; beyond that the cleaning falls back to joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import split_words

# Largest lexicon (rows) inlined into expressions; larger ones are joined.
INLINE_LIMIT = 5000


def parse_abbreviations(lines: DataFrame) -> DataFrame:
    """Raw ``(line_no, line)`` rows to ``(abbr, expansion, line_no)``.

    Runs of three tabs, then of two, collapse to one tab (so one to four tabs
    separate the fields).  A line without a tab is skipped.  Spaces are
    removed from both fields and the expansion keeps the text before its
    first comma.  The last line of a repeated key wins.
    """
    collapsed = F.replace(F.replace(F.col("line"), F.lit("\t\t\t"), F.lit("\t")),
                          F.lit("\t\t"), F.lit("\t"))
    parsed = (lines.select("line_no", collapsed.alias("line"))
              .where(F.instr("line", "\t") > 0)
              .select("line_no",
                      F.replace(F.substring_index("line", "\t", 1), F.lit(" "), F.lit(""))
                      .alias("abbr"),
                      F.replace(F.get(F.split("line", "\t"), 1), F.lit(" "), F.lit(""))
                      .alias("_exp")))
    parsed = parsed.withColumn("expansion", F.substring_index("_exp", ",", 1))
    return (parsed.groupBy("abbr")
            .agg(F.max_by("expansion", "line_no").alias("expansion"),
                 F.max("line_no").alias("line_no")))


def emoji_replacements(lexicon: DataFrame) -> DataFrame:
    """``(entry_no, symbol, replacement)``: the name without commas and colons,
    its words joined by ``_``."""
    cleaned = F.regexp_replace("name", "[,:]", "")
    return lexicon.select("entry_no", "symbol",
                          F.array_join(split_words(cleaned), "_").alias("replacement"))


@dataclass(frozen=True)
class Lexicons:
    """Parsed lexicons, held as plain Python values for inlining."""

    abbr_keys: tuple[str, ...]
    abbr_values: tuple[str, ...]
    emoji_symbols: tuple[str, ...]
    emoji_names: tuple[str, ...]
    verbs: tuple[str, ...]
    exceptions: tuple[tuple[str, tuple[str, ...]], ...]

    @property
    def exception_map(self) -> dict[str, list[str]]:
        return {k: list(v) for k, v in self.exceptions}


class LexiconTooLarge(ValueError):
    """A lexicon has more rows than can be inlined into an expression."""


def _bounded_collect(df: DataFrame, what: str, limit: int = INLINE_LIMIT):
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LexiconTooLarge(f"{what} has more than {limit} rows")
    return rows


def load_lexicons(abbreviations: DataFrame, emoji: DataFrame, verb_forms: DataFrame,
                  limit: int = INLINE_LIMIT) -> Lexicons:
    """Parse and collect the three lexicons, each checked against ``limit``."""
    abbr = sorted(_bounded_collect(parse_abbreviations(abbreviations), "abbreviations", limit),
                  key=lambda r: r["abbr"])
    emo = sorted(_bounded_collect(emoji_replacements(emoji), "emoji lexicon", limit),
                 key=lambda r: r["entry_no"])
    verbs = _bounded_collect(
        verb_forms.where(F.col("kind") == "lemma").select("word").distinct(), "verbs", limit)
    exc_rows = _bounded_collect(
        verb_forms.where(F.col("kind") == "exception").groupBy("word")
        .agg(F.array_sort(F.collect_set("lemma")).alias("lemmas")), "verb exceptions", limit)
    return Lexicons(
        abbr_keys=tuple(r["abbr"] for r in abbr),
        abbr_values=tuple(r["expansion"] for r in abbr),
        emoji_symbols=tuple(r["symbol"] for r in emo),
        emoji_names=tuple(r["replacement"] for r in emo),
        verbs=tuple(sorted(r["word"] for r in verbs)),
        exceptions=tuple(sorted((r["word"], tuple(r["lemmas"])) for r in exc_rows)),
    )


__all__ = ["INLINE_LIMIT", "Lexicons", "LexiconTooLarge", "emoji_replacements",
           "load_lexicons", "parse_abbreviations"]
