"""The six-step text cleaning shared by the classifier and the topic models.

Steps, in order, each on the previous step's result:

1. strip digit characters;
2. expand whole-word abbreviations;
3. replace emoticons and emoji by their names (anywhere in the text, as a
   plain substring replace; with ``emoji_whole_words`` only where the symbol
   is a whole word, so that ``:/`` leaves ``http://`` alone);
4. tokenize into lower-case ASCII word tokens;
5. map each token to its verb base form;
6. drop English stop words (case-insensitive), keeping order and repeats.

The raw text is never overwritten; the tokens land in a new column, once.
With lexicons small enough to inline (the usual case) all steps are one pass
over each text (``functions.text.lemmas_of_text``).  Larger lexicons switch steps
2 and 5 to joins against lexicon tables (``posexplode``, join, ordered
regroup per row), which needs a unique row key.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions import text as tf
from newsloom.operators.lexicons import (INLINE_LIMIT, Lexicons, LexiconTooLarge,
                                         emoji_replacements, load_lexicons,
                                         parse_abbreviations)
from newsloom.sources.tables import read_table

EMOJI_INLINE_LIMIT = 20000


def remove_stop_words(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Drops Spark's default English stop words, ignoring case."""
    remover = StopWordsRemover(inputCol=input_col, outputCol=output_col,
                               stopWords=list(tf.english_stop_words()), caseSensitive=False)
    return remover.transform(df)


class TextCleaner:
    """Cleans a text column into tokens with the lexicons of one data set."""

    def __init__(self, abbreviations: DataFrame, emoji: DataFrame, verb_forms: DataFrame,
                 inline_limit: int = INLINE_LIMIT, emoji_whole_words: bool = False):
        self.abbreviations = abbreviations
        self.emoji = emoji
        self.verb_forms = verb_forms
        self.inline_limit = inline_limit
        self.emoji_whole_words = emoji_whole_words
        self._lexicons: Lexicons | None = None
        self._inline: bool | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, **kw) -> "TextCleaner":
        return cls(read_table(spark, data_dir, "abbreviations"),
                   read_table(spark, data_dir, "emoji_lexicon"),
                   read_table(spark, data_dir, "verb_forms"), **kw)

    @property
    def lexicons(self) -> Lexicons | None:
        """The collected lexicons, or None when they are too large to inline."""
        if self._inline is None:
            try:
                self._lexicons = load_lexicons(self.abbreviations, self.emoji,
                                               self.verb_forms, self.inline_limit)
                self._inline = True
            except LexiconTooLarge:
                self._inline = False
        return self._lexicons if self._inline else None

    def _emoji_pairs(self) -> tuple[list[str], list[str]]:
        lex = self.lexicons
        if lex is not None:
            return list(lex.emoji_symbols), list(lex.emoji_names)
        rows = emoji_replacements(self.emoji).limit(EMOJI_INLINE_LIMIT + 1).collect()
        if len(rows) > EMOJI_INLINE_LIMIT:
            raise LexiconTooLarge(f"emoji lexicon has more than {EMOJI_INLINE_LIMIT} rows")
        rows = sorted(rows, key=lambda r: r["entry_no"])
        return [r["symbol"] for r in rows], [r["replacement"] for r in rows]

    # Single steps -------------------------------------------------------

    def strip_digits(self, df: DataFrame, text_col: str, out: str) -> DataFrame:
        return df.withColumn(out, tf.strip_digits(F.col(text_col)))

    def expand_abbreviations(self, df: DataFrame, text_col: str, out: str,
                             key: str | None = None) -> DataFrame:
        lex = self.lexicons
        if lex is not None:
            return df.withColumn(out, tf.replace_words(F.col(text_col), list(lex.abbr_keys),
                                                       list(lex.abbr_values)))
        table = parse_abbreviations(self.abbreviations).select(
            F.col("abbr").alias("_from"), F.col("expansion").alias("_to"))
        words = df.select(key, F.posexplode(tf.split_words(F.col(text_col))).alias("_pos", "_w"))
        return self._regroup(df, words, table, key, text_col, out, joined=True)

    def _emoji_step(self, text: Column, symbols: list[str], names: list[str]) -> Column:
        if not self.emoji_whole_words:
            return tf.replace_sequence(text, symbols, names)
        # A word equal to a symbol takes the name of the symbol's first entry;
        # words are rejoined with one space, as in abbreviation expansion.
        first: dict[str, str] = {}
        for symbol, name in zip(symbols, names):
            first.setdefault(symbol, name)
        return tf.replace_words(text, list(first), list(first.values()))

    def replace_emoji(self, df: DataFrame, text_col: str, out: str) -> DataFrame:
        symbols, names = self._emoji_pairs()
        return df.withColumn(out, self._emoji_step(F.col(text_col), symbols, names))

    def tokenize(self, df: DataFrame, text_col: str, out: str) -> DataFrame:
        return df.withColumn(out, tf.tokenize(F.col(text_col)))

    def lemmatize(self, df: DataFrame, tokens_col: str, out: str,
                  key: str | None = None) -> DataFrame:
        lex = self.lexicons
        if lex is not None:
            return df.withColumn(out, tf.lemmatize(F.col(tokens_col), list(lex.verbs),
                                                   lex.exception_map))
        toks = df.select(key, F.posexplode(tokens_col).alias("_pos", "_w"))
        table = self.lemma_table(toks.select(F.col("_w").alias("token")).distinct())
        return self._regroup(df, toks, table, key, tokens_col, out, joined=False)

    def remove_stopwords(self, df: DataFrame, tokens_col: str, out: str) -> DataFrame:
        return remove_stop_words(df, tokens_col, out)

    # The whole chain ----------------------------------------------------

    def clean(self, df: DataFrame, text_col: str, out: str = "tokens",
              key: str | None = None) -> DataFrame:
        """Adds ``out``: the cleaned tokens of ``text_col`` (raw text untouched)."""
        if self.lexicons is not None:
            lex = self.lexicons
            return df.withColumn(out, tf.lemmas_of_text(
                F.col(text_col), dict(zip(lex.abbr_keys, lex.abbr_values)),
                list(zip(lex.emoji_symbols, lex.emoji_names)), list(lex.verbs), lex.exception_map,
                self.emoji_whole_words, tf.english_stop_words()))
        if key is None:
            raise ValueError("a unique row key is needed to clean with large lexicons")
        staged = self.strip_digits(df, text_col, "_t1")
        staged = self.expand_abbreviations(staged, "_t1", "_t2", key)
        staged = self.replace_emoji(staged, "_t2", "_t3")
        staged = self.tokenize(staged, "_t3", "_t4")
        staged = self.lemmatize(staged, "_t4", "_lemmas", key).drop("_t1", "_t2", "_t3", "_t4")
        return remove_stop_words(staged, "_lemmas", out).drop("_lemmas")

    # Join forms for large lexicons ---------------------------------------

    def lemma_table(self, tokens: DataFrame) -> DataFrame:
        """``(_from, _to)`` for each distinct token: its verb base form."""
        verbs = (self.verb_forms.where(F.col("kind") == "lemma")
                 .select(F.col("word").alias("cand")).distinct())
        exc = (self.verb_forms.where(F.col("kind") == "exception")
               .select(F.col("word").alias("token"), F.col("lemma").alias("cand")).distinct())
        own = tokens.select("token", F.col("token").alias("cand"), F.lit(0).alias("_o"),
                            F.lit("").alias("_tie"))
        listed = (tokens.join(exc, "token")
                  .select("token", "cand", F.lit(1).alias("_o"), F.col("cand").alias("_tie")))
        rules = (tokens.join(exc.select("token").distinct(), "token", "left_anti")
                 .select("token", F.posexplode(tf.suffix_candidates(F.col("token")))
                         .alias("_r", "cand"))
                 .select("token", "cand", (F.col("_r") + 2).alias("_o"), F.lit("").alias("_tie")))
        cands = own.unionByName(listed).unionByName(rules).join(verbs, "cand", "left_semi")
        best = cands.groupBy("token").agg(F.min_by("cand", F.struct(
            F.length("cand"), F.col("_o"), F.col("_tie"))).alias("_to"))
        return (tokens.join(best, "token", "left")
                .select(F.col("token").alias("_from"), F.coalesce("_to", "token").alias("_to")))

    @staticmethod
    def _regroup(df: DataFrame, parts: DataFrame, table: DataFrame, key: str, in_col: str,
                 out: str, joined: bool) -> DataFrame:
        mapped = (parts.join(table, parts["_w"] == table["_from"], "left")
                  .select(key, "_pos", F.coalesce("_to", "_w").alias("_v")))
        grouped = mapped.groupBy(key).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_v"))),
                        lambda s: s["_v"]).alias("_mapped"))
        result = df.join(grouped, key, "left")
        if joined:
            value = F.when(F.col(in_col).isNotNull(),
                           F.coalesce(F.array_join("_mapped", " "), F.lit("")))
        else:
            value = F.coalesce("_mapped", tf.empty_tokens())
        return result.withColumn(out, value).drop("_mapped")
