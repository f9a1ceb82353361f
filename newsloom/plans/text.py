"""Text-cleaning jobs: each cleaning step alone, the full chain, feature tables.

The single-step jobs run one step over the labelled descriptions so each can
be checked on its own.  ``clean_labeled_corpus`` and ``clean_catalogue_titles``
run the whole chain once and store the tokens; training, tuning, topic
fitting and scoring read those stored tables instead of cleaning again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions import text as tf
from newsloom.operators import features as feat
from newsloom.operators.cleaning import TextCleaner, remove_stop_words
from newsloom.operators.lexicons import parse_abbreviations
from newsloom.session import Workspace, spread_for_cpu, table_state
from newsloom.sources.tables import read_table, table_path

LABELED_TOKENS = "labeled_tokens"
CATALOGUE_TOKENS = "catalogue_tokens"


def _labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_news")


def load_abbreviation_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The abbreviation lexicon parsed into ``(abbr, expansion, line_no)``."""
    return parse_abbreviations(read_table(spark, data_dir, "abbreviations"))


ABBREVIATION_LEXICON_SQL = r"""
WITH c AS (SELECT line_no, replace(replace(line, chr(9)||chr(9)||chr(9), chr(9)),
                                   chr(9)||chr(9), chr(9)) AS line
           FROM abbreviations),
p AS (SELECT line_no, replace(split_part(line, chr(9), 1), ' ', '') AS abbr,
             split_part(replace(split_part(line, chr(9), 2), ' ', ''), ',', 1) AS expansion
      FROM c WHERE strpos(line, chr(9)) > 0)
SELECT abbr, arg_max(expansion, line_no) AS expansion, max(line_no) AS line_no
FROM p GROUP BY abbr
"""


def strip_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled descriptions with every digit character deleted."""
    return _labeled(spark, data_dir).select(
        "tag_id", tf.strip_digits(F.col("description")).alias("text"))


STRIP_DIGITS_SQL = (
    "SELECT tag_id, regexp_replace(description, '" + tf.DIGIT_CLASS + "', '', 'g') AS text "
    "FROM labeled_news"
)


def expand_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled descriptions with whole-word abbreviations expanded."""
    cleaner = TextCleaner.from_tables(spark, data_dir)
    out = cleaner.expand_abbreviations(_labeled(spark, data_dir), "description", "text",
                                       key="tag_id")
    return out.select("tag_id", "text")


_WORDS_SQL = ("list_filter(regexp_split_to_array({col}, '" + tf.WHITESPACE_CLASS
              + "+'), lambda x: x <> '')")

EXPANDED_ABBREVIATIONS_SQL = f"""
WITH lex AS ({ABBREVIATION_LEXICON_SQL}),
w AS (SELECT tag_id, unnest({_WORDS_SQL.replace("{col}", "description")}) AS word,
             generate_subscripts({_WORDS_SQL.replace("{col}", "description")}, 1) AS pos
      FROM labeled_news WHERE description IS NOT NULL),
m AS (SELECT w.tag_id, string_agg(coalesce(lex.expansion, w.word), ' ' ORDER BY w.pos) AS text
      FROM w LEFT JOIN lex ON lex.abbr = w.word GROUP BY w.tag_id)
SELECT n.tag_id, CASE WHEN n.description IS NULL THEN NULL ELSE coalesce(m.text, '') END AS text
FROM labeled_news n LEFT JOIN m ON m.tag_id = n.tag_id
"""


def replace_emoji(spark: SparkSession, data_dir: str, whole_words: bool = False) -> DataFrame:
    """Labelled descriptions with emoticons and emoji replaced by their names.

    By default a symbol is replaced wherever it occurs; ``whole_words`` limits
    it to whole words, so emoticons inside links and other words stay.
    """
    cleaner = TextCleaner.from_tables(spark, data_dir, emoji_whole_words=whole_words)
    return cleaner.replace_emoji(_labeled(spark, data_dir), "description", "text") \
        .select("tag_id", "text")


EMOJI_REPLACED_SQL = f"""
WITH RECURSIVE e AS (
  SELECT row_number() OVER (ORDER BY entry_no) AS i, symbol,
         array_to_string({_WORDS_SQL.replace("{col}", "regexp_replace(name, '[,:]', '', 'g')")}, '_')
           AS replacement
  FROM emoji_lexicon),
r(tag_id, i, text) AS (
  SELECT tag_id, 0, description FROM labeled_news
  UNION ALL
  SELECT r.tag_id, r.i + 1, replace(r.text, e.symbol, e.replacement)
  FROM r JOIN e ON e.i = r.i + 1)
SELECT tag_id, text FROM r WHERE i = (SELECT count(*) FROM e)
"""


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled descriptions split into lower-case word tokens."""
    return _labeled(spark, data_dir).select(
        "tag_id", tf.tokenize(F.col("description")).alias("tokens"))


TOKENIZE_SQL = """
SELECT tag_id, coalesce(regexp_extract_all(lower(description), '[A-Za-z0-9_]+'),
                        CAST([] AS VARCHAR[])) AS tokens
FROM labeled_news
"""


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the labelled descriptions mapped to their verb base forms."""
    cleaner = TextCleaner.from_tables(spark, data_dir)
    toks = _labeled(spark, data_dir).select(
        "tag_id", tf.tokenize(F.col("description")).alias("_tokens"))
    return cleaner.lemmatize(toks, "_tokens", "tokens", key="tag_id").select("tag_id", "tokens")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the labelled descriptions without English stop words."""
    toks = _labeled(spark, data_dir).select(
        "tag_id", tf.tokenize(F.col("description")).alias("_tokens"))
    return remove_stop_words(toks, "_tokens", "tokens").select("tag_id", "tokens")


REMOVE_STOPWORDS_SQL = (
    "SELECT tag_id, list_filter(coalesce(regexp_extract_all(lower(description), "
    "'[A-Za-z0-9_]+'), CAST([] AS VARCHAR[])), lambda x: NOT list_contains(["
    + ", ".join("'" + w.replace("'", "''") + "'" for w in tf.english_stop_words())
    + "], lower(x))) AS tokens FROM labeled_news"
)


def _labeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_for_cpu(_labeled(spark, data_dir)).where(F.col("category").isNotNull())


def build_labeled_tokens(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    cleaner = TextCleaner.from_tables(spark, data_dir)
    rows = _labeled_rows(spark, data_dir) if rows is None else rows
    return cleaner.clean(rows, "description", "tokens", key="tag_id") \
        .select("tag_id", "category", "tokens", "split")


def build_catalogue_tokens(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    cleaner = TextCleaner.from_tables(spark, data_dir)
    rows = spread_for_cpu(read_table(spark, data_dir, "posts")) if rows is None else rows
    return cleaner.clean(rows, "descriptions", "tokens", key="id") \
        .select("id", "category", "tokens")


def labeled_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cleaned labelled corpus; rows added since it was stored are cleaned now."""
    return Workspace(spark, data_dir).extended(
        LABELED_TOKENS, _labeled_rows(spark, data_dir), ["tag_id"],
        lambda rows: build_labeled_tokens(spark, data_dir, rows),
        table_state(spark, table_path(data_dir, "labeled_news")))


def catalogue_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cleaned catalogue titles; posts added since they were stored are cleaned now."""
    return Workspace(spark, data_dir).extended(
        CATALOGUE_TOKENS, spread_for_cpu(read_table(spark, data_dir, "posts")), ["id"],
        lambda rows: build_catalogue_tokens(spark, data_dir, rows), table_state(spark, table_path(data_dir, "posts")))


def clean_labeled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every labelled description once and store the token table."""
    ws = Workspace(spark, data_dir)
    stored = ws.write(build_labeled_tokens(spark, data_dir), LABELED_TOKENS)
    return stored.select("tag_id", "category", "tokens")


def clean_catalogue_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every catalogue title once and store the token table."""
    ws = Workspace(spark, data_dir)
    return ws.write(build_catalogue_tokens(spark, data_dir), CATALOGUE_TOKENS)


def term_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag-of-words rows ``(id, category, term, n)`` of the cleaned titles."""
    return feat.term_counts(catalogue_tokens(spark, data_dir), "id", ["category"]) \
        .select("id", "category", "term", "n")


def category_vocabularies(spark: SparkSession, data_dir: str,
                          vocab_size: int = feat.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Each category's vocabulary with frequency-ordered indices."""
    counts = feat.term_counts(catalogue_tokens(spark, data_dir), "id", ["category"])
    return feat.vocabulary(counts, "category", "id", vocab_size)


def hashed_term_counts(spark: SparkSession, data_dir: str,
                       num_features: int = feat.DEFAULT_NUM_FEATURES) -> DataFrame:
    """Hashed term counts ``(tag_id, bucket, n)`` of the cleaned labelled corpus."""
    return feat.hashed_counts(labeled_tokens(spark, data_dir), "tag_id", num_features)


def tfidf_weights(spark: SparkSession, data_dir: str,
                  num_features: int = feat.DEFAULT_NUM_FEATURES,
                  min_doc_freq: int = feat.DEFAULT_MIN_DOC_FREQ) -> DataFrame:
    """TF-IDF weights of the hashed labelled term counts."""
    tokens = labeled_tokens(spark, data_dir)
    n_docs = tokens.count()
    hashed = feat.hashed_counts(tokens, "tag_id", num_features)
    return feat.tfidf(hashed, "tag_id", n_docs, min_doc_freq)
