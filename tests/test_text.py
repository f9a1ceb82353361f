"""Text cleaning: hand-worked cases, brute-force Python models, join fallback."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from newsloom.functions import text as tf
from newsloom.operators.cleaning import TextCleaner
from newsloom.operators.lexicons import parse_abbreviations

from murmur import term_bucket_value


def _lexicons(spark):
    abbr = spark.createDataFrame(
        [(1, "u\t\t\t\tyou"), (2, "b r b\t\tbe right back, soon"), (3, ""),
         (4, "no tab here"), (5, "gov\tgovernment"), (6, "gov\t\t\tgovernments"),
         (7, "U\tYou"), (8, "pls\t\t\tplease")],
        "line_no long, line string")
    emoji = spark.createDataFrame(
        [(1, ":/", "Unsure, doubtful", "emoticon"), (2, ":)", "Smile, glad", "emoticon"),
         (3, ":))", "Very glad: grin", "emoticon"), (4, "\U0001F680", ":rocket ship:", "emoji")],
        "entry_no long, symbol string, name string, kind string")
    verbs = spark.createDataFrame(
        [("buy", "buy", "lemma"), ("show", "show", "lemma"), ("be", "be", "lemma"),
         ("saw", "saw", "lemma"), ("see", "see", "lemma"), ("try", "try", "lemma"),
         ("was", "be", "exception"), ("saw", "see", "exception"), ("tried", "try", "exception")],
        "word string, lemma string, kind string")
    return abbr, emoji, verbs


def test_abbreviation_lexicon_rules(spark):
    abbr, _, _ = _lexicons(spark)
    got = {r["abbr"]: (r["expansion"], r["line_no"]) for r in parse_abbreviations(abbr).collect()}
    assert got["brb"] == ("berightback", 2)
    assert got["gov"] == ("governments", 6)
    assert got["u"] == ("you", 1) and got["U"] == ("You", 7)
    assert "notabhere" not in got and "" not in got


def test_clean_examples(spark):
    abbr, emoji, verbs = _lexicons(spark)
    cleaner = TextCleaner(abbr, emoji, verbs)
    rows = [(1, "Leopard 1A5 tanks"), (2, "it’s BEFORE the City-wide vote"),
            (3, "Café für"), (4, "2023 !!!"), (5, None), (6, "")]
    df = spark.createDataFrame(rows, "id long, t string")
    got = {r["id"]: r["tokens"] for r in cleaner.clean(df, "t", key="id").collect()}
    assert got[1] == ["leopard", "tanks"]
    assert got[2] == ["city", "wide", "vote"]
    assert got[3] == ["caf", "f", "r"]
    assert got[4] == [] and got[5] == [] and got[6] == []


def test_single_steps(spark):
    abbr, emoji, verbs = _lexicons(spark)
    cleaner = TextCleaner(abbr, emoji, verbs)
    df = spark.createDataFrame([(1, "u U u, pls\tb4"), (2, "go http://x :)ok"),
                                (3, None)], "id long, t string")
    words = {r["id"]: r["o"] for r in cleaner.expand_abbreviations(df, "t", "o", "id").collect()}
    assert words[1] == "you You u, please b4"
    assert words[3] is None
    emo = {r["id"]: r["o"] for r in cleaner.replace_emoji(df, "t", "o").collect()}
    assert emo[2] == "go httpUnsure_doubtful/x Smile_gladok"
    toks = spark.createDataFrame([(1, ["buying", "showed", "was", "zzz", "saw", "tried"])],
                                 "id long, toks array<string>")
    lem = cleaner.lemmatize(toks, "toks", "o", "id").first()["o"]
    assert lem == ["buy", "show", "be", "zzz", "saw", "try"]


def test_join_fallback_matches_inline(spark, sf0001):
    inline = TextCleaner.from_tables(spark, sf0001)
    joined = TextCleaner.from_tables(spark, sf0001, inline_limit=0)
    assert joined.lexicons is None
    labeled = spark.read.parquet(f"{sf0001}/labeled_news.parquet")
    a = {r["tag_id"]: r["tokens"] for r in
         inline.clean(labeled, "description", key="tag_id").select("tag_id", "tokens").collect()}
    b = {r["tag_id"]: r["tokens"] for r in
         joined.clean(labeled, "description", key="tag_id").select("tag_id", "tokens").collect()}
    assert a == b


def _py_digits(s):
    return "".join(c for c in s if not c.isdigit())


def _py_tokens(s):
    return re.findall(r"[A-Za-z0-9_]+", s.lower())


text_strategy = st.text(
    alphabet=st.sampled_from(list("aZ9_ -,.\t\n  ²①½٣éKKİ!'")),
    max_size=30)


@settings(max_examples=60, deadline=None)
@given(st.lists(text_strategy, min_size=1, max_size=8))
def test_digits_words_tokens_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, t string")
    out = df.select("id", tf.strip_digits(F.col("t")).alias("d"),
                    tf.split_words(F.col("t")).alias("w"),
                    tf.tokenize(F.col("t")).alias("k")).collect()
    for r in out:
        t = texts[r["id"]]
        assert r["d"] == _py_digits(t)
        assert r["w"] == t.split()
        assert r["k"] == _py_tokens(t)


def test_hash_buckets_match_hashing_tf(spark):
    terms = ["a", "ab", "abc", "abcd", "abcde", "café", "\U0001F680", "newsroom", ""]
    htf = HashingTF(numFeatures=262144)
    for t in terms:
        assert term_bucket_value(t, 262144) == htf.indexOf(t)
    assert all(0 <= term_bucket_value(t, 97) < 97 for t in terms)


def test_stop_words_list():
    words = tf.english_stop_words()
    assert len(words) == 181
    assert {"the", "before", "it", "s"} <= set(words)


def test_emoji_whole_words_leaves_links_alone(spark):
    abbr, emoji, verbs = _lexicons(spark)
    rows = [(1, "see http://x.example :/ now"), (2, ":) :)) ok:)"), (3, None),
            (4, "lift-off \U0001F680  \U0001F680!"), (5, "")]
    df = spark.createDataFrame(rows, "id long, text string")
    plain = {r["id"]: r["out"] for r in
             TextCleaner(abbr, emoji, verbs).replace_emoji(df, "text", "out").collect()}
    whole = {r["id"]: r["out"] for r in
             TextCleaner(abbr, emoji, verbs, emoji_whole_words=True)
             .replace_emoji(df, "text", "out").collect()}
    # the default replaces inside the link, as a substring replace does
    assert plain[1] == "see httpUnsure_doubtful/x.example Unsure_doubtful now"
    assert whole[1] == "see http://x.example Unsure_doubtful now"
    assert whole[2] == "Smile_glad Very_glad_grin ok:)"
    assert whole[3] is None and plain[3] is None
    assert whole[4] == "lift-off rocket_ship \U0001F680!"
    assert whole[5] == ""


@pytest.mark.parametrize("whole_words", [False, True])
def test_one_pass_cleaning_equals_the_single_steps(spark, whole_words):
    abbr, emoji, verbs = _lexicons(spark)
    # Made-up texts with odd white space, digits of other scripts, letters that change in lower case, and symbols.
    texts = [None, "", "  \x1f ", "He was running late :) brb", "B١² Kelvin İstanbul:/x :) Going", "a\x85b​c went_1"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    cleaner = TextCleaner(abbr, emoji, verbs, emoji_whole_words=whole_words)
    steps = cleaner.expand_abbreviations(cleaner.strip_digits(df, "text", "a"), "a", "b")
    steps = cleaner.lemmatize(cleaner.tokenize(cleaner.replace_emoji(steps, "b", "c"), "c", "d"), "d", "e")
    expected = {r["id"]: r["f"] for r in cleaner.remove_stopwords(steps, "e", "f").collect()}
    cleaned = cleaner.clean(df, "text")
    assert {r["id"]: r["tokens"] for r in cleaned.collect()} == expected
    assert "ArrowEvalPython" in cleaned._jdf.queryExecution().executedPlan().toString()


def test_one_pass_over_a_text_drops_stop_words_and_all_digits(spark):
    # Made-up texts: with and without ASCII only, with other digits, abbreviations and emoticons.
    texts = ["The 3 cats were 42running pls", "THE \u0663caf\u00e9 runs\u00b2 pls :) and", "it is what it is", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    tokens = tf.lemmas_of_text(F.col("text"), {"pls": "please"}, [(":)", "Happy")], ["run", "Be"], {"were": ["Be"]},
                               stop_words=["the", "and", "be", "It", "is", "what"])
    got = {r["id"]: r["t"] for r in rows.select("id", tokens.alias("t")).collect()}
    assert got == {0: ["cats", "running", "please"], 1: ["caf", "run", "please", "happy"], 2: [], 3: [], 4: []}


def test_words_that_recur_are_cleaned_once_unless_symbols_span_words(spark, monkeypatch):
    functions = []
    monkeypatch.setattr(F, "arrow_udf", lambda function, _: functions.append(function) or (lambda text: text))
    for symbol in (":)", ") :"):
        tf.lemmas_of_text(F.col("text"), {"pls": "please"}, [(symbol, " Happy ")], [], {})

    class Counted(dict):
        lookups = 0

        def get(self, key, default=None):
            self.lookups += 1
            return super().get(key, default)

    counted = Counted({"pls": "please"})
    tf.lemmas_of_text(F.col("text"), counted, [(":)", " Happy ")], [], {})
    texts = pa.array([b"go pls:) :go", b"go pls:) :go", None])
    apart, spanning, cached = [next(f(iter([texts]))).to_pylist() for f in functions]
    assert apart == cached == [["go", "pls", "happy", "go"]] * 2 + [[]]
    assert spanning == [["go", "pls", "happy", "go"]] * 2 + [[]]
    assert counted.lookups == 3
