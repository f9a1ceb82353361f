"""Column expressions for text cleaning.

Each function maps a string (or token array) column to a new column.  The
single steps run inside the JVM.  ``lemmas_of_text`` runs the steps from raw text
to lemmas in one pass over Arrow batches, which costs a small part of the single
steps' time.  The lexicon-driven steps take small lexicons that
were collected after a size check and are inlined as literals; see
``newsloom.operators.cleaning`` for the table-join form used beyond that size.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _char_ranges(predicate) -> list[tuple[int, int]]:
    ranges: list[tuple[int, int]] = []
    for cp in range(sys.maxunicode + 1):
        if predicate(chr(cp)):
            if ranges and ranges[-1][1] == cp - 1:
                ranges[-1] = (ranges[-1][0], cp)
            else:
                ranges.append((cp, cp))
    return ranges


def _regex_class(ranges: list[tuple[int, int]]) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


# Digits are the characters whose Unicode numeric type is Decimal or Digit:
# decimal digits of every script, superscripts and circled numbers.  The class
# is derived from that rule over the whole code space, not listed by hand.
DIGIT_CLASS = _regex_class(_char_ranges(str.isdigit))

# White space that separates words: Unicode space separators and control white
# space, including U+001C to U+001F (information separators).
WHITESPACE_CLASS = (
    "[\\t\\n\\x{B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# A token is a maximal run of ASCII letters, ASCII digits and underscore.
TOKEN_PATTERN = "[A-Za-z0-9_]+"


def empty_tokens() -> Column:
    return F.array().cast("array<string>")


def strip_digits(text: Column) -> Column:
    """Deletes every digit character, leaving nothing in its place."""
    return F.regexp_replace(text, DIGIT_CLASS, "")


def split_words(text: Column) -> Column:
    """Words of ``text``: split at runs of white space, no empty words."""
    return F.filter(F.split(text, WHITESPACE_CLASS + "+"), lambda w: w != F.lit(""))


def tokenize(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-cased tokens in order; null or empty text gives an empty list."""
    found = F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)
    return F.coalesce(found, empty_tokens())


# Keys in one of the small maps of a lookup, about.
KEYS_PER_MAP = 8


def lookup(listed: dict[str, str]) -> Callable[[Column], Column]:
    """A function from a string column to the value listed for it, or null.

    A map literal compares its keys one after the other.  Here they are dealt into
    many small maps by their CRC-32, so a lookup costs the same for any number of
    keys.  Each map is written as one string, which the optimiser reads once.
    """
    text = "".join([*listed, *listed.values()])
    free = (chr(c) for c in range(0xE000, 0xF900) if chr(c) not in text)
    between, inside = next(free), next(free)
    maps: list[list[str]] = [[] for _ in range(max(1, len(listed) // KEYS_PER_MAP))]
    for key, value in listed.items():
        maps[zlib.crc32(key.encode("utf-8")) % len(maps)].append(key + inside + value)
    table = F.array(*[F.str_to_map(F.lit(between.join(m)), F.lit(between), F.lit(inside)) for m in maps])
    return lambda word: F.try_element_at(F.get(table, (F.crc32(word.cast("binary")) % len(maps)).cast("int")), word)


def replace_words(text: Column, keys: list[str], values: list[str]) -> Column:
    """Replaces whole words found in ``keys``; words are rejoined with one space.

    Null text stays null.  Lookup is exact (case and punctuation count) and
    single-pass: replacements are not looked up again.
    """
    if not keys:
        return F.when(text.isNotNull(), F.array_join(split_words(text), " "))
    listed = lookup(dict(zip(keys, values)))
    mapped = F.transform(split_words(text), lambda w: F.coalesce(listed(w), w))
    return F.when(text.isNotNull(), F.array_join(mapped, " "))


def replace_sequence(text: Column, symbols: list[str], names: list[str]) -> Column:
    """Applies ``replace(symbol, name)`` for each pair, in order, to ``text``."""
    if not symbols:
        return text
    pairs = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(n).alias("n"))
                      for s, n in zip(symbols, names)])
    starts = sorted({ord(s[0]) for s in symbols if s})

    def replaced(value: Column) -> Column:
        # Where no symbol begins none is replaced, and no name can bring in another one.
        return F.when(value.rlike(_regex_class([(c, c) for c in starts])), F.aggregate(
            pairs, value, lambda acc, e: F.replace(acc, e["s"], e["n"]))).otherwise(value)

    # The one-element array binds the text, so the steps before this one run once.
    return F.get(F.transform(F.array(text), replaced), 0) if starts else text


# Suffix rewrites tried, in order, on a word without listed exceptions.
VERB_SUFFIX_RULES = [("s", ""), ("ies", "y"), ("es", "e"), ("es", ""), ("ed", "e"),
                     ("ed", ""), ("ing", "e"), ("ing", "")]


def suffix_candidates(word: Column) -> Column:
    """Base-form candidates of ``word`` by the suffix rules, in rule order."""
    cands = [
        F.when(word.endswith(suffix),
               F.concat(word.substr(F.lit(1), F.length(word) - len(suffix)), F.lit(repl)))
        for suffix, repl in VERB_SUFFIX_RULES
    ]
    return F.filter(F.array(*cands), lambda c: c.isNotNull())


def lemmatize(tokens: Column, verbs: list[str], exceptions: dict[str, list[str]]) -> Column:
    """Maps each token to its shortest known verb candidate, else leaves it.

    Candidates: the token, then its exception lemmas if it has any, otherwise
    its suffix rewrites.  Ties in length go to the earliest candidate.
    """
    if not verbs:
        return tokens
    is_verb = lookup(dict.fromkeys(verbs, ""))
    exception = lookup({word: "\x1f".join(lemmas) for word, lemmas in exceptions.items()})

    def one(t: Column) -> Column:
        listed = F.split(exception(t), "\x1f")
        others = F.coalesce(listed, suffix_candidates(t))
        cands = F.concat(F.array(t), others)

        # One pass: keep the shortest known candidate so far (strictly
        # shorter replaces it, so ties stay with the earliest).
        def step(best: Column, c: Column) -> Column:
            known = is_verb(c).isNotNull()
            shorter = best.isNull() | (F.length(c) < F.length(best))
            return F.when(known & shorter, c).otherwise(best)

        return F.coalesce(F.aggregate(cands, F.lit(None).cast("string"), step), t)

    return F.transform(tokens, one)


# Distinct words, and distinct tokens, whose lemmas a Python worker remembers.
REMEMBERED_TOKENS = 50_000


@lru_cache(1)
def digit_characters() -> dict[int, None]:
    """Every digit character's code, as ``str.translate`` takes characters to delete."""
    return dict.fromkeys(c for c in range(sys.maxunicode + 1) if chr(c).isdigit())


def lemmas_of_text(text: Column, abbreviations: dict[str, str], emoji: list[tuple[str, str]], verbs: list[str],
                   exceptions: dict[str, list[str]], emoji_whole_words: bool = False,
                   stop_words: Iterable[str] = ()) -> Column:
    """``text`` after digits, abbreviations, emoji, tokens and lemmas, as the single steps give it one after the other.

    ``emoji`` has the symbols and their names in the order of replacement.
    Lemmas that are ``stop_words``, in any case, are left out.
    """
    known = frozenset(verbs)
    dropped = frozenset(word.lower() for word in stop_words)
    digits = digit_characters()
    symbol_names: dict[str, str] = {}
    for symbol, name in emoji:
        symbol_names.setdefault(symbol, name)
    starts = "".join(sorted({re.escape(symbol[0]) for symbol, _ in emoji if symbol}))
    # Only a symbol with white space in it can reach over several words. Without one, each word gives
    # its lemmas whatever stands beside it, so they are worked out once for a word that recurs.
    across_words = not emoji_whole_words and any(re.search(r"\s", symbol) for symbol, _ in emoji)

    def kept_lemma(token: str) -> str | None:
        others = exceptions.get(token) or [token[:len(token) - len(suffix)] + end
                                           for suffix, end in VERB_SUFFIX_RULES if token.endswith(suffix)]
        lemma = min((c for c in [token, *others] if c in known), key=len, default=token)
        return None if lemma.lower() in dropped else lemma

    def lemmas(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        symbol_start = re.compile(f"[{starts}]") if starts else None
        tokens_of = re.compile(TOKEN_PATTERN).findall
        lemma_of = lru_cache(REMEMBERED_TOKENS)(kept_lemma)

        def lemmas_of_words(*words: str) -> list[str]:
            value = " ".join([abbreviations.get(w, w) for w in words])
            if emoji_whole_words:
                value = " ".join([symbol_names.get(w, w) for w in value.split()])
            elif symbol_start and symbol_start.search(value):
                for symbol, name in emoji:
                    if symbol:
                        value = value.replace(symbol, name)
            return [lemma for lemma in map(lemma_of, tokens_of(value.lower())) if lemma is not None]

        lemmas_of_word = lru_cache(REMEMBERED_TOKENS)(lemmas_of_words)

        def clean(raw: bytes | None) -> list[str]:
            if raw is None:
                return []
            # Bytes lose their digits much faster than characters do.
            plain = (raw.translate(None, b"0123456789").decode("ascii") if raw.isascii()
                     else raw.decode("utf-8", "replace").translate(digits))
            # str.split() splits at the characters of WHITESPACE_CLASS.
            words = plain.split()
            return lemmas_of_words(*words) if across_words else list(chain.from_iterable(map(lemmas_of_word, words)))

        for batch in batches:
            yield pa.array([clean(raw) for raw in batch.to_pylist()], pa.list_(pa.string()))

    return F.arrow_udf(lemmas, "array<string>")(text.cast("binary"))


# The English stop words of Spark's StopWordsRemover.
ENGLISH_STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
she her hers herself it its itself they them their theirs themselves what which who whom
this that these those am is are was were be been being have has had having do does did doing
a an the and but if or because as until while of at by for with about against between into
through during before after above below to from up down in out on off over under again
further then once here there when where why how all any both each few more most other some
such no nor not only own same so than too very s t can will just don should now i'll you'll
he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're
they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't
doesn't didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's
how's let's ought that's there's what's when's where's who's why's would
"""


def english_stop_words() -> tuple[str, ...]:
    """The English stop words, in the order Spark lists them."""
    return tuple(ENGLISH_STOP_WORDS.split())
