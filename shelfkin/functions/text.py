"""Text cleaning, tokenization, and term and n-gram extraction. All functions return null for null text."""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfkin.functions.binding import let

# Character classes and patterns for text cleaning. Whitespace is Unicode whitespace plus the four ASCII separators.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
ALLOWED_CHARACTERS = r"a-zA-Z\u4e00-\u9fff\p{Nd}^+().?"
URL_CHARACTERS = r"a-zA-Z0-9./?:@_=#\-"
HTML_TAG_PATTERN = r"<[^>]*>"
HTML_ENTITY_PATTERN = r"&quot|&nbsp"

_WHITE_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x10000))))

# The only non-ASCII uppercase characters whose lowercase forms contain ASCII letters.
DOTTED_CAPITAL_I = "\u0130"
KELVIN_SIGN = "\u212a"


def strip_line_feeds(text: Column | str) -> Column:
    """Remove line feeds, concatenating the words on either side."""
    return F.replace(text, F.lit("\n"))


def strip_markup(text: Column | str) -> Column:
    """Remove HTML tags and the entity names ``&quot`` and ``&nbsp``. Text between tags is preserved."""
    # No tag can close after the last '>'. Skipping that suffix avoids quadratic time on text with many '<'.
    tail = F.substring_index(text, ">", -1)
    head = F.left(text, F.length(text) - F.length(tail))
    return F.concat(
        F.regexp_replace(head, f"{HTML_TAG_PATTERN}|{HTML_ENTITY_PATTERN}", ""),
        F.regexp_replace(tail, HTML_ENTITY_PATTERN, ""),
    )


def strip_urls(text: Column | str) -> Column:
    """Remove runs of URL characters that contain a dot followed by two letters: URLs, email addresses, ``a.bc``."""
    # Anchoring at the start of a run finds the same matches and keeps matching linear on long runs.
    run_start = f"(?<![{URL_CHARACTERS}])"
    return F.regexp_replace(
        text, rf"{run_start}[{URL_CHARACTERS}]+\.[a-zA-Z]{{2}}[{URL_CHARACTERS}&]*", ""
    )


def replace_symbols_with_spaces(text: Column | str) -> Column:
    """Replace everything except ASCII letters, Chinese characters, digits, whitespace and ``^+().?`` with spaces."""
    return F.regexp_replace(text, f"[^{ALLOWED_CHARACTERS}{WHITE_SPACE}]", " ")


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse runs of two or more whitespace characters to one space. A single tab is preserved."""
    return F.btrim(
        F.regexp_replace(text, f"[{WHITE_SPACE}]{{2,}}", " "),
        F.lit(_WHITE_SPACE_CHARACTERS),
    )


def remove_whitespace(text: Column | str) -> Column:
    """Remove all whitespace, for languages written without spaces between words."""
    return F.regexp_replace(text, f"[{WHITE_SPACE}]+", "")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters. Unlike ``lower``, this is locale-independent and loads no case mapping tables."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def clean_text(text: Column | str, keep_spaces: bool = True) -> Column:
    """Remove line feeds, markup, URLs and symbols in that order, then normalize or remove whitespace and lowercase."""
    stripped = replace_symbols_with_spaces(
        strip_urls(strip_markup(strip_line_feeds(text)))
    )
    return lower_ascii(
        normalize_whitespace(stripped) if keep_spaces else remove_whitespace(stripped)
    )


def split_tokens(text: Column | str) -> Column:
    """Split on each space. An empty string produces one empty token."""
    return F.split(text, " ")


@lru_cache(maxsize=16)
def _cached_literals(words: frozenset[str]) -> list[Column]:
    """Return literal columns for ``words``. Cached because each takes several JVM calls and jobs reuse a few lists."""
    return [F.lit(word) for word in sorted(words)]


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Remove tokens that exactly match a stop word, preserving order and duplicates."""
    stop_word_literals = _cached_literals(frozenset(stop_words))
    return F.filter(tokens, lambda token: ~token.isin(stop_word_literals))


def join_tokens(tokens: Column | str, separator: str = " ") -> Column:
    return F.array_join(tokens, separator)


def tokenize(text: Column | str, stop_words: Iterable[str] = ()) -> Column:
    """Clean raw text, split it into tokens and remove stop words."""
    tokens = split_tokens(clean_text(text))
    return remove_stop_words(tokens, stop_words) if stop_words else tokens


def extract_ascii_words(text: Column | str) -> Column:
    """Extract runs of ASCII letters, digits and underscores from the lowercased text, without cleaning it."""
    lowered = F.replace(
        lower_ascii(text), F.lit(DOTTED_CAPITAL_I), F.lit(DOTTED_CAPITAL_I.lower())
    )
    lowered = F.replace(lowered, F.lit(KELVIN_SIGN), F.lit(KELVIN_SIGN.lower()))
    return F.regexp_extract_all(lowered, F.lit("[a-z0-9_]+"), 0)


def extract_terms(tokens: Column | str) -> Column:
    """Extract alphanumeric terms from a token array: ``['mug.', '2.75']`` becomes ``['mug', '2', '75']``."""
    return F.regexp_extract_all(
        join_tokens(tokens), F.lit(r"[a-z0-9\u4e00-\u9fff\p{L}\p{Nd}]+"), 0
    )


def ngrams(words: Column | str, min_n: int, max_n: int) -> Column:
    """Return all space-joined n-grams of ``min_n`` to ``max_n`` words, inclusive."""
    if not 1 <= min_n <= max_n:
        raise ValueError(f"Not a range of n-gram lengths: {min_n} to {max_n}")

    def build_ngrams(tokens: Column, n: int) -> Column:
        if n == 1:
            return tokens
        start_tokens = F.slice(
            tokens, 1, F.greatest(F.array_size(tokens) - (n - 1), F.lit(0))
        )
        return F.transform(
            start_tokens,
            lambda token, i: F.concat_ws(
                " ", token, *(tokens[i + offset] for offset in range(1, n))
            ),
        )

    return let(
        words,
        lambda tokens: F.concat(
            *(build_ngrams(tokens, n) for n in range(min_n, max_n + 1))
        ),
    )


def tally(words: Column | str) -> Column:
    """Compute per-row term frequencies without a shuffle, as an array of ``(term, count)`` sorted by term."""

    def find_run_ends(terms: Column) -> Column:
        ends = F.transform(
            terms, lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i + 1)), i + 1)
        )
        return F.array_compact(ends)

    def run_length_encode(terms: Column, ends: Column) -> Column:
        def build_entry(end: Column, i: Column) -> Column:
            start = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.struct(terms[end - 1].alias("term"), (end - start).alias("count"))

        return F.transform(ends, build_entry)

    return let(
        F.sort_array(words),
        lambda terms: let(
            find_run_ends(terms), lambda ends: run_length_encode(terms, ends)
        ),
    )
