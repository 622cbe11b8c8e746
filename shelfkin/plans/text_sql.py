"""DuckDB reference SQL for the text queries."""

from shelfkin.plans.inputs_sql import (
    LISTINGS,
    normalize_text,
    term_counts,
    tfidf,
    with_ascii_words,
    with_tokens,
)

_ALL_LISTINGS = "SELECT listing_id, body AS text FROM listings"
_DOCUMENTS = "SELECT doc_id AS id, text FROM documents WHERE text NOTNULL"

CLEAN_TEXT = f"SELECT listing_id, {normalize_text('body')} AS cleaned FROM listings"

CLEAN_WEB_PAGES = f"""
    SELECT page_id, {normalize_text("html")} AS cleaned, {normalize_text("html", keep_spaces=False)} AS compact FROM pages"""

PREPROCESS_TEXT = f"""
    SELECT listing_id, string_split({normalize_text("text")}, ' ') AS all_tokens, tokens,
           list_filter(tokens, lambda t: t NOT IN ('small', 'large', 'mini')) AS filtered_tokens,
           if(tokens = [], '', array_to_string(tokens, ' ')) AS joined
    FROM ({with_tokens(_ALL_LISTINGS)})"""

REGEX_WORD_TOKENS = f"""
    SELECT listing_id, words AS text_token, tokens AS text_sw_removed FROM ({with_ascii_words(_ALL_LISTINGS)})"""

BAG_OF_WORDS = f"""
    SELECT id AS listing_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, weight AS term_count
    FROM ({term_counts(LISTINGS)})"""

NGRAM_COUNTS = f"""
    SELECT id AS listing_id, term AS ngram, weight AS ngram_count, count(*) OVER (PARTITION BY term) AS doc_freq
    FROM ({term_counts(LISTINGS, longest=3)}) QUALIFY doc_freq >= 2"""

TFIDF_WEIGHTS = f"SELECT id AS listing_id, term, weight FROM ({tfidf(LISTINGS)})"

DOCUMENT_NGRAM_TFIDF = f"""
    SELECT id AS doc_id, term AS ngram, weight FROM ({tfidf(_DOCUMENTS, longest=2, min_doc_freq=5)})"""
