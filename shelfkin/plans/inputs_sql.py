"""DuckDB SQL fragments shared by the reference queries. They favour readability over performance."""

from __future__ import annotations

WHITE_SPACE = r"\t-\r\x1c-\x20\x{85}\p{Z}"
MODEL_METADATA_COLUMNS = (
    "1 AS model_version, TIMESTAMPTZ '2022-04-01 11:00:00+00' AS inference_timestamp"
)

# MLlib's English stop words.
SPARK_STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers herself
    it its itself they them their theirs themselves what which who whom this that these those am is are was were be
    been being have has had having do does did doing a an the and but if or because as until while of at by for with
    about against between into through during before after above below to from up down in out on off over under
    again further then once here there when where why how all any both each few more most other some such no nor not
    only own same so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd
    he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't
    weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot
    could here's how's let's ought that's there's what's when's where's who's why's would
""".split()


def normalize_text(expr: str, keep_spaces: bool = True) -> str:
    expr = (
        f"regexp_replace(replace({expr}, chr(10), ''), '<[^>]*>|&quot|&nbsp', '', 'g')"
    )
    expr = rf"regexp_replace({expr}, '[A-Za-z0-9./?:@_=#-]+\.[A-Za-z]{{2}}[A-Za-z0-9./?:@_=#&-]*', '', 'g')"
    expr = rf"regexp_replace({expr}, '[^A-Za-z\x{{4e00}}-\x{{9fff}}\p{{Nd}}{WHITE_SPACE}^+().?]', ' ', 'g')"
    if not keep_spaces:
        return f"lower(regexp_replace({expr}, '[{WHITE_SPACE}]', '', 'g'))"
    expr = f"regexp_replace({expr}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"
    return f"lower(regexp_replace({expr}, '[{WHITE_SPACE}]{{2,}}', ' ', 'g'))"


def with_tokens(source: str) -> str:
    """Tokenize the ``text`` column into ``tokens``, removing stop words."""
    return f"""
    SELECT texts.*, list_filter(string_split({normalize_text("text")}, ' '), lambda t: NOT list_contains(stops, t)) AS tokens
    FROM ({source}) texts, (SELECT coalesce(list(stopword) FILTER (stopword NOTNULL), []) AS stops FROM stop_words)"""


def with_ascii_words(source: str) -> str:
    """Add ``words`` (the ASCII words in ``text``) and ``tokens`` (those words minus MLlib's stop words)."""
    stop_words = f"string_split($${' '.join(SPARK_STOP_WORDS)}$$, ' ')"
    return f"""
    SELECT *, list_filter(words, lambda w: NOT list_contains({stop_words}, w)) AS tokens
    FROM (SELECT *, regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[a-z0-9_]+') AS words
          FROM ({source}))"""


def mean_vectors(
    source: str, fallback_word: str = "NULL", divisor: str = "known_tokens"
) -> str:
    """Add ``known_tokens`` and the mean-pooled ``vector`` to ``(id, tokens)`` rows."""
    return f"""
    WITH texts AS MATERIALIZED ({source}),
    sums AS (
        SELECT id, any_value(known) AS known_tokens, list(total ORDER BY place) AS total
        FROM (SELECT id, place, count(*) AS known, sum(value::DOUBLE) AS total
              FROM (SELECT id, unnest(vector) AS value, generate_subscripts(vector, 1) AS place
                    FROM (SELECT id, unnest(tokens) AS word FROM texts) JOIN word_vectors USING (word))
              GROUP BY ALL)
        GROUP BY id)
    SELECT texts.*, coalesce(sums.known_tokens, 0)::INT AS known_tokens,
           coalesce(list_transform(total, lambda x: x / {divisor}),
                    (SELECT vector::DOUBLE[] FROM word_vectors WHERE word = {fallback_word}),
                    list_resize([]::DOUBLE[], 100, 0)) AS vector
    FROM texts LEFT JOIN sums USING (id)"""


def text_vectors(source: str) -> str:
    return mean_vectors(with_tokens(source), "'unk'")


def term_counts(source: str, longest: int = 1) -> str:
    """Count the n-grams in ``(id, text)`` rows, returning ``(id, term, weight)``."""
    ngrams = " || ".join(
        f"list_transform(range(1, len(terms) + {2 - n}), lambda i: array_to_string(terms[i : i + {n - 1}], ' '))"
        for n in range(1, longest + 1)
    )
    return rf"""
    SELECT id, term, count(*) AS weight
    FROM (SELECT id, unnest({ngrams}) AS term
          FROM (SELECT id, regexp_extract_all(array_to_string(tokens, ' '), '[\pL\p{{Nd}}]+') AS terms
                FROM ({with_tokens(source)})))
    GROUP BY ALL"""


def tfidf(
    source: str, longest: int = 1, min_doc_freq: int = 1, fitted_on: str = "true"
) -> str:
    """Compute TF-IDF ``(id, term, weight)`` from ``(id, text)`` rows, fitting IDF on those matching ``fitted_on``."""
    return f"""
    WITH corpus AS MATERIALIZED ({source}),
    counts AS MATERIALIZED ({term_counts("FROM corpus", longest)}),
    idf AS (
        SELECT term, ln((1 + (SELECT count(*) FROM corpus WHERE {fitted_on})) / (1 + count(*))) + 1 AS idf
        FROM counts JOIN corpus USING (id) WHERE {fitted_on} GROUP BY term HAVING count(*) >= {min_doc_freq})
    SELECT id, term, weight * idf / sqrt(sum((weight * idf) ** 2) OVER (PARTITION BY id)) AS weight
    FROM counts JOIN idf USING (term)"""


def norm(vector: str) -> str:
    return f"sqrt(list_dot_product({vector}::DOUBLE[], {vector}::DOUBLE[]))"


def with_unit_vector(source: str) -> str:
    """L2-normalize the ``vector`` column and add its original norm as ``norm``."""
    return f"""
    SELECT * REPLACE (list_transform(vector::DOUBLE[], lambda x: x / if(norm > 0, norm, 1)) AS vector)
    FROM (SELECT *, {norm("vector")} AS norm FROM ({source}))"""


def cosine(left: str = "a.vector", right: str = "b.vector") -> str:
    dot_product = f"list_dot_product({left}::DOUBLE[], {right}::DOUBLE[])"
    return f"round(coalesce({dot_product} / nullif({norm(left)} * {norm(right)}, 0), 0), 6)"


def top_k_matches(
    pairs: str, limit: int, condition: str = "true", direction: str = "DESC"
) -> str:
    """Rank the ``(query_id, match_id, score)`` rows matching ``condition`` and keep the top ``limit`` per query."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score {direction}, match_id)::INT AS match_rank
    FROM ({pairs}) WHERE {condition} QUALIFY match_rank <= {limit}"""


def nearest_neighbours(source: str, limit: int, condition: str = "true") -> str:
    """Find the nearest neighbours of each ``(id, vector)`` row by cosine similarity."""
    pairs = f"""
    WITH items AS MATERIALIZED ({source})
    SELECT a.id AS query_id, b.id AS match_id, {cosine()} AS score
    FROM items a JOIN items b ON a.id <> b.id AND len(a.vector) = len(b.vector)"""
    return top_k_matches(pairs, limit, condition)


LISTINGS = (
    "SELECT listing_id AS id, body AS text, batch_no FROM listings WHERE body NOTNULL"
)
CATEGORIES = "SELECT category_id AS id, category_text AS text FROM category_texts WHERE category_text NOTNULL"
SEARCHES = "SELECT DISTINCT query_id AS id, query_text AS text FROM search_queries WHERE query_text NOTNULL"

COMPLETE_LINES = r"""
    SELECT *, if(regexp_full_match(invoice_date, '\d\d?/\d\d?/\d\d ([01]?\d|2[0-3]):\d\d'),
                 try_strptime(regexp_replace(invoice_date, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M'),
                 NULL) AT TIME ZONE 'UTC' AS purchased_at
    FROM (FROM invoice_lines WHERE COLUMNS(*) IS NOT NULL)"""


def latest_descriptions(condition: str = "true") -> str:
    """Select ``(id, line_id, text)`` from each product's latest complete invoice line matching ``condition``."""
    return f"""
    SELECT stock_code AS id, max(line_id) AS line_id, arg_max(description, line_id) AS text
    FROM ({COMPLETE_LINES}) WHERE {condition} GROUP BY stock_code"""


PRODUCTS = with_tokens(latest_descriptions())
PRODUCT_VECTORS = mean_vectors(PRODUCTS)
