"""Tests for the predefined corpus queries and pipeline on generated tables."""

import random
import zlib

import pytest
from shelfkin.llm import queries, queries_sql
from shelfkin.llm.pieces import decode
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import make_documents_df, tokenize

EXTRA_COLUMNS_SCHEMA = "lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def texts(tiny_dir):
    return dict(
        zip(
            *run_sql("SELECT doc_id, text FROM documents ORDER BY ALL", tiny_dir)
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.near_duplicate_documents,
            queries_sql.NEAR_DUPLICATE_DOCUMENTS_SQL,
            id="near duplicates",
        ),
        pytest.param(
            queries.exact_duplicate_documents,
            queries_sql.EXACT_DUPLICATE_DOCUMENTS_SQL,
            id="exact duplicates",
        ),
        pytest.param(
            queries.top_inner_products,
            queries_sql.TOP_INNER_PRODUCTS_SQL,
            id="top inner products",
        ),
    ],
)
def test_queries_match_reference_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), run_sql(sql, small_dir))


def test_source_mix_allocates_total_word_count(spark, tiny_dir, texts):
    rows = queries.source_mix(spark, tiny_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(tokenize(text)) for doc_id, text in texts.items()
    }
    total_words = sum(row.size for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        total_words
    )
    assert sum(row.taken for row in rows) == pytest.approx(total_words, rel=0.05)


def test_shards_report_size_and_checksum_per_document(spark, tiny_dir, texts):
    rows = collect_sorted_rows(queries.document_shards(spark, tiny_dir))
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert [row[:4] for row in rows] == expected
    assert sorted(slot * 16 + shard for *_, shard, slot, _ in rows) == list(
        range(len(texts))
    )


def test_every_page_gets_a_verdict_from_labelled_data(spark, tiny_dir):
    rows = queries.url_verdicts(spark, tiny_dir).collect()
    assert len(rows) == len(run_sql("FROM pages", tiny_dir))
    assert {row.verdict for row in rows} == {"allow", "block"} and len(
        {row.reputation for row in rows}
    ) > 5
