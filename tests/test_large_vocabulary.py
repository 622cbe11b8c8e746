import pytest

from shelfkin.operators.terms import tfidf_matrix
from shelfkin.runtime import BROADCAST_BYTES, TASK_ROWS, create_local_dataframe
from tests.conftest import session_settings


@pytest.mark.parametrize("broadcast_bytes", ["0", "800"])
def test_tfidf_weights_are_normalized_without_window_sort(
    spark, capsys, broadcast_bytes
):
    docs = [
        (
            doc_id or None,
            [(f"t{term}", 1 + term % 3) for term in range(0, 200, doc_id + 1)],
        )
        for doc_id in range(30)
    ]
    corpus_df = create_local_dataframe(
        spark, docs, "id bigint, terms array<struct<term: string, count: int>>"
    )
    expected = {row[:2]: row[2] for row in tfidf_matrix(corpus_df, "id", 2).collect()}
    with session_settings(
        spark, {BROADCAST_BYTES.key: broadcast_bytes, TASK_ROWS.key: "50"}
    ):
        weights_df = tfidf_matrix(corpus_df, "id", 2)
        weights_df.explain()
        assert {row[:2]: row[2] for row in weights_df.collect()} == pytest.approx(
            expected, abs=1e-12
        )
    assert "Window" not in capsys.readouterr().out
