"""Test line-level deduplication against hand-computed examples."""

import pytest

from claimloom.llm.line_dedup import drop_common_lines
from tests.llm.support import EDGE_CASE_TEXTS, make_dataframe


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("nothing_is_small")


@pytest.mark.usefixtures("either_join")
def test_keeps_common_lines_only_in_last_document(spark):
    rows = [
        (1, "Common\nown line\n\tCOMMON \r\néééé\npaired\npaired\n"),
        (2, "common\néééé\npaired\nÉtude"),
        (2, "common\néééé\npaired\nÉtude"),
        (2, "common"),
        (3, "common\néééé\nCommon\nétude"),
        (0, "étude\n common"),
        (None, "paired"),
    ]
    result_df = drop_common_lines(
        make_dataframe(spark, rows), min_documents=3, min_length=5
    )
    assert sorted(result_df.collect()) == [
        (0, rows[5][1], 2, 0),
        (1, "own line\néééé\npaired\npaired\n", 7, 2),
        (2, "", 1, 1),
        *[(2, "éééé\npaired\nÉtude", 4, 1)] * 2,
        (3, rows[4][1], 4, 0),
    ]


def test_preserves_edge_case_texts_and_avoids_python_udfs(spark, capsys):
    many_lines = "a line that repeats\nshort\n" * 50_000
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, many_lines), (21, "a line that repeats")]
    result_df = drop_common_lines(
        make_dataframe(spark, rows), min_documents=2, min_length=9, spare_last=False
    )
    assert sorted(result_df.collect()) == [
        *(
            (doc_id, text or "", (text or "").count("\n") + 1, 0)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        (20, "short\n" * 50_000, 100_001, 50_000),
        (21, "", 1, 1),
    ]
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )
