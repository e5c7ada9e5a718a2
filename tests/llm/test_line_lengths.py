"""The similar-line search reads line lengths from its working table instead of recomputing them."""

from gavelmart.llm import line_dedup
from gavelmart.llm.shared_keys import shared_buckets
from tests.support import get_physical_plan, collect_rows


def test_lines_are_filtered_by_stored_length(spark, monkeypatch):
    plans = []

    def shared_buckets_spy(lines, *args):
        plans.append(get_physical_plan(lines))
        return shared_buckets(lines, *args)

    monkeypatch.setattr(line_dedup, "shared_buckets", shared_buckets_spy)
    docs = spark.createDataFrame(
        [(1, "a brass lamp\nA brass lamp!")], "doc_id long, text string"
    )
    assert collect_rows(line_dedup.dedup_lines(docs), "text") == [("a brass lamp",)]
    assert plans and not any("length(content" in plan for plan in plans)
