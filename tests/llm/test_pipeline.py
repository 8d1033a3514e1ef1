"""The stages run in order on a small table set and keep what they should."""

import corpus_pipeline
from tests.conftest import data_dir
from ticketlake.llm.texts import read_table
from ticketlake.session import saved


def test_pipeline(spark):
    folder = data_dir("sf0.01")
    docs = read_table(spark, folder, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = saved(stage(spark, docs, folder), f"test_{name}")
        assert kept.dtypes == docs.dtypes, name
        after = kept.count()
        assert 0.5 * before < after <= before and kept.select("doc_id").distinct().count() == after, name
        docs, before = kept, after
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(tokens) == before and all(r.round_trip and len(r.token_ids) == 4 * r.n_tokens for r in tokens)


def test_stages_keep_odd_rows_and_extra_columns(spark):
    folder = data_dir("odd")
    names = ["version", "component_id", "dropped_id", "leaking_id", "document", "quality_score", "lines", "deleted_lines", "of"]
    docs = read_table(spark, folder, "documents").selectExpr("*", *[f"{i} AS {n}" for i, n in enumerate(names)])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.select(*names).distinct().collect() == [tuple(range(len(names)))], name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
