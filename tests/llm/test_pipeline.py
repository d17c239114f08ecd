from __future__ import annotations

from corpus_pipeline import STAGES, run
from lotlens.llm.decontaminate import benchmark_matches
from lotlens.llm.jaccard_join import similar_groups
from lotlens.llm.personal_data import find_personal_data


def test_documents(spark, sf001):
    """What each stage decides holds for the result."""
    result = run(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert 0.5 * docs.count() < result.count() < docs.count()
    groups = similar_groups(result)
    assert groups.where("doc_id != component_id").count() == 0
    assert benchmark_matches(result, spark.read.parquet(f"{sf001}/benchmark.parquet")).where("n_hit > 0").count() == 0
    assert find_personal_data(result).where("size(base) > 0").count() == 0


def test_odd_documents(spark, odd):
    """Null texts and repeated rows pass through every stage; columns stay."""
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        assert stage(spark, docs.limit(0), odd).count() == 0
    assert STAGES[-1][1](spark, docs, odd).count() == docs.count()
