import pytest

import corpus_pipeline
from touchline.llm import queries


@pytest.mark.parametrize("name", ["documents"])
def test_stages_keep_the_columns_until_the_last(spark, sf0001, name):
    docs = queries.table(spark, sf0001, name)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.dtypes == docs.dtypes
        docs = kept.checkpoint()
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()
