"""All stages over a small stored table."""

import os

import corpus_pipeline
from corpus_rows import stored


def test_stages_keep_the_columns_and_pack_what_is_left(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = stored(spark, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns
    packed = corpus_pipeline.run(spark, root)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
