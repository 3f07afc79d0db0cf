"""Plan shape: filters and column selection reach the Parquet scan."""

import contextlib
import io
import os
import re

from inkline.operators.related import related_papers
from inkline.plans import doc_jobs, forum_jobs


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_batch_scan_pushes_the_time_range(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    text = plan_text(doc_jobs.scan_collection(spark, root, n=300))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(created_at" in pushed[0] and "LessThan(created_at" in pushed[0]


def test_late_documents_read_only_needed_columns(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    schema = [line for line in plan_text(doc_jobs.late_doc_batches(spark, root)).splitlines() if "ReadSchema" in line]
    assert schema and "title" not in schema[0] and "detail" not in schema[0]


def test_page_parsing_reads_only_page_columns(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    text = plan_text(forum_jobs.topic_page_rejects_job(spark, root))
    schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema and "fetched_at" not in schema[0]


def test_pairs_of_papers_are_counted_once_for_both(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (4, 2), (4, 3)], "src long, dst long")
    assert re.search(r"\(id#\d+L < related_id#\d+L\)", plan_text(related_papers(edges)))
