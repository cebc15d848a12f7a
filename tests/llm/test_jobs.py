import zlib

import pytest

from footfall.llm import jobs, jobs_sql
from tests.support import assert_matches_sql, collect_sorted_rows, run_duckdb_query

JOBS_WITH_SQL = [
    (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP, ()),
    (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS, ()),
    (jobs.related_documents, jobs_sql.RELATED_DOCUMENTS, ()),
    (jobs.archived_pages, jobs_sql.PAYLOAD_REVISITS, ("payload_digest", "intact")),
    (jobs.license_labels, jobs_sql.LICENSE_PHRASES, ("labels", "score")),
]


@pytest.mark.parametrize(
    "job, sql, unstated", JOBS_WITH_SQL, ids=[job.__name__ for job, *_ in JOBS_WITH_SQL]
)
def test_job_matches_reference_sql(spark, shop_dir, job, sql, unstated):
    assert_matches_sql(job(spark, shop_dir).drop(*unstated), sql, shop_dir)


def test_quality_is_predicted_for_held_out_documents(spark, large_dir):
    labels = dict(run_duckdb_query("SELECT doc_id, quality FROM labels", large_dir))
    scored_rows = collect_sorted_rows(jobs.score_documents(spark, large_dir))
    assert [(len(scored_rows),)] == run_duckdb_query(
        "SELECT count(*) FROM documents", large_dir
    )
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in scored_rows
            if held_out and labels.get(doc_id) == label
        ]
        assert (
            len(predictions) > 100
            and predictions.count(label) / len(predictions) > (0.95, 0.99)[label]
        )
