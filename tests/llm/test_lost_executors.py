import pytest

from feedscope.llm import jobs, tasks
from tests.llm.support import simulate_executor_loss, rows_of


@pytest.mark.parametrize(
    "job",
    [
        jobs.deduplicated_passages,
        jobs.near_duplicate_documents,
        jobs.embedding_neighbours,
        jobs.near_duplicate_embeddings,
        jobs.document_languages,
        jobs.page_texts,
        jobs.document_token_counts,
    ],
)
def test_job_output_is_unchanged_by_executor_loss_after_each_step(
    spark, samples, monkeypatch, job
):
    data_dir = str(samples / "sf0.001")
    materialize = tasks.materialize
    materialized_dfs = []

    def materialize_with_executor_loss(df):
        materialized_dfs.append(materialize(df))
        simulate_executor_loss(spark)
        return materialized_dfs[-1]

    expected = rows_of(job(spark, data_dir))
    monkeypatch.setattr(tasks, "materialize", materialize_with_executor_loss)
    result = job(spark, data_dir)
    assert rows_of(result) == expected and expected and materialized_dfs
    simulate_executor_loss(spark)
    assert rows_of(result) == expected
