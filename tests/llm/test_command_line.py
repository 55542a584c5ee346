"""Test running jobs from the CLI and configuring them through the Spark session."""

from jamhouse.llm import jobs
from jamhouse.llm.__main__ import JOBS, main
from jamhouse.llm.token_store import read_tokens
from tests.llm.texts import documents
from tests.support import values


def test_job_writes_output(spark, corpus, tmp_path):
    assert len(JOBS) == 13
    main(
        [
            "score_toxicity",
            "--data",
            corpus.folder,
            "--output",
            str(tmp_path / "scores"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "scores")), "doc_id") == values(
        corpus.documents, "doc_id"
    )


def test_token_store_uses_path_from_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(jobs.TOKEN_STORE_SETTING, str(tmp_path))
    jobs.write_and_read_tokens(documents(session, None))
    assert values(read_tokens(spark, str(tmp_path)), "ids") == [[jobs.END_OF_DOCUMENT]]
