"""Tests for the corpus operator CLI, using synthetic documents."""

import inspect

import pytest

from segmentry.llm import queries
from segmentry.llm.cli import JOBS, main
from tests.llm.made_up import documents


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    documents(spark, ["one two", None]).write.parquet(f"{tmp_path}/documents.parquet")
    args = ["token-counts", str(tmp_path), f"{tmp_path}/counts"]
    main(args)
    with pytest.raises(SystemExit, match="counts"):
        main(args)
    assert sorted(spark.read.parquet(f"{tmp_path}/counts").collect()) == [
        (0, 7, 2, False),
        (1, 0, 0, False),
    ]


def test_all_public_queries_are_registered_as_jobs():
    query_functions = [
        function
        for _, function in inspect.getmembers(queries)
        if inspect.getmodule(function) is queries
    ]
    assert set(JOBS) == {
        function
        for function in query_functions
        if not function.__name__.startswith("_")
    }
