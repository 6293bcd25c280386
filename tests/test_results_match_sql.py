"""Test that every command with a DuckDB reference query returns exactly the same result."""

import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

import tillwise
from tests.comparison import assert_matches_sql
from tillwise.cli import COMMANDS

SQL_STATEMENTS = {
    name.lower(): statement
    for module in pkgutil.walk_packages(tillwise.__path__, "tillwise.")
    if module.name.endswith("_sql")
    for name, statement in vars(import_module(module.name)).items()
    if name.lower() in COMMANDS
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Yield futures that run the selected comparisons concurrently, as each is too small to saturate Spark."""
    input_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def run_comparison(command_name: str, dataset_name: str) -> None:
        input_dir = input_dirs[dataset_name]
        assert_matches_sql(
            COMMANDS[command_name](spark.newSession(), input_dir),
            SQL_STATEMENTS[command_name],
            input_dir,
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.originalname == "test_result_matches_its_statement"
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_comparison, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_result_matches_its_statement(comparisons, name, tables):
    comparisons[name, tables].result()
