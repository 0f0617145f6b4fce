"""Check that every job handles empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lastro.jobs import JOBS
from lastro.schemas import COLUMN_TYPES, MissingInputError
from tests.support import write_tables

# These reports return one row per table or column, even when the input is empty.
FIXED_ROW_COUNTS = {
    "table_shape_report": 7,
    "key_integrity_report": 7,
    "date_parse_audit": 7,
    "column_profile": 50,
    "transform_stage": 64,
    "load_stage": 64,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(COLUMN_TYPES, ())
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).collect(), job)
            for name, job in JOBS.items()
        }


@pytest.mark.parametrize("name", [name for name in JOBS if name != "bank_etl_run"])
def test_job_handles_empty_input(results, name):
    assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)


def test_etl_raises_without_input_files(results):
    with pytest.raises(MissingInputError):
        results["bank_etl_run"].result()
