import pytest

from cardmill.plans.definitions import list_sql_jobs, load_sql_definition
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("tables", ["sample", "rough"])
@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_sql_definition(outcome, job):
    expected = run_sql(outcome.data_dir, load_sql_definition(job))
    schema = outcome.rows.schema
    assert expected.num_rows > 0
    assert (schema.names, schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(outcome.rows, expected)
