"""Tests for the corpus jobs, checked against their reference SQL queries."""

import duckdb
import pytest

from tests.llm.samples import collect_sorted, sort_rows
from tilekin.llm import __main__ as command_line
from tilekin.llm import jobs, jobs_sql


@pytest.mark.parametrize("job", ["exact_copies", "archived_pages", "near_copy_groups"])
def test_job_matches_reference_sql(spark, sample_dir, job):
    result = getattr(jobs, job)(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(jobs_sql, job.upper()))
        assert result.columns == expected.columns
        assert collect_sorted(result) == sort_rows(expected.fetchall())


def test_job_runs_from_command_line(spark, sample_dir, tmp_path, capsys):
    command_line.main(["archived_pages", sample_dir, str(tmp_path)])
    assert len(command_line.JOBS) == 13 and "wrote 250 rows" in capsys.readouterr().out
    assert list((tmp_path / "archives").glob("*.warc.gz"))
