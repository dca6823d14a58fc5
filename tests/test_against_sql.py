"""Every job with reference SQL returns what the SQL states, on two table sets."""

from __future__ import annotations

import pytest

from orderlens import jobs, jobs_sql
from tests.conftest import duck, normalize, rows

CASES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(jobs_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, data_dir, folder_name, name):
    folder = f"{data_dir}/{folder_name}"
    df = getattr(jobs, name)(spark, folder)
    res = duck(folder).execute(getattr(jobs_sql, name.upper() + "_SQL"))
    assert df.columns == [d[0] for d in res.description]
    assert rows(df) == normalize(res.fetchall())


def test_cases_cover_most_jobs():
    assert len(CASES) >= 45
