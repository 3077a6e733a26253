"""Jobs compared with their reference SQL on DuckDB, on dirty and clean tables."""

import pytest

from ledgerloom.plans import history_jobs, report, report_jobs
from tests import oracle


@pytest.mark.parametrize(
    "job,sql",
    [
        (history_jobs.daily_status_sums, history_jobs.DAILY_STATUS_SUMS_SQL),
        (report_jobs.monthly_report, report.MONTHLY_REPORT_SQL),
        (history_jobs.receivables_aging, history_jobs.RECEIVABLES_AGING_SQL),
    ],
    ids=["daily", "monthly", "aging"],
)
def test_calendar_jobs_ignore_the_session_zone(spark, data_root, job, sql):
    data_dir = f"{data_root}/odd"
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        oracle.assert_same(job(spark, data_dir), oracle.duck(data_dir), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
