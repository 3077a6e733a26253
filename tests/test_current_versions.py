"""Current versions compared with SQL on tables where the latest version of
every invoice is unambiguous."""

import pytest

from ledgerloom.plans import history_jobs, report_jobs
from tests import oracle


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01"])
def test_current_versions_match_sql(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    con = oracle.duck(data_dir)
    assert con.sql(history_jobs.DIFFERING_LATEST_TIES_SQL).fetchall()[0][0] == 0
    oracle.assert_same(history_jobs.current_invoices(spark, data_dir), con, history_jobs.CURRENT_INVOICES_SQL)
    oracle.assert_same(
        report_jobs.report_current_invoices(spark, data_dir), con, report_jobs.CURRENT_INVOICES_REPORT_SQL
    )
