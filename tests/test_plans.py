"""Plan shapes that keep jobs to one pass over their largest input."""

import pytest

from ledgerloom.plans import landing_jobs, report_jobs


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def sf_small(data_root):
    return f"{data_root}/sf0.001"


def test_file_audit_parses_each_file_once(spark, sf_small, capsys):
    plan = plan_of(landing_jobs.landing_file_audit(spark, sf_small), capsys)
    assert plan.count("MapInArrow") == 1
    assert "SortAggregate" not in plan


def test_change_report_scans_invoices_once(spark, sf_small, capsys):
    plan = plan_of(report_jobs.report_changes_since_cutoff(spark, sf_small), capsys)
    assert plan.count("invoices.parquet") == 1
    assert plan.count("Expand") == 1


def test_tier_at_issue_report_fills_in_one_window(spark, sf_small, capsys):
    plan = plan_of(report_jobs.report_tier_at_issue(spark, sf_small), capsys)
    assert plan.count("Window [last(_state") == 1  # over the rows
    assert plan.count("Window [") == 2  # and one over what each partition hands on
    assert plan.count("Expand") == 1


def test_report_jobs_push_no_python_into_the_report(spark, sf_small, capsys):
    for job in (report_jobs.report_subtotals, report_jobs.report_no_zero_fill, report_jobs.report_drop_null_keys):
        plan = plan_of(job(spark, sf_small), capsys)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert plan.count("invoices.parquet") == 1
