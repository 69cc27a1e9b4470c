"""Plan shape: built-in jobs stay in the JVM and never window all rows in one task."""

import pytest
from table_checks import data_dir

from tidemark.plans import access_logs, logins, metrics, orders


def plan_text(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [access_logs.url_status_counts, metrics.late_refire,
                                 orders.running_max_by, logins.login_failure_alert,
                                 orders.count_window_sum, metrics.sliding_event_count,
                                 metrics.state_running_max, logins.login_failure_burst])
def test_no_python_and_no_global_window(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    specs = [line for line in text.splitlines()
             if line.startswith("Arguments:") and "windowspecdefinition(" in line]
    assert specs
    for line in specs:
        spec = line.split("windowspecdefinition(", 1)[1]
        assert "_bucket" in spec or "_k" in spec or "_ws" in spec, line


def test_scan_reads_only_needed_columns(spark):
    df = access_logs.url_error_rate(spark, data_dir("sf0.01"))
    text = plan_text(df)
    assert "ReadSchema: struct<seq:bigint,url:string,http_code:int,create_time:timestamp>" in text
    assert "PushedFilters: [IsNotNull(create_time)]" in text
