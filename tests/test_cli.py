"""The command line end to end: generate, load, select."""

import csv

import pytest

from threadpulse.__main__ import main


def test_generate_load_select(spark, scratch, capsys):
    assert main(["generate", "--out", f"{scratch}/data", "--days", "4", "--users", "12"]) == 0
    assert "users: 12" in capsys.readouterr().out
    assert main(["load", "--data", f"{scratch}/data", "--store", f"{scratch}/store"]) == 0
    assert "loaded=True" in capsys.readouterr().out
    assert main(["select", "--store", f"{scratch}/store", "--from-date", "2026-01-01",
                 "--to-date", "2026-01-05", "--output", f"{scratch}/report.csv"]) == 0
    with open(f"{scratch}/report.csv", encoding="utf-8") as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["day", "new_accounts", "anon_messages_pct", "total_messages",
                       "new_topics", "topic_growth_pct"]
    assert [r[0] for r in rows[1:]] == ["2026-01-01", "2026-01-02", "2026-01-03", "2026-01-04",
                                        "2026-01-05"]
    assert rows[-1][1:] == ["0", "0.00", "0", "0", "0.00"]
    assert all(5 <= int(r[3]) <= 20 for r in rows[1:-1])
    # loading the same accounts again breaks their keys, so nothing is loaded
    assert main(["load", "--data", f"{scratch}/data", "--store", f"{scratch}/store"]) == 0
    again = capsys.readouterr().out
    assert "table_name=users, n_staged=12, n_bad=12, loaded=False, n_rows=12" in again
    # a reload empties the tables first, so the same data loads and ids continue
    assert main(["load", "--truncate-tables", "--data", f"{scratch}/data",
                 "--store", f"{scratch}/store"]) == 0
    reloaded = capsys.readouterr().out
    assert "table_name=users, n_bad=0, n_rows=12" in reloaded
    n_logs = int(reloaded.split("table_name=logs, n_bad=0, n_rows=")[1].split(",")[0])
    assert f"min_log_id={n_logs + 1}, max_log_id={2 * n_logs}" in reloaded


def test_reversed_period_is_refused_before_any_work(scratch):
    with pytest.raises(SystemExit):
        main(["select", "--store", f"{scratch}/none", "--from-date", "2026-01-05",
              "--to-date", "2026-01-01"])
