"""Reports over the tables of an earlier run equal those that ingest the archives themselves."""

from __future__ import annotations

import pytest

from candlewick.plans import queries as q
from candlewick.session import scratch_root


@pytest.fixture(scope="module")
def written(spark, small_dir):
    root = scratch_root(spark, "written-reports")
    q.history_to_labels(spark, small_dir, root)
    return root


@pytest.mark.parametrize("report", [q.bar_counts, q.ema, q.latest_indicators, q.horizon_label_counts, q.label_counts, q.fold_class_balance])
def test_reports_on_written_tables(spark, small_dir, written, report):
    got, wanted = report(spark, small_dir, written=written), report(spark, small_dir)
    assert got.schema == wanted.schema
    assert got.exceptAll(wanted).isEmpty() and wanted.exceptAll(got).isEmpty() and not got.isEmpty()


def test_written_tables_need_no_archives(spark, written):
    # No input table is read, so the folder need not exist.
    assert q.label_tail(spark, "/no/such/folder", written=written).count() > 0


def test_reports_refuse_a_folder_without_labels(spark, small_dir):
    with pytest.raises(ValueError, match="history_to_labels"):
        q.label_counts(spark, small_dir, written=scratch_root(spark, "written-reports"))
