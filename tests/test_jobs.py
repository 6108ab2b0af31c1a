"""Layer jobs: counts, atomic replacement, failures that name the table, reruns."""

import os
import tempfile

import pytest
from starhouse.schemas import FEEDS
from starhouse.sources.feeds import write_feed
from starhouse.sources.sinks import VersionedTable
from starhouse.sources.tables import read_raw


def _feeds(spark, tables_dir):
    folder = tempfile.mkdtemp(prefix="feeds-")
    for name in FEEDS:
        write_feed(read_raw(spark, tables_dir, name), f"{folder}/{name}")
    return folder


def _counts(report):
    return {r.table_name: r.row_count for r in report.collect()}


def _feeds_with(spark, odd, feeds):
    # The long-country feed above would fail first; restore it so the sales error is the one raised.
    write_feed(read_raw(spark, odd, "erp_loc_a101"), f"{feeds}/erp_loc_a101")
    return feeds


def test_uncommitted_version_is_invisible(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    table = VersionedTable(spark, root, "t")
    table.replace(spark.range(3))
    table.stage(spark.range(10))
    assert table.read().count() == 3
