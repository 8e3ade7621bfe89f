"""Published tables: reruns change nothing, unfinished writes stay invisible."""

import os

from pyspark.sql import functions as F
from gaffer.sources import storage as ST


def test_unfinished_version_is_invisible(spark, tmp_path):
    table = str(tmp_path / "t")
    ST.overwrite(spark.range(3), table)
    # A folder without the commit marker, as a stopped writer would leave it.
    os.makedirs(os.path.join(table, "all", "v=99999999999999999999-dead"))
    assert ST.read_version(spark, table).count() == 3
