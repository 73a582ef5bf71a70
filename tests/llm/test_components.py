"""Connected components against a search that follows one link at a time."""

import random
import time

from pyspark.sql import functions as F

from starmart.llm.common import SHUFFLE_CLEANUP, stored
from starmart.llm.components import components


def smallest_reachable(links):
    least = {node: node for a, b in links if a != b for node in (a, b)}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


def test_components_of_chains_stars_and_random_links(spark):
    draw = random.Random(5)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(2000, 2001 + i) for i in range(40)] + [(7, 7), (3000, 3000)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == smallest_reachable(links)


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_stored_rows_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    setting = spark.conf.get(SHUFFLE_CLEANUP, "false")
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before = disk.getAllFiles().size()
    kept = stored(rows)
    for _ in range(50):  # files go in the background
        if disk.getAllFiles().size() <= before:
            break
        time.sleep(0.1)
    assert disk.getAllFiles().size() <= before
    assert sorted(kept.collect()) == sorted(rows.collect())
    assert spark.conf.get(SHUFFLE_CLEANUP, "false") == setting
