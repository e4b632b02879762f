import os
import sys

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A session time zone far from UTC: results must not depend on it.
    s = (
        SparkSession.builder.master("local[8]")
        .appName("perkline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    if not s.conf.get("spark.checkpoint.dir", None):
        ckpt = str(tmp_path_factory.mktemp("checkpoints"))
        s.conf.set("spark.checkpoint.dir", ckpt)
        s.sparkContext.setCheckpointDir(ckpt)
    s.conf.set("spark.perkline.tablesDir", str(tmp_path_factory.mktemp("tables")))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def tables_dir(spark, tmp_path):
    """A fresh folder for the tables one test writes."""
    old = spark.conf.get("spark.perkline.tablesDir")
    spark.conf.set("spark.perkline.tablesDir", str(tmp_path / "tables"))
    yield str(tmp_path / "tables")
    spark.conf.set("spark.perkline.tablesDir", old)
