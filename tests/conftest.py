import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[*]")
        .appName("pelagos-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="pelagos-tests-"))
    yield s


@pytest.fixture(scope="session")
def sea_tables(data_root, tmp_path_factory) -> str:
    """The odd tables with made-up daily temperatures for the whole globe, so
    that every species has a sea to be compared with."""
    from builders import write_sea_grids

    odd, folder = os.path.join(data_root, "odd"), str(tmp_path_factory.mktemp("sea"))
    for name in ("taxa", "checklist_pages", "density_features", "occurrences"):
        os.symlink(os.path.join(odd, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    write_sea_grids(os.path.join(folder, "sst_grids.parquet"))
    return folder
