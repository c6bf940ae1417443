"""CSV and TSV files read in many splits equal the same files decoded as a whole."""

import os

import pytest

from basketry.operators.cleaning import REQUIRED_COLUMNS
from basketry.sources import files

HEADER = ",".join(REQUIRED_COLUMNS)


@pytest.fixture()
def small_splits(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "300")
    yield
    spark.conf.set(name, before)


def _write(folder, contents):
    os.makedirs(folder)
    for name, data in contents.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)


def test_damaged_text_is_reported(spark, workdir, small_splits):
    folder = os.path.join(workdir, "landing")
    _write(folder, {"bad.csv": HEADER.encode() + b"\n\xff\xfe,1\n" + b"1,2\n" * 200})
    with pytest.raises(ValueError, match="unreadable"):
        files.read_dataset(spark, folder)
