"""How much of a table one task reads or gets in a shuffle."""

from basketry import session, tables
from tests.invoices import line, lines_frame


def test_a_task_reads_no_more_files_as_the_table_grows(spark, workdir, monkeypatch):
    monkeypatch.setattr(session, "READ_BYTES", 1 << 20)
    lines = lines_frame(spark, [line(c) for c in range(40)]).repartition(20)
    lines.write.parquet(f"{workdir}/invoice_lines.parquet")
    read = tables.invoice_lines(spark.newSession(), workdir)
    assert read.rdd.getNumPartitions() == len(read.inputFiles()) > 10


def test_a_size_set_in_the_session_stays(spark):
    own = spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", "5m")
    session.read_in_small_parts(own)
    assert own.conf.get("spark.sql.files.maxPartitionBytes") == "5m"


def test_shuffles_have_more_parts_as_the_table_grows(spark, workdir, monkeypatch):
    monkeypatch.setattr(session, "READ_BYTES", 1 << 20)
    number = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    lines = lines_frame(spark, [line(c) for c in range(40)])
    lines.repartition(20).write.parquet(f"{workdir}/large/invoice_lines.parquet")
    lines.coalesce(1).write.parquet(f"{workdir}/small/invoice_lines.parquet")
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", "4")
    tables.invoice_lines(own, f"{workdir}/small")
    assert own.conf.get(number, None) is None
    read = tables.invoice_lines(own, f"{workdir}/large")
    assert int(own.conf.get(number)) == read.rdd.getNumPartitions() > 10
