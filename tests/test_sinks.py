import os

from pelagos.session import fresh_dir
from pelagos.sinks.files import publish_files, read_current
from pelagos.sinks.tables import has_table, read_versioned, write_table


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_republishing_leaves_no_stale_file_in_the_current_set(spark):
    root = f"{fresh_dir(spark, 'sink-test')}/docs"
    first = spark.createDataFrame([("1.json", "{}"), ("2.json", "[]")], "name string, content string")
    publish_files(first, root)
    second = spark.createDataFrame([("1.json", '{"a":1}')], "name string, content string")
    publish_files(second, root)
    current = _local(read_current(root))
    names = sorted(n for n in os.listdir(current) if not n.startswith("_"))
    assert names == ["1.json"]
    with open(os.path.join(current, "1.json")) as f:
        assert f.read() == '{"a":1}'


def test_versioned_table_round_trip(spark):
    root = f"{fresh_dir(spark, 'table-test')}/t"
    assert not has_table(root)
    write_table(spark.range(3), root)
    write_table(spark.range(5), root)
    assert read_versioned(spark, root).count() == 5
