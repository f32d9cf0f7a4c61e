"""Tests for parallel reads of a large CSV file. The edge-case strings are synthetic."""

from random import Random

from pyspark.sql import functions as F

from lodgebook.plans.export.tables import run_rooms_table
from tests.support.rows import assert_rows_equal, room, write_tables


def test_single_file_is_read_by_multiple_tasks_regardless_of_split_boundaries(
    cluster, tmp_path
):
    rng = Random(1)
    alphabet = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\n",
        "\r",
        " ",
        "#",
        "\0",
        "я",
        "🛏",
        "\N{BYTE ORDER MARK}",
        "￿",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 8))) for _ in range(2_000)]
    texts += ['1,"я",2\n' * 2_000, "я" * 10_000, "\n" * 10_000]
    data_dir = write_tables(
        tmp_path, rooms=[room(n, n, text) for n, text in enumerate(texts)]
    )
    cluster.conf.set("spark.sql.files.maxPartitionBytes", "4k")

    rows = (
        run_rooms_table(cluster, data_dir)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_rows_equal(
        [row[:3] for row in rows], [(n, text, 1000) for n, text in enumerate(texts)]
    )
    assert len({row.task for row in rows}) > 1
