import pytest

from lodgebook.streaming.job import replay_stream
from tests.support.rows import make_registration, write_table


@pytest.mark.parametrize(("files", "is_copied"), [(1, True), (6, False)])
def test_replays_full_table_in_three_micro_batches(spark, tmp_path, files, is_copied):
    rows = [make_registration(seq) for seq in range(12)]
    for part in range(files):
        write_table(
            tmp_path / "registrations.parquet" / f"{part}.parquet",
            "registrations",
            rows[part::files],
        )

    writer = replay_stream(spark, str(tmp_path), "registrations").writeStream.format(
        "noop"
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()

    assert [progress.numInputRows for progress in query.recentProgress] == [4, 4, 4]
    assert (str(tmp_path) not in query.lastProgress.sources[0].description) == is_copied
