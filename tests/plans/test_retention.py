"""Tests for erasing guests past the retention period. All names are synthetic."""

import pyarrow.parquet as pq
import pytest

from lodgebook.plans.loading.retention import (
    RETAIN_FROM,
    erase_expired_guests,
    apply_retention_policy,
)
from tests.support.rows import (
    NOON,
    assert_rows_equal,
    day,
    make_df,
    make_registration,
    room,
)


def test_guest_is_erased_only_if_all_registrations_ended_before_cutoff(cluster):
    old_timestamp = NOON.replace(year=2019)
    retained_rows = [
        make_registration(1, 1, arrival="2019-12-31", nights=1),
        make_registration(2, 1, arrival="2015-01-01"),
        make_registration(3, 2, arrival="2020-01-01", nights=-5),
        make_registration(4, 3, arrival=None, nights=None),
        make_registration(5, 4, arrival=None, nights=365, stored_at=old_timestamp),
        make_registration(6, 5, arrival="2015-01-01", nights=2**31 - 1),
        make_registration(7, None, arrival="2021-01-01"),
        make_registration(8, 6, arrival=None, stored_at=None),
    ]
    expired_rows = [
        make_registration(11, 11, arrival="2019-12-30", nights=1),
        make_registration(12, 11, arrival="2019-12-31", nights=None),
        make_registration(13, 12, arrival=None, nights=364, stored_at=old_timestamp),
        make_registration(14, None, arrival="2015-01-01"),
    ]
    result_df = apply_retention_policy(
        make_df(cluster, "registrations", retained_rows + expired_rows), RETAIN_FROM
    )
    assert_rows_equal(result_df, make_df(cluster, "registrations", retained_rows))


def read_parquet_as_text(directory) -> str:
    return " ".join(
        str(pq.ParquetFile(path).read().to_pylist())
        for path in directory.rglob("*.parquet")
    ).lower()


def test_rejects_output_path_inside_source_store(spark, tmp_path):
    with pytest.raises(ValueError, match="inside"):
        erase_expired_guests(spark, str(tmp_path), RETAIN_FROM, str(tmp_path / "next"))
