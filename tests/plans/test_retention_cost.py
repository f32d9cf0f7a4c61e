from lodgebook.plans.loading.retention import RETAIN_FROM, apply_retention_policy
from tests.support.costs import shuffled
from tests.support.rows import assert_rows_equal, make_df, make_registration


def test_recent_registrations_are_retained_without_being_shuffled(cluster):
    retained_rows = [
        *(make_registration(n, n % 5) for n in range(3_000)),
        make_registration(3_000, 1, arrival="2015-01-01"),
    ]
    guests = make_df(
        cluster,
        "registrations",
        [*retained_rows, make_registration(3_001, 9, arrival="2015-01-01")],
    )
    with shuffled(cluster) as shuffle_metrics:
        assert_rows_equal(
            apply_retention_policy(guests, RETAIN_FROM).select("seq"),
            [(n,) for n in range(3_001)],
        )
    assert shuffle_metrics.rows < 1_500
