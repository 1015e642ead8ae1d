"""Property-based tests of random logs and window specs against a per-record reference count."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir import WindowSpec, flatten_input
from tallyweir.functions.labels import LABELS
from tallyweir.operators.changelog import with_running_counts
from tallyweir.operators.lateness import filter_on_time
from tallyweir.operators.records import filter_countable
from tallyweir.operators.tally import CELL_KEY, tally
from tallyweir.schemas import INPUT_LOG, POSITION_COLUMNS
from tests.compare import rows
from tests.tables import timestamp_at, create_df

# Each record is (partition, client name, value, event time in milliseconds).
RECORDS = st.tuples(
    st.integers(0, 1),
    st.sampled_from(["a", "A", "", "None", None]),
    st.integers(-15, 30),
    st.integers(-20, 400),
)
LOGS = st.lists(RECORDS, min_size=30, max_size=80)
WINDOWS = st.builds(
    lambda step, overlap, grace: WindowSpec(step + overlap, step, grace),
    st.integers(1, 60),
    st.integers(0, 90),
    st.integers(0, 150),
)
few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def create_countable_df(spark, log):
    log_rows = [
        (partition, offset, timestamp_at(0), name, (value, timestamp_at(millis / 1000)))
        for offset, (partition, name, value, millis) in enumerate(log)
    ]
    return filter_countable(flatten_input(create_df(spark, INPUT_LOG, log_rows)))


def compute_expected_updates(log, window, drop_late):
    stream_times, counts = Counter(), Counter()
    for partition, name, value, millis in sorted(log, key=lambda record: record[0]):
        matched_label = next(
            (f"by{divisor}" for divisor in (15, 5, 3) if value % divisor == 0), None
        )
        if name in (None, "None") or millis < 0 or matched_label is None:
            continue
        stream_times[partition] = max(stream_times[partition], millis)
        for start in range(0, millis + 1, window.step_ms):
            end = start + window.size_ms
            if millis < end and not (
                drop_late and end + window.grace_ms <= stream_times[partition]
            ):
                counts[name, start, matched_label] += 1
                yield name, timestamp_at(start / 1000), *(
                    counts[name, start, label] for label in LABELS
                )


@few_examples
@given(log=LOGS, window=WINDOWS)
def test_each_on_time_record_emits_one_update_per_window(spark, log, window):
    updates_df = with_running_counts(
        filter_on_time(create_countable_df(spark, log), window), POSITION_COLUMNS
    )
    assert rows(updates_df, *CELL_KEY, *LABELS) == sorted(
        compute_expected_updates(log, window, drop_late=True)
    )


@few_examples
@given(log=LOGS, window=WINDOWS, data=st.data())
def test_counts_match_latest_updates_regardless_of_arrival_order(
    spark, log, window, data
):
    latest_updates = {
        update[:2]: update
        for update in compute_expected_updates(log, window, drop_late=False)
    }
    counts_df = tally(
        create_countable_df(spark, data.draw(st.permutations(log))), window
    )
    assert rows(counts_df, *CELL_KEY, *LABELS) == sorted(latest_updates.values())
