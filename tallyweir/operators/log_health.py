"""Log health checks: offset integrity, partition skew and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from tallyweir.functions.bitmaps import bit_position, bitmap_agg, word_index
from tallyweir.functions.times import period_start
from tallyweir.operators.records import filter_has_client
from tallyweir.operators.scan import (
    RunningMax,
    Lag,
    RunningSum,
    running,
    with_bounded_window_columns,
)
from tallyweir.session import materialize
from tallyweir.windows import DAY_MS, HOUR_MS

_WORD_BLOCK_BITS = 14


def audit_partitions(input_log: DataFrame) -> DataFrame:
    """Report duplicates, missing offsets, row share and multi-partition clients per partition."""
    bitmaps = input_log.groupBy("partition_no", word_index("offset_no")).agg(
        bitmap_agg("offset_no").alias("bits"),
        count("*").alias("rows_in"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
    )
    # A run of consecutive offsets begins at each set bit whose preceding bit is clear. A word's
    # lowest bit is preceded by the highest bit of the previous word.
    bitmaps_with_previous = with_bounded_window_columns(
        bitmaps,
        ["partition_no"],
        col("word"),
        1,
        lambda window_spec: {
            "word_before": F.max("bits").over(window_spec.rangeBetween(-1, -1))
        },
    )
    carry = shiftrightunsigned(coalesce("word_before", lit(0)), 63)
    run_starts = col("bits").bitwiseAND(
        bitwise_not(shiftleft("bits", 1).bitwiseOR(carry))
    )
    offset_stats = bitmaps_with_previous.groupBy("partition_no").agg(
        F.sum("rows_in").alias("rows_in"),
        F.sum(bit_count("bits")).alias("distinct_offsets"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.sum(bit_count(run_starts)) - 1).alias("gaps"),
    )
    client_stats = (
        filter_has_client(input_log)
        .select("partition_no", "client_name")
        .distinct()
        .withColumn("partitions", count("*").over(Window.partitionBy("client_name")))
        .groupBy("partition_no")
        .agg(
            count("*").alias("active_clients"),
            count_if(col("partitions") > 1).alias("split_clients"),
        )
    )
    offset_span = col("last_offset") - col("first_offset") + 1
    return (
        offset_stats.withColumn(
            "missing_offsets", offset_span - col("distinct_offsets")
        )
        .withColumn("row_share", col("rows_in") / input_log.agg(count("*")).scalar())
        .join(client_stats, "partition_no", "left")
        .fillna(0, ["active_clients", "split_clients"])
    )


def compute_commit_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Return the log end offset, consumer lag in records and a rewind flag as of each commit."""
    commits = running(
        commits,
        ["app_id", "partition_no"],
        ["committed_at", "commit_id"],
        {"offset_before": Lag("next_offset")},
        [period_start("committed_at", DAY_MS)],
    )
    is_rewind = (col("next_offset") < col("offset_before")).eqNullSafe(True)
    commits = materialize(
        _with_end_offset(commits.withColumn("rewound", is_rewind), log)
    )

    commit_cols = ("commit_id", "app_id", "partition_no", "end_offset")
    end_offset = coalesce("end_offset", "next_offset")
    bounds = array(
        struct(end_offset.alias("offset_no"), lit(1).alias("sign")),
        struct(col("next_offset").alias("offset_no"), lit(-1).alias("sign")),
    )
    ranked = _with_records_below(
        commits.select(*commit_cols, "rewound", inline(bounds)), log
    )
    lag_records = F.sum(col("sign") * col("records_below"))
    return (
        ranked.groupBy(*commit_cols, "rewound")
        .agg(greatest(lag_records, lit(0)).alias("lag_records"))
        .select(*commit_cols, "lag_records", "rewound")
    )


def _with_end_offset(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``end_offset`` with an as-of join, done as one time-ordered scan of commits and records."""
    appends = log.select("partition_no", col("appended_at").alias("time"), "offset_no")
    probes = commits.select(
        "partition_no", col("committed_at").alias("time"), struct("*").alias("commit")
    )
    merged = appends.unionByName(probes, allowMissingColumns=True)
    scanned = running(
        merged.withColumn("is_commit", col("commit").isNotNull()),
        ["partition_no"],
        ["time", "is_commit"],
        {"last_offset": RunningMax("offset_no")},
        [period_start("time", HOUR_MS)],
    )
    end_offset = (col("last_offset") + 1).alias("end_offset")
    return scanned.filter("is_commit").select("commit.*", end_offset)


def _with_records_below(probes: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``records_below``, the number of distinct lower offsets in each probe's partition."""
    bitmaps = log.groupBy("partition_no", word_index("offset_no")).agg(
        bitmap_agg("offset_no").alias("bits")
    )
    merged = materialize(bitmaps).unionByName(
        probes.select("*", word_index("offset_no")), allowMissingColumns=True
    )
    scanned = running(
        merged.withColumn("is_probe", col("bits").isNull()),
        ["partition_no"],
        ["word", "is_probe"],
        {
            "through_word": RunningSum(coalesce(bit_count("bits"), lit(0))),
            "nearest": RunningMax(when(~col("is_probe"), struct("word", "bits"))),
        },
        [shiftright("word", _WORD_BLOCK_BITS)],
    )
    word_bits = when(col("nearest.word") == col("word"), col("nearest.bits")).otherwise(
        0
    )
    count_at_or_above = bit_count(
        call_function("shiftrightunsigned", word_bits, bit_position("offset_no"))
    )
    return scanned.filter("is_probe").select(
        *probes.columns,
        (col("through_word") - count_at_or_above).alias("records_below"),
    )
