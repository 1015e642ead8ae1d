"""Configuration for streaming applications."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from tallyweir.operators.changelog import DEFAULT_OUTPUT_PARTITIONS
from tallyweir.sources.formats import get_format, get_topic_codec
from tallyweir.sources.topics import KAFKA
from tallyweir.windows import DEFAULT_WINDOW, WindowSpec

START_POSITIONS = ("latest", "earliest")


@dataclass(frozen=True)
class StreamSettings:
    """Settings for a streaming application.

    Attributes:
        app_id: Application name, also used to name its state folder.
        input: Folder containing the input log files, or a Kafka topic name.
        output: Folder for the application's tables and logs.
        window: Window specification for the counts.
        start_position: ``latest`` skips records already in the log on the first run; ``earliest``
            reads them.
        record_format: Serialization format of keys and values; see ``get_format``.
        source_format: The Spark data source that reads the input: a file format, or ``kafka``.
        source_options: Options for the source, such as ``maxBytesPerTrigger`` for files or
            ``kafka.bootstrap.servers`` for a topic.
        state: Root folder for application state. Defaults to ``spark.checkpoint.dir``.
        input_partitions: Number of input log partitions, if known. When set, no window expires
            until every partition has delivered a record, which avoids restoring state for a
            partition that starts late.
        output_partitions: Number of partitions in an output log.
        output_topic: Kafka topic to which the output log is also published.
        sink_options: Options for the sink that writes to ``output_topic``.
        max_lead_ms: If set, records whose event time exceeds their arrival time by more than this
            are not counted, so one client's clock skew cannot close other clients' windows.
    """

    app_id: str
    input: str
    output: str
    window: WindowSpec = DEFAULT_WINDOW
    start_position: str = "latest"
    record_format: str = "typed"
    source_format: str = "parquet"
    source_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    state: str | None = None
    input_partitions: int | None = None
    output_partitions: int = DEFAULT_OUTPUT_PARTITIONS
    output_topic: str | None = None
    sink_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_lead_ms: int | None = None

    def __post_init__(self) -> None:
        if not self.app_id or "/" in self.app_id:
            raise ValueError("an application id must not be empty or hold a slash")
        if self.start_position not in START_POSITIONS:
            raise ValueError(f"start position must be one of {START_POSITIONS}")
        get_format(self.record_format)
        if self.source_format == KAFKA or self.output_topic is not None:
            get_topic_codec(self.record_format)

    @property
    def state_name(self) -> str:
        return f"{self.app_id.lower()}-aggregation"
