"""Back up topics to a date-partitioned archive and restore them byte for byte."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from streamtable.functions.times import utc_date
from streamtable.schemas import MESSAGE_SCHEMA, POSITION
from streamtable.sources.tables import Table, TableSpec
from streamtable.sources.topics import FolderTopic

ARCHIVE = TableSpec(
    {**MESSAGE_SCHEMA, "source_table": "string", "msg_date": "date"},
    key=("source_table", *POSITION),
    partition_by=("source_table", "msg_date"),
)


def archive_topic(archive_table: Table, source: str, messages_df: DataFrame) -> None:
    """Append messages that are not yet archived, under the name ``source``.

    The archive is append-only, so it keeps messages that have since expired from the topic.
    """
    records_df = messages_df.withColumns(
        {"source_table": lit(source), "msg_date": utc_date("msg_timestamp")}
    )
    archive_table.append(archive_table.lacking(records_df))


def restore_topic(archive_table: Table, source: str, topic: FolderTopic) -> None:
    """Restore all messages archived under the name ``source`` into the new ``topic``."""
    partitions = {
        partition for partition in archive_table.partitions() if partition[0] == source
    }
    topic.restore(archive_table.read(partitions))
