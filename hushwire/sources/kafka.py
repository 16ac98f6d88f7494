"""Between topics of a Kafka cluster and the feeds.

Read the topics with Spark's ``kafka`` source, for a batch or a stream, and pass
the rows to :func:`feed` (one topic) or :func:`tagged` (all three).  Write the
rows of :func:`topic_rows` with the ``kafka`` sink, which delivers each at least
once.

Records have no ``seq`` of their own: their timestamp takes its place, so a rule
is in force from its smallest timestamp on.  Records can share a timestamp; what
tells them apart is their topic, partition and offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushwire.sources.feeds import TOPICS


def feed(topic: DataFrame, *keep: str) -> DataFrame:
    """Records of the ``kafka`` source with the columns of a feed."""
    return topic.select(F.unix_micros("timestamp").alias("seq"), F.col("partition").alias("partition_no"),
                        F.col("offset").alias("log_offset"), F.col("timestamp").alias("ts"),
                        F.col("key").cast("string").alias("key"), "value", *keep)


def tagged(topics: DataFrame, *keep: str) -> DataFrame:
    """Records of the three topics with the name of their ``feed``; those of other topics are left out."""
    names = F.create_map(*[F.lit(x) for name, topic in TOPICS.items() for x in (topic, name)])
    return feed(topics.withColumn("feed", names[F.col("topic")]).filter("feed is not null"), "feed", *keep)


def topic_rows(records: DataFrame) -> DataFrame:
    """Output records as key and value; the place of each one's input goes along, by which consumers can drop repeats."""
    place = F.concat_ws(":", "source_partition", "source_offset").cast("binary")
    return records.select("key", "value", F.array(F.struct(F.lit("source").alias("key"), place.alias("value"))).alias("headers"))
