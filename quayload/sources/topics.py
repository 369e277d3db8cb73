"""Read message topics from a Kafka broker or a directory of saved records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayload.session import get_parallelism
from quayload.sources.formats import ANY_FILE_AGE, Reader, resolve_provider

RECORDS_PER_CORE_AND_BATCH = 1_000_000

# The schema of Spark's Kafka source, which all message operators expect as input.
RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


@dataclass(frozen=True)
class TlsConfig:
    """Java truststore and keystore for TLS. The keystore is only needed for mutual TLS."""

    truststore: str
    truststore_password: str | None = field(default=None, repr=False)
    keystore: str | None = None
    keystore_password: str | None = field(default=None, repr=False)

    @property
    def reader_options(self) -> dict[str, str | None]:
        """The standard Kafka client TLS settings as Spark reader options."""
        return {
            "kafka.security.protocol": "SSL",
            "kafka.ssl.enabled.protocols": "TLSv1.2",
            "kafka.ssl.truststore.location": self.truststore,
            "kafka.ssl.truststore.type": "JKS",
            "kafka.ssl.truststore.password": self.truststore_password,
            "kafka.ssl.keystore.location": self.keystore,
            "kafka.ssl.keystore.type": "JKS",
            "kafka.ssl.keystore.password": self.keystore_password,
        }


@dataclass(frozen=True)
class Broker:
    """A Kafka subscription that starts at the earliest offset unless resuming from a checkpoint.

    ``options`` are passed to Spark's Kafka source and override the settings defined here.
    """

    servers: str
    topics: tuple[str, ...]
    group: str | None = None
    tls: TlsConfig | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, tasks: int) -> dict[str, str]:
        """Build the Kafka reader options.

        ``tasks`` sets ``minPartitions``, so Spark splits hot partitions into offset ranges.
        """
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "kafka.group.id": self.group,
            "startingOffsets": "earliest",
            "minPartitions": str(tasks),
            **(self.tls.reader_options if self.tls else {}),
            **self.options,
        }
        return {key: value for key, value in options.items() if value is not None}

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records as they arrive.

        A backlog is split into micro-batches, so only one batch is reprocessed after a failure.
        """
        batch_size = get_parallelism(spark) * RECORDS_PER_CORE_AND_BATCH
        return self._open(
            spark, spark.readStream.option("maxOffsetsPerTrigger", batch_size)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records that the broker still retains as a batch."""
        return self._open(spark, spark.read)

    def _open(self, spark: SparkSession, reader: Reader) -> DataFrame:
        options = self.reader_options(get_parallelism(spark))
        return reader.format(resolve_provider(spark, "kafka")).options(**options).load()


@dataclass(frozen=True)
class SavedTopics:
    """A topic source backed by a directory of Parquet files matching `RECORD_SCHEMA`.

    Use it to replay records that the broker no longer retains, or to run jobs without a broker.
    """

    path: str
    topics: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records as files arrive, filtered to ``topics`` if any are set."""
        return self._open(spark.readStream.options(**ANY_FILE_AGE))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read records as a batch, filtered to ``topics`` if any are set."""
        return self._open(spark.read)

    def _open(self, reader: Reader) -> DataFrame:
        df = reader.schema(RECORD_SCHEMA).options(**self.options).parquet(self.path)
        return df.filter(col("topic").isin(*self.topics)) if self.topics else df
