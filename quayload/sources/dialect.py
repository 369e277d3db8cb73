"""Format SQL identifiers and literals using the same rules as Spark's predicate pushdown."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from quayload.operators.marks import Watermark


class Dialect:
    """Spark's JDBC dialect for a URL."""

    def __init__(self, spark: SparkSession, url: str):
        self._java = spark._jvm.java
        self._dialect = getattr(
            spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(url)

    def quote(self, name: str) -> str:
        return self._dialect.quoteIdentifier(name)

    def literal(self, watermark: Watermark) -> str:
        java_sql, value = self._java.sql, watermark.text
        if isinstance(watermark.data_type, NumericType):
            return value
        if isinstance(watermark.data_type, DateType):
            value = java_sql.Date.valueOf(value)
        elif isinstance(watermark.data_type, TimestampNTZType):
            value = java_sql.Timestamp.valueOf(value)
        elif isinstance(watermark.data_type, TimestampType):
            instant = self._java.time.OffsetDateTime.parse(
                value.replace(" ", "T")
            ).toInstant()
            value = getattr(java_sql.Timestamp, "from")(instant)
        return self._dialect.compileValue(value)
