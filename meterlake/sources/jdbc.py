"""Read and write relational database tables through Spark's JDBC data source."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.storage import is_local_mode

# Prefix for the url, user and password session config keys.
SETTINGS_PREFIX = "spark.meterlake.export."

MAX_CONNECTIONS = 4


@dataclass(frozen=True)
class Database:
    """A JDBC URL and credentials. The JDBC driver jar must be on Spark's classpath."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Create an instance from ``spark.meterlake.export.url``, ``.user`` and ``.password``."""
        url, user, password = (
            spark.conf.get(SETTINGS_PREFIX + key, None)
            for key in ("url", "user", "password")
        )
        return cls(url, user, password) if url else None

    @classmethod
    def in_memory(cls, spark: SparkSession) -> Database:
        """Return a new embedded in-memory Derby database for testing exports in local mode."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Executors cannot reach an in-memory database; set {SETTINGS_PREFIX}url"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:meterlake_{uuid.uuid4().hex};create=true")

    def replace_table(self, table_name: str, df: DataFrame) -> None:
        """Write ``df`` to the table, dropping and recreating the table if it exists."""
        writer = df.write.option("numPartitions", MAX_CONNECTIONS)
        writer.jdbc(self.url, table_name, mode="overwrite", properties=self._login)

    def read_table(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read a database table into a DataFrame."""
        return spark.read.jdbc(self.url, table_name, properties=self._login)

    @property
    def _login(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {key: value for key, value in credentials.items() if value is not None}
