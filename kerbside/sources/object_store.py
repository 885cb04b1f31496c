"""S3-compatible storage with a shared read-only input bucket and a per-user output bucket."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from kerbside.sources.filesystem import join_path


class BucketSettingsError(ValueError):
    """Raised when bucket settings or credentials are missing or invalid."""


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for the input and output buckets.

    A bucket is either a bare name, accessed through Hadoop's S3A connector, or any URI that Spark
    can read. Connections use TLS unless the endpoint begins with ``http://``.
    """

    input_bucket: str
    output_bucket: str
    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if self.input_location() == self.output_location():
            raise BucketSettingsError(
                "the input bucket is read-only; name another for output"
            )
        if bool(self.access_key) != bool(self.secret_key):
            raise BucketSettingsError(
                "give both the access key and the secret key, or neither"
            )

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Self:
        """Read the settings from environment variables; only the two buckets are required."""
        bucket_vars = ("DATA_REPOSITORY_BUCKET", "BUCKET_NAME")
        missing_vars = [name for name in bucket_vars if not environment.get(name)]
        if missing_vars:
            raise BucketSettingsError(
                f"set the environment variable(s) {', '.join(missing_vars)}"
            )
        endpoint = environment.get("S3_ENDPOINT_URL")
        if endpoint and environment.get("BUCKET_PORT"):
            endpoint = f"{endpoint.rstrip('/')}:{environment['BUCKET_PORT']}"
        return cls(
            *(environment[name] for name in bucket_vars),
            endpoint=endpoint,
            access_key=environment.get("AWS_ACCESS_KEY_ID"),
            secret_key=environment.get("AWS_SECRET_ACCESS_KEY"),
        )

    def input_location(self, prefix: str = "") -> str:
        """Return the URI of ``prefix`` in the shared input bucket."""
        return _location(self.input_bucket, prefix)

    def output_location(self, prefix: str = "") -> str:
        """Return the URI of ``prefix`` in the user's output bucket."""
        return _location(self.output_bucket, prefix)

    def hadoop_settings(self) -> dict[str, str]:
        """Return per-bucket S3A settings, so that other buckets are unaffected."""
        options = {}
        if self.endpoint:
            options["endpoint"] = self.endpoint
            options["path.style.access"] = "true"
            options["connection.ssl.enabled"] = str(
                not self.endpoint.startswith("http://")
            ).lower()
        if self.access_key:
            options["access.key"] = self.access_key
            options["secret.key"] = self.secret_key
        bucket_uris = [
            urlsplit(self.input_location()),
            urlsplit(self.output_location()),
        ]
        return {
            f"fs.s3a.bucket.{uri.netloc}.{option}": value
            for uri in bucket_uris
            if uri.scheme == "s3a"
            for option, value in options.items()
        }

    def connect(self, spark: SparkSession) -> None:
        """Configure the session so that the driver and executors can access both buckets."""
        for key, value in self.hadoop_settings().items():
            spark.conf.set(key, value)
            # Checkpoints use the SparkContext's Hadoop configuration rather than the session's.
            spark.sparkContext._jsc.hadoopConfiguration().set(key, value)


def _location(bucket: str, prefix: str) -> str:
    root = (
        bucket
        if urlsplit(bucket).scheme or bucket.startswith("/")
        else f"s3a://{bucket}"
    )
    return join_path(root, *filter(None, prefix.split("/")))
