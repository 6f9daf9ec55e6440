"""Arrow file systems configured from Spark's Hadoop settings to access the same storage."""

from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import SparkSession

SettingsLookup = Callable[[str], str | None]


def hadoop_settings(spark: SparkSession) -> SettingsLookup:
    """Return a lookup that checks the session config, then the Hadoop config, as Spark does."""
    return lambda key: spark.conf.get(
        key, None
    ) or spark._jsc.hadoopConfiguration().get(key)


def open_filesystem(
    settings: SettingsLookup, scheme: str, host: str
) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and root path for ``scheme://host``."""
    if scheme in ("s3", "s3a", "s3n"):
        return fs.S3FileSystem(**s3_options(settings, host)), host
    if scheme in ("abfs", "abfss", "wasb", "wasbs"):
        container, _, account_host = host.partition("@")
        key = settings(f"fs.azure.account.key.{account_host}")
        return (
            fs.AzureFileSystem(account_host.partition(".")[0], account_key=key),
            container,
        )
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return filesystem, root.rstrip("/")


def s3_options(settings: SettingsLookup, bucket: str) -> dict[str, object]:
    """Read the ``fs.s3a`` endpoint and credentials. Per-bucket settings take precedence."""

    def get_option(name: str) -> str | None:
        return (
            settings(f"fs.s3a.bucket.{bucket}.{name}")
            or settings(f"fs.s3a.{name}")
            or None
        )

    scheme, _, endpoint = (get_option("endpoint") or "").rpartition("://")
    return {
        "access_key": get_option("access.key"),
        "secret_key": get_option("secret.key"),
        "session_token": get_option("session.token"),
        "region": get_option("endpoint.region")
        or (None if endpoint else fs.resolve_s3_region(bucket)),
        "endpoint_override": endpoint or None,
        "scheme": scheme
        or ("http" if get_option("connection.ssl.enabled") == "false" else "https"),
        "force_virtual_addressing": bool(endpoint)
        and get_option("path.style.access") != "true",
    }
