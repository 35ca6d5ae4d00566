"""Resolve landing folder URIs and the credentials that executors use to access them."""

from urllib.parse import quote

from pyspark.sql import SparkSession

from lanewise.sources.folder import Folder

_S3_SCHEMES = ("s3", "s3a", "s3n")

# Maps Hadoop S3A config keys to PyArrow S3FileSystem options.
_S3_OPTIONS = {
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
}


def to_store_uri(spark: SparkSession, location: str) -> str:
    """Convert a folder or S3 prefix to a percent-encoded URI for executors. It contains no credentials."""
    scheme, _, path = str(location).partition("://")
    return (
        f"s3://{quote(path.rstrip('/'))}"
        if path and scheme in _S3_SCHEMES
        else Folder(spark, location).uri
    )


def s3_options(spark: SparkSession) -> dict[str, str]:
    """Return PyArrow options from the ``fs.s3a`` settings. If unset, the default AWS credential chain applies."""
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def get_setting(key: str) -> str | None:
        return spark.conf.get(key, None) or hadoop_conf.get(key)

    options = {
        option: value
        for key, option in _S3_OPTIONS.items()
        if (value := get_setting(key))
    }
    return options | (
        {"scheme": "http"}
        if get_setting("fs.s3a.connection.ssl.enabled") == "false"
        else {}
    )
