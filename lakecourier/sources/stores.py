"""Connect to object stores and HDFS from Python using the Spark session's Hadoop configuration."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from py4j.java_gateway import JavaClass, JavaObject
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from lakecourier.functions import signing
from lakecourier.sources import s3
from lakecourier.sources.http import HttpTransport, Transport

Connector = Callable[..., arrow_fs.FileSystem]

# Maps Hadoop S3A settings to `pyarrow.fs.S3FileSystem` options.
S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
}
# Environment variables that S3 clients fall back to when no access key is configured.
_CREDENTIAL_ENV_VARS = {
    "access_key": "AWS_ACCESS_KEY_ID",
    "secret_key": "AWS_SECRET_ACCESS_KEY",
    "session_token": "AWS_SESSION_TOKEN",
}
_CREDENTIAL_PROVIDER_KEY = "hadoop.security.credential.provider.path"
_S3A_NAMES = "|".join([*S3_OPTIONS, "connection.ssl.enabled", "multipart.size"])
_S3_CONFIG_PATTERN = rf"fs\.s3a\.(bucket\..+\.)?({_S3A_NAMES})"
_HDFS_CONFIG_PATTERN = rf"dfs\..+|ipc\.client\..+|hadoop.(security.authentication|rpc.protection)|{_CREDENTIAL_PROVIDER_KEY}"

_connectors: dict[str, tuple[Connector, Transport | None]] = {}


@dataclass(frozen=True)
class StoreSettings:
    """S3A and HDFS settings. They are sent to tasks in closures, so query plans never expose them."""

    hadoop: Mapping[str, str] = field(default_factory=dict, repr=False)
    connectors: Mapping[str, tuple[Connector, Transport | None]] = field(
        default_factory=dict
    )

    @classmethod
    def of(cls, spark: SparkSession) -> StoreSettings:
        hadoop = hadoop_configuration(spark)
        # Transfer the Java map as one JSON string to avoid a Py4J call per entry.
        mapper = _java_class(spark, "com.fasterxml.jackson.databind.ObjectMapper")()
        matching_settings = hadoop.getValByRegex(
            f"^({_S3_CONFIG_PATTERN}|{_HDFS_CONFIG_PATTERN})$"
        )
        settings = json.loads(mapper.writeValueAsString(matching_settings))
        if settings.get(_CREDENTIAL_PROVIDER_KEY):
            settings |= _read_provider_secrets(spark, hadoop)
        return cls(settings, dict(_connectors))

    def s3_options(self, bucket: str) -> dict[str, str]:
        raw_options = {
            option: self._of_bucket(bucket, name) for name, option in S3_OPTIONS.items()
        }
        options = {option: value for option, value in raw_options.items() if value}
        is_ssl_disabled = self._of_bucket(bucket, "connection.ssl.enabled") == "false"
        return options | ({"scheme": "http"} if is_ssl_disabled else {})

    def connect(self, bucket: str) -> arrow_fs.FileSystem:
        connector, _ = self.connectors.get(bucket, (arrow_fs.S3FileSystem, None))
        return connector(**self.s3_options(bucket))

    def connect_hdfs(self, authority: str) -> arrow_fs.FileSystem:
        """Connect to HDFS. A host without a port may be a nameservice defined only in the settings."""
        host, _, port = authority.partition(":")
        settings = {
            k: v
            for k, v in self.hadoop.items()
            if re.fullmatch(_HDFS_CONFIG_PATTERN, k)
        }
        return arrow_fs.HadoopFileSystem(
            f"hdfs://{host}", int(port or 0), extra_conf=settings
        )

    def client(self, bucket: str) -> s3.Client | None:
        """Return an S3 client for the bucket if signing keys and an endpoint or region are set."""
        options = self.s3_options(bucket)
        _, transport = self.connectors.get(bucket, (None, HttpTransport()))
        credentials = {name: options.get(name) for name in _CREDENTIAL_ENV_VARS}
        if not credentials["access_key"]:
            credentials = {
                name: os.environ.get(env_var)
                for name, env_var in _CREDENTIAL_ENV_VARS.items()
            }
        region = options.get("region")
        endpoint = (
            options.get("endpoint_override") or region and f"s3.{region}.amazonaws.com"
        )
        if "role_arn" in options or not (
            transport and endpoint and credentials["secret_key"]
        ):
            return None
        if "://" not in endpoint:
            endpoint = f"{options.get('scheme', 'https')}://{endpoint}"
        part_bytes = _parse_size_bytes(
            self._of_bucket(bucket, "multipart.size") or str(s3.PART_BYTES)
        )
        region = region or signing.DEFAULT_REGION
        return s3.Client(
            transport,
            bucket,
            endpoint,
            **credentials,
            region=region,
            part_bytes=part_bytes,
        )

    def _of_bucket(self, bucket: str, name: str) -> str | None:
        """Return an S3A setting. Per-bucket values override global ones, as in Hadoop."""
        return self.hadoop.get(
            f"fs.s3a.bucket.{bucket}.{name}", self.hadoop.get(f"fs.s3a.{name}")
        )


def register_connector(
    bucket: str, connector: Connector, transport: Transport | None = None
) -> None:
    """Reach a bucket through another file system, built from the options of `S3FileSystem`.

    The requests of `s3.Client` go through `transport`, and without one are not made.
    """
    _connectors[bucket] = connector, transport


def hadoop_configuration(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().newHadoopConf()


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _read_provider_secrets(spark: SparkSession, hadoop: JavaObject) -> dict[str, str]:
    """Read the S3A settings stored in credential providers, such as a JCEKS file."""
    factory = _java_class(
        spark, "org.apache.hadoop.security.alias.CredentialProviderFactory"
    )
    names = {
        name
        for provider in factory.getProviders(hadoop)
        for name in provider.getAliases()
    }
    return {
        n: "".join(hadoop.getPassword(n))
        for n in names
        if re.fullmatch(_S3_CONFIG_PATTERN, n)
    }


def _parse_size_bytes(size: str) -> int:
    """Convert a Hadoop size string, such as `64M`, to a number of bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmg]?)", size.strip().lower()).groups()
    return int(number) << {"": 0, "k": 10, "m": 20, "g": 30}[unit]
