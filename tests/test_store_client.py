"""Tests for the object store client and its settings. All credentials are fake."""

from __future__ import annotations

import random

import pytest
from pyarrow import fs as arrow_fs

from lakecourier.queries import RUN_AT
from lakecourier.sources import s3, storage, stores
from lakecourier.sources.http import Response
from lakecourier.sources.stores import StoreSettings
from tests.support import presigned_url

CREDENTIALS = {"fs.s3a.access.key": "made-up", "fs.s3a.secret.key": "made-up-secret"}


def test_client_signing_matches_sql_expressions(store):
    client, key = storage.object_client(f"{store.location}/k=a%2Fb/é ~+.tar")
    bucket_config = vars(store.bucket) | {"bucket_name": store.name}
    expected = presigned_url(bucket_config, "PUT", key, "20240301T000000Z")
    assert client.url("PUT", key, {}, RUN_AT) == expected
    assert store.bucket.secret_key not in repr(client)


@pytest.mark.parametrize("length", [0, 999, 1200, 1201, 5000])
def test_atomic_write_uploads_once_and_hides_partial_content(store, length):
    content = random.Random(length).randbytes(length)
    with storage.write_atomically(f"{store.location}/a b/f") as out:
        for start in range(0, length, 300):
            out.write(content[start : start + 300])
        assert store.objects() == {}
    assert store.objects() == {"a b/f": content} and not store.log("copy")
    assert sum(put["size"] for put in store.log("put")) == length


def test_failed_or_corrupted_write_leaves_no_object_or_open_upload(store):
    with pytest.raises(ZeroDivisionError), storage.write_atomically(
        f"{store.location}/f"
    ) as out:
        out.writelines([bytes(1000)] * 3)
        raise ZeroDivisionError
    store.fail(alter="#2")
    with pytest.raises(s3.ChecksumMismatchError), storage.write_atomically(
        f"{store.location}/f"
    ) as out:
        out.writelines([bytes(1000)] * 3)
    assert store.objects() == store.open_uploads() == {}


@pytest.mark.parametrize(
    "headers",
    [
        {},
        {"etag": '"opaque"'},
        {"etag": f'"{"b" * 32}-2"'},
        {"etag": f'"{"b" * 32}"', "x-amz-server-side-encryption": "aws:kms"},
    ],
)
def test_checksum_verification_is_skipped_for_non_md5_etag(headers):
    assert s3.verify_checksum(Response(200, headers=headers), "a" * 32) is False


def test_client_requires_static_credentials_and_endpoint(monkeypatch):
    monkeypatch.delenv("AWS_SECRET_ACCESS_KEY", raising=False)
    region = {
        "fs.s3a.endpoint.region": "eu-west-3",
        "fs.s3a.bucket.b.multipart.size": "64M",
    }
    client = StoreSettings(CREDENTIALS | region).client("b")
    assert (client.endpoint, client.part_bytes) == (
        "https://s3.eu-west-3.amazonaws.com",
        64 << 20,
    )
    for settings in (
        CREDENTIALS,
        region,
        CREDENTIALS | region | {"fs.s3a.assumed.role.arn": "made-up"},
    ):
        assert StoreSettings(settings).client("b") is None


def test_credential_provider_keys_and_hdfs_settings_propagate_to_tasks(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(
        "hadoop.security.credential.provider.path", f"localjceks://file{tmp_path}/k"
    )
    session.conf.set("dfs.ha.namenodes.lake", "one,two")
    factory = spark._jvm.org.apache.hadoop.security.alias.CredentialProviderFactory
    (provider,) = factory.getProviders(stores.hadoop_configuration(session))
    reader = spark._jvm.java.io.StringReader("s")
    secret = spark._jvm.org.apache.commons.io.IOUtils.toCharArray(reader)
    provider.createCredentialEntry("fs.s3a.bucket.b.secret.key", secret)
    provider.flush()
    settings = StoreSettings.of(session)
    assert settings.s3_options("b") == {"secret_key": "s"}

    monkeypatch.setattr(
        arrow_fs, "HadoopFileSystem", lambda *args, extra_conf: (args, extra_conf)
    )
    address, hdfs_conf = settings.connect_hdfs("lake")
    assert (
        address == ("hdfs://lake", 0)
        and hdfs_conf["dfs.ha.namenodes.lake"] == "one,two"
    )
    assert not any(name.startswith("fs.s3a") for name in hdfs_conf)
