import pytest

from kerbside.session import derive_session
from kerbside.sources.object_store import ObjectStore

# The endpoint and credentials are dummy test values.
ENVIRONMENT = {
    "DATA_REPOSITORY_BUCKET": "shared",
    "BUCKET_NAME": "mine",
    "S3_ENDPOINT_URL": "storage.example",
    "BUCKET_PORT": "9000",
    "AWS_ACCESS_KEY_ID": "made-up-key",
    "AWS_SECRET_ACCESS_KEY": "made-up-secret",
}


def test_bucket_names_without_scheme_become_s3a_uris():
    store = ObjectStore.from_environment(
        ENVIRONMENT | {"BUCKET_NAME": "hdfs://node/out/"}
    )
    assert store.input_location("/2023/") == "s3a://shared/2023"
    assert store.output_location() == "hdfs://node/out"
    assert all(
        key.startswith("fs.s3a.bucket.shared.") for key in store.hadoop_settings()
    )


def test_hadoop_settings_are_scoped_to_configured_buckets(spark):
    session = derive_session(spark, {})
    ObjectStore.from_environment(ENVIRONMENT).connect(session)
    hadoop_conf = session._jsparkSession.sessionState().newHadoopConf()
    assert hadoop_conf.get("fs.s3a.bucket.shared.endpoint") == "storage.example:9000"
    assert hadoop_conf.get("fs.s3a.bucket.mine.secret.key") == "made-up-secret"
    assert hadoop_conf.get("fs.s3a.secret.key") is None
    checkpoint_conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert checkpoint_conf.get("fs.s3a.bucket.mine.secret.key") == "made-up-secret"


@pytest.mark.parametrize("scheme, encrypted", [("", "true"), ("http://", "false")])
def test_tls_is_disabled_only_for_http_endpoints(scheme, encrypted):
    settings = ObjectStore(
        "a", "b", endpoint=f"{scheme}storage.example"
    ).hadoop_settings()
    assert settings["fs.s3a.bucket.a.connection.ssl.enabled"] == encrypted


def test_repr_omits_credentials():
    assert "made-up" not in repr(ObjectStore.from_environment(ENVIRONMENT))


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"BUCKET_NAME": ""}, "BUCKET_NAME"),
        ({"BUCKET_NAME": "s3a://shared/"}, "read-only"),
        ({"AWS_SECRET_ACCESS_KEY": ""}, "both"),
    ],
)
def test_rejects_invalid_settings(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        ObjectStore.from_environment(ENVIRONMENT | change)
