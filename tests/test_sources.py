"""Topic source settings and scans."""

from pyspark.sql import functions as F

from tallyflow.plans import queries
from tallyflow.sources.tables import read_table
from tallyflow.sources.topic import kafka_options, start_offsets_filter


def test_kafka_options_from_environment():
    # Made-up connection settings for the test.
    env = {"KAFKA_BOOTSTRAP": "broker:9093", "TOPIC": "user-counter-events", "GROUP_ID": "g1",
           "SECURITY_PROTOCOL": "SSL", "STORE_TYPE": "PKCS12",
           "TRUST_STORE_LOCATION": "/certs/ca.p12", "TRUST_STRORE_PASSWORD": "not-a-secret",
           "KEY_STORE_LOCATION": "/certs/user.p12", "KEY_STORE_PASSWORD": "not-a-secret"}
    live = kafka_options(env, streaming=True)
    assert live["kafka.bootstrap.servers"] == "broker:9093"
    assert live["subscribe"] == "user-counter-events" and live["kafka.group.id"] == "g1"
    assert live["kafka.ssl.truststore.type"] == live["kafka.ssl.keystore.type"] == "PKCS12"
    assert live["kafka.ssl.truststore.password"] == "not-a-secret"
    assert live["startingOffsets"] == "latest"
    assert kafka_options(env, streaming=False)["startingOffsets"] == "earliest"


def test_scan_keeps_every_row_of_the_topic(spark, odd_dir):
    records = read_table(spark, odd_dir, "topic_records")
    n = records.where(F.col("topic") == "user-counter-events").count()
    scan = queries.kafka_scan(spark, odd_dir)
    assert scan.count() == n
    valid = scan.join(records.where(F.is_valid_utf8(F.col("value").cast("string"))),
                      ["topic", "partition", "offset"])
    assert valid.where(F.encode("raw", "UTF-8") != F.col("value")).count() == 0


def test_start_offsets(spark, odd_dir):
    records = read_table(spark, odd_dir, "topic_records")
    kept = start_offsets_filter(records, {0: 10**12})
    assert kept.where(F.col("partition") == 0).count() == 0
    assert kept.where(F.col("partition") != 0).count() == \
        records.where(F.col("partition") != 0).count()


def test_key_partition_spread(spark):
    from tallyflow.operators.topic_health import key_partition_spread
    from tallyflow.sources.tables import TOPIC_RECORDS
    # Made-up records: key "a" lands in two partitions, "b" in one, nulls are unkeyed.
    rows = [("t", 0, 1, b"a", b"x"), ("t", 3, 1, b"a", b"y"), ("t", 3, 2, b"a", b"y"),
            ("t", 1, 1, b"b", b"z"), ("t", 2, 1, None, b"z"), ("u", 0, 1, b"a", b"q")]
    df = spark.createDataFrame([r + (None, 0) for r in rows], TOPIC_RECORDS)
    got = [(r.topic, r.key_text, list(r.partitions), r.messages)
           for r in key_partition_spread(df).collect()]
    assert got == [("t", "a", [0, 3], 3)]
