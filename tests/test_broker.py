"""Reading from and writing to a message broker, with a folder in the broker's place."""

import datetime as dt

import pytest
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.streaming.readwriter import DataStreamReader

from tidemark.sources.tables import BROKER_RECORDS
from tidemark.streaming import jobs
from tidemark.streaming.sources import decode_broker_records, read_broker_stream


@pytest.fixture
def broker(monkeypatch, tmp_path):
    """Folders of records to read and of records sent, and the options that Spark's connector would get."""
    incoming, sent, options = str(tmp_path / "incoming"), str(tmp_path / "sent"), set()
    write, read = DataFrameWriter.format, DataStreamReader.format

    def noting(original):
        def option(self, key, value):
            options.add((key, value))
            return original(self, key, value)
        return option

    def write_format(self, kind):
        return write(self, "parquet").mode("append").option("path", sent) if kind == "kafka" else write(self, kind)

    def read_format(self, kind):
        return read(self, "parquet").schema(BROKER_RECORDS).option("path", incoming) if kind == "kafka" else read(self, kind)
    for kind, formats in ((DataFrameWriter, write_format), (DataStreamReader, read_format)):
        monkeypatch.setattr(kind, "option", noting(kind.option))
        monkeypatch.setattr(kind, "format", formats)
    return incoming, sent, options


def test_relay_between_topics_of_a_broker(spark, broker, tmp_path):
    incoming, sent, options = broker
    at = dt.datetime(2025, 3, 3)

    def deliver(rows):
        # Messages made up for the test.
        records = [{"key": None, "value": None if v is None else v.encode(), "topic": t, "partition": p, "offset": o, "timestamp": at} for t, p, o, v in rows]
        spark.createDataFrame(records, BROKER_RECORDS).write.mode("append").parquet(incoming)
        stream = decode_broker_records(read_broker_stream(spark, "host:9092", "tags"))
        jobs.start_topic_relay(stream, "copies", str(tmp_path / "checkpoint"), str(tmp_path / "seen"), "tags",
                               prefix="re:", servers="host:9092").awaitTermination()
    deliver([("tags", 0, 0, "grün"), ("tags", 0, 1, None), ("tags", 1, 0, ""), ("other", 0, 2, "not this")])
    deliver([("tags", 0, 0, "grün"), ("tags", 0, 2, "late")])
    out = spark.read.parquet(sent)
    assert out.columns == ["value"] and sorted(r.value for r in out.collect()) == ["re:", "re:grün", "re:late"]
    assert {("kafka.bootstrap.servers", "host:9092"), ("subscribe", "tags"), ("startingOffsets", "earliest"), ("topic", "copies")} <= options
