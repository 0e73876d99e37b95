import json

from pyspark.sql.functions import col, lit, spark_partition_id

from candlewick import schemas
from candlewick.session import session_settings
from candlewick.sources import layouts, readers, topics
from tests.builders import make_bars_df, day, make_df, make_message, make_raw_bar
from tests.support import assert_rows_equal


def test_read_text_files_handles_empty_files_and_special_characters_in_paths(
    spark, tmp_path
):
    file_contents = {"a b/100%+1.json": '{\n"é": 1}', "empty.json": ""}
    for name, body in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(body)
    files_df = readers.read_text_files(spark, str(tmp_path)).select(
        "object_key", "body"
    )
    assert_rows_equal(
        files_df,
        [
            (f"file:{tmp_path}/{name}", body or None)
            for name, body in file_contents.items()
        ],
    )


def test_nested_multiline_json_files_are_read_as_string_columns(spark, tmp_path):
    for symbol, day_offset in [("A", 1), ("B", 45)]:
        record = make_raw_bar(
            symbol=symbol, date=str(day(day_offset)), close=1.5, dividends=0
        )
        (tmp_path / symbol).mkdir()
        (tmp_path / symbol / f"{day(day_offset)}.json").write_text(
            json.dumps(record, indent=2)
        )
    bars_df = readers.read_raw_bars(spark, str(tmp_path), multi_line=True)
    recent_df = readers.read_raw_bars(
        spark, str(tmp_path), multi_line=True, since=day(50)
    )
    assert_rows_equal(bars_df.select("symbol", "close"), [("A", "1.5"), ("B", "1.5")])
    assert_rows_equal(recent_df.select("symbol"), [("B",)])


def test_catalog_table_is_read_with_declared_schema(spark):
    make_bars_df(spark, {"A": [1.5]}).withColumn("note", lit("x")).write.saveAsTable(
        "prices"
    )
    prices_df = readers.read_stored(
        spark, "catalog:default.prices", layouts.SILVER_PRICES_LAYOUT
    )
    assert prices_df.columns == schemas.SILVER_BAR_SCHEMA.names
    assert_rows_equal(
        prices_df.select("symbol", "close", "processed_at"), [("A", 1.5, None)]
    )


def test_open_topic_resolves_kafka_uri_or_folder_path():
    # The broker hostnames are placeholders.
    kafka_topic = topics.open_topic("kafka://one:9092,two:9092/ticks", partitions=3)
    assert kafka_topic == topics.KafkaTopic("one:9092,two:9092", "ticks", 3)
    assert topics.open_topic("/lake/topic") == topics.FolderTopic("/lake/topic")


def test_messages_round_trip_through_kafka_connector_schema(spark):
    messages_df = make_df(
        spark, schemas.MESSAGE_SCHEMA, [make_message(7, b"tick", broker_time=None)]
    )
    broker_columns = {"offset": lit(7), "timestamp": lit(None), "topic": lit("ticks")}
    records_df = topics.to_kafka_records(messages_df).withColumns(broker_columns)
    assert_rows_equal(topics.from_kafka_records(records_df), messages_df)


def test_each_symbol_is_sent_to_kafka_by_one_task_in_offset_order(spark):
    symbol_col = (col("id") % 20).alias("symbol")
    offset_col = (-col("id")).alias("msg_offset")
    topic = topics.KafkaTopic("", "ticks", partitions=1)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ordered_df = topic.in_sending_order(
            spark.range(100).select(symbol_col, offset_col)
        )
        rows = ordered_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows}) > topic.partitions
    assert len({(row.symbol, row.task) for row in rows}) == 20
    assert rows == sorted(rows, key=lambda row: (row.task, row.msg_offset))
