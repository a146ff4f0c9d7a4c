"""Fixed schemas of the record types; no reader infers a schema from data."""

from pyspark.sql import types as T

CALL_FIELDS = ["sid", "call_out", "call_in", "call_type", "call_time", "duration"]

CALL_RECORDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sid", T.StringType()),
    T.StructField("call_out", T.StringType()),
    T.StructField("call_in", T.StringType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("call_time", T.LongType()),
    T.StructField("duration", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

CALL_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

LOGIN_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.LongType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

PHONE_BOOK = T.StructType([
    T.StructField("phone_number", T.StringType()),
    T.StructField("name", T.StringType()),
])

TABLES = {
    "call_records": CALL_RECORDS,
    "call_lines": CALL_LINES,
    "login_events": LOGIN_EVENTS,
    "text_lines": TEXT_LINES,
    "topic_messages": TOPIC_MESSAGES,
    "phone_book": PHONE_BOOK,
}

# Column order of the relational call table: the callee comes before the caller.
CALL_TABLE_COLUMNS = ["sid", "call_in", "call_out", "call_type", "call_time", "duration"]
