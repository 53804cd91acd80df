"""Fixed schemas.  Nothing is ever inferred from data."""

from __future__ import annotations

# Columns of a topic frame, as Spark's Kafka source delivers them.
FRAME_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)

# The ten order fields in message order, with their typed form.
ORDER_FIELDS = [
    ("id", "bigint"),
    ("commodity_id", "string"),
    ("order_num", "int"),
    ("usercode", "string"),
    ("status", "string"),
    ("amount", "double"),
    ("phone_num", "string"),
    ("create_time", "timestamp"),
    ("addr", "string"),
    ("order_flag", "string"),
]
ORDER_COLUMNS = [name for name, _ in ORDER_FIELDS]

# Order rows as a database change image carries them (times as text).
ORDER_IMAGE_SCHEMA = (
    "id bigint, commodity_id string, order_num int, usercode string, status string, "
    "amount double, phone_num string, create_time string, addr string, order_flag string"
)

# Team rows as a database change image or a changelog message carries them.
TEAM_IMAGE_SCHEMA = "team_id bigint, team_name string, create_time string, update_time string"
TEAM_COLUMNS = ["team_id", "team_name", "create_time", "update_time"]

# Envelope of a changelog topic message.
CHANGELOG_MESSAGE_SCHEMA = (
    "data struct<team_id: bigint, team_name: string, create_time: string, update_time: string>, "
    "op string"
)

# Captured database change events.
DB_CHANGE_SCHEMA = (
    "seq bigint, source_db string, source_table string, op string, captured_at timestamp, "
    "before string, after string"
)

# A line of a headerless basket CSV file.
BASKET_SCHEMA = "user_id int, product string, amount int, ts timestamp"

# Event-time text: seconds, optionally followed by up to six fraction digits.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Database images carry whole seconds.
IMAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The project's tables as stored.
TABLE_SCHEMAS = {
    "order_messages": FRAME_SCHEMA,
    "changelog_messages": FRAME_SCHEMA,
    "db_changes": DB_CHANGE_SCHEMA,
    "users": "user_id string, user_name string, phone string, email string, grade string, updated_at timestamp",
    "commodities": "commodity_id string, commodity_name string, commodity_colour string, commodity_no string, description string",
    "user_events": "user_id string, amount double, ts timestamp",
    "basket_files": "path string, line_no int, line string, modified timestamp",
    "word_freq": "word string, frequency bigint",
}
