"""Fixed schemas of the message stream workload.

Every schema is applied on read; nothing is inferred.
"""

from pyspark.sql import types as T

# Columns of a topic landed in the broker's message envelope.
ENVELOPE_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
)
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# A message's place in its topic; equal positions are the same message.
POSITION = ["topic", "partition", "offset"]

# Fields of a weather reading payload.
READING_FIELDS = ["city", "temperature"]

# Fields of a user record, in table column order; "id" is the key.
USER_FIELDS = [
    "id",
    "first_name",
    "last_name",
    "gender",
    "address",
    "postcode",
    "email",
    "username",
    "dob",
    "registered_date",
    "phone",
    "picture",
]
USER_VALUE_FIELDS = USER_FIELDS[1:]
USERS_DDL = ", ".join(f"{name} STRING" for name in USER_FIELDS)

# The append-only results table of per-window means.
RESULTS_DDL = "id BIGINT, city STRING, average_temperature DOUBLE"
RESULT_CITY_MAX_CHARS = 255

# Stored per-batch partial state of a windowed mean.
PARTIALS_DDL = (
    "batch_id BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, city STRING, "
    "count BIGINT, sum DOUBLE"
)

# Landed API responses.
RESPONSES_DDL = "response_id BIGINT, body STRING, fetched_at TIMESTAMP"

# Paths read from the first profile of a response, in the order they are
# read; each maps to the user field it fills.
PROFILE_PATHS = [
    ("name.first", "first_name"),
    ("name.last", "last_name"),
    ("gender", "gender"),
    ("location.street.number", None),
    ("location.street.name", None),
    ("location.city", None),
    ("location.state", None),
    ("location.country", None),
    ("location.postcode", "postcode"),
    ("email", "email"),
    ("login.username", "username"),
    ("dob.date", "dob"),
    ("registered.date", "registered_date"),
    ("phone", "phone"),
    ("picture.medium", "picture"),
]

# Address parts, joined in this order.
ADDRESS_PATHS = [
    "location.street.number",
    "location.street.name",
    "location.city",
    "location.state",
    "location.country",
]
