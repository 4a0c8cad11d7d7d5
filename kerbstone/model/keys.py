"""Key and ordering columns for messages and events."""

# Identifies a message by its position on the broker.
MESSAGE_POSITION_KEY = ("topic", "partition_no", "msg_offset")

SESSION_KEY = ("session_id",)

# Switching users does not start a new session, so one session can contain several user sessions.
USER_SESSION_KEY = ("usuario_id", "session_id")

# Identifies the messages that one user sent to one topic in one session.
STREAM_KEY = ("topic", *USER_SESSION_KEY)

# An event id is a packet number, which is not unique across sessions. A paused game resends the
# same packet with later timestamps, producing multiple records for a single event.
EVENT_KEY = (*STREAM_KEY, "event_id")
RECORD_KEY = (*EVENT_KEY, "event_time")

EVENT_ORDER = ("event_time", "record_id")
