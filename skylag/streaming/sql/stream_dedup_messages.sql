SELECT DISTINCT msg_id, msg_key, line, logged_at FROM flight_feed
