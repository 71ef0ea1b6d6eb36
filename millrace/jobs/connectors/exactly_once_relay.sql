SELECT record_id, topic, partition_no, log_offset, record_time, msg_key, body, body_bytes FROM topic_records
