SELECT message_id, receipt_id,
    make_timestamp(epoch_us(sent_at)) AS sent_at, make_timestamp(epoch_us(received_at)) AS received_at, body
FROM queue_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, receipt_id) = 1
