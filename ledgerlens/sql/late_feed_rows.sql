-- Feed rows received more than 24 hours after their parsed close time.
SELECT * FROM (
  SELECT file_name, line_no, trade_id, close_time, received_at,
         (epoch_us(received_at) - epoch_us(close_time)) / 3600000000.0 AS delay_hours
  FROM (SELECT file_name, line_no, trade_id, received_at,
               CASE WHEN regexp_full_match(close_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                    THEN TRY_CAST(close_time AS TIMESTAMP) END AS close_time
        FROM trade_feed))
WHERE delay_hours > 24
