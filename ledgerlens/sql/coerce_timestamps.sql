-- Feed open and close times parsed leniently; text that is not an ISO time becomes NULL.
SELECT file_name, line_no, open_time AS open_time_raw, close_time AS close_time_raw,
       CASE WHEN regexp_full_match(open_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            THEN TRY_CAST(open_time AS TIMESTAMP) END AS open_time,
       CASE WHEN regexp_full_match(close_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            THEN TRY_CAST(close_time AS TIMESTAMP) END AS close_time
FROM trade_feed
