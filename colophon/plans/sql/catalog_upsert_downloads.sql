SELECT
    track_id,
    row_number() OVER (PARTITION BY track_id ORDER BY record_id)::INTEGER AS paper_pos,
    if(downloaded_at IS NULL, 'catalog', 'download') AS origin,
    record_id, conf_id, paper_type, paper_title, event_tracking_number, author
FROM newest_records
