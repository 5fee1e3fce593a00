SELECT ingestion_timestamp[1:10]::DATE AS day,
       count(*) FILTER (is_kept AND NOT was_kept) AS inserted,
       count(*) FILTER (is_kept AND was_kept) AS updated,
       count(*) FILTER (was_kept AND NOT is_kept) AS deleted,
       count(*) FILTER (NOT was_kept AND NOT is_kept) AS left_out,
       max(epoch_us(delivered_at) - epoch_us(ingestion_timestamp::TIMESTAMP)) / 1e6
           AS longest_delay_seconds
FROM (
    SELECT *,
           EXISTS (FROM usable q WHERE q.ingestion_timestamp = w.ingestion_timestamp AND q.id = w.id)
               AS was_kept,
           EXISTS (FROM revised_silver q WHERE q.delivery_id = w.delivery_id) AS is_kept
    FROM winning_deliveries w
)
GROUP BY ALL
