SELECT ingestion_timestamp, position, change_24h FROM table_cells
