SELECT DISTINCT ON (cid) * FROM location_batches ORDER BY extracted_at DESC, cdc_lsn DESC
