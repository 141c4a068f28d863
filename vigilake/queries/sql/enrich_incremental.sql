SELECT * FROM pending_labels ORDER BY mdr_text_key LIMIT 50000
