SELECT mdr_text_key, mdr_report_key, failure_mode, severity_bucket FROM classified_segments
