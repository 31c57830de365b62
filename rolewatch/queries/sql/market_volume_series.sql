SELECT * EXCLUDE (remote_postings) FROM remote_ratio_series
