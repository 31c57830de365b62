SELECT * FROM board_postings WHERE source = 'ats:ashby'
