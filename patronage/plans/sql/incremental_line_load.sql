-- Clean lines: what the file-by-file load converges to.
SELECT * FROM clean_lines
