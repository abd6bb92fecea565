-- Clean invoice lines.
SELECT * FROM clean_lines
