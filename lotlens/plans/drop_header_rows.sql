-- Raw lines without the header lines.
SELECT file_name, line_number, line FROM listing_lines WHERE line NOT IN (SELECT line FROM listing_lines WHERE line_number = 1)
