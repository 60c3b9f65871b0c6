SELECT * FROM sale_lines
