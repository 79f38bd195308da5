SELECT * FROM date_rows
