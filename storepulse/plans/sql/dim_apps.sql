SELECT * FROM app_rows
