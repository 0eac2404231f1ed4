SELECT * FROM status_rows
