SELECT * FROM developer_rows
