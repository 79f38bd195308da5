SELECT * FROM category_rows
