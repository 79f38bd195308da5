SELECT * FROM updated_catalog
