SELECT * FROM typed_app_files
