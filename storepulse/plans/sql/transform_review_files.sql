SELECT * FROM typed_review_files
