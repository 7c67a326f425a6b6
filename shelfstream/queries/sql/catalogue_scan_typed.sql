SELECT * FROM typed_records
