SELECT * FROM named_records
